"""Indicator features, the holdout split, folds, confusion tables and the forest."""

from threading import Barrier

from pyspark.sql import functions as F

from orderlens.operators.classify import confusion_counts, fold_index, indicator_features, labelled_matrix
from orderlens.plans import membership

from .compare import spark_pdf


def test_features_are_sorted_one_hot_blocks(spark):
    rows = [(1, "U1", 0, 10, "M", -1, 1, 2), (2, "U2", 1, 2, "F", None, 1, 2), (3, "U3", 0, 2, None, 3, 5, -1)]
    df = spark.createDataFrame(rows, "row_seq bigint, user_id string, plus int, user_level int, gender string, "
                                     "education int, purchase_power int, city_level int")
    got = {r.row_seq: r.features for r in membership.shopper_features_of(df).collect()}
    # Blocks: user_level [2, 10], gender [F, M], education [-1, 3], purchase_power [1, 5], city_level [-1, 2].
    assert got[1] == [0.0, 1.0, 0.0, 1.0, 1.0, 0.0, 1.0, 0.0, 0.0, 1.0]
    assert got[2] == [1.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 1.0]
    assert got[3] == [1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 1.0, 1.0, 0.0]


def test_split_is_repeatable_and_near_quarter(spark, sf001):
    a = spark_pdf(membership.shopper_holdout_split(spark, sf001)).sort_values("row_seq")
    b = spark_pdf(membership.shopper_holdout_split(spark, sf001).repartition(7)).sort_values("row_seq")
    assert a["split"].tolist() == b["split"].tolist()
    share = (a["split"] == "test").mean()
    assert 0.22 <= share <= 0.28


def test_folds_are_disjoint_complete_and_balanced(spark, sf001):
    df = spark.read.parquet(f"{sf001}/shoppers.parquet").select("row_seq", "plus",
                                                                 fold_index(["row_seq"], 5, 1).alias("fold"))
    pdf = spark_pdf(df)
    assert set(pdf["fold"]) == {0, 1, 2, 3, 4}
    sizes = pdf.groupby("fold").size()
    assert sizes.sum() == len(pdf) and sizes.min() > 0.8 * len(pdf) / 5
    shares = (pdf["plus"] == 1).groupby(pdf["fold"]).mean()
    assert shares.max() - shares.min() < 0.1


def test_confusion_grid_and_wide_table(spark):
    # Rule-based predictions: actual 0, 0, 1, 2 against predicted 0, 0, 0, 0.
    pred = spark.createDataFrame([(1, 0, 0), (2, 0, 0), (3, 1, 0), (4, 2, 0)], "row_seq bigint, actual int, predicted int")
    conf = {(r.actual, r.predicted): r.n for r in confusion_counts(pred).collect()}
    assert len(conf) == 9 and conf[(0, 0)] == 2 and conf[(1, 0)] == 1 and conf[(2, 0)] == 1 and conf[(0, 1)] == 0
    wide = labelled_matrix(confusion_counts(pred), {0: "Not PLUS", 1: "PLUS"}, {0: "not_plus", 1: "plus"})
    assert sorted(map(tuple, wide.collect())) == [("Not PLUS", 2, 0), ("PLUS", 1, 0)]


def test_forest_beats_majority_class(spark, sf001):
    pred = spark_pdf(membership.membership_holdout_predictions(spark, sf001))
    assert len(pred) > 0
    accuracy = (pred["actual"] == pred["predicted"]).mean()
    majority = pred["actual"].value_counts(normalize=True).max()
    assert accuracy > majority


def test_prediction_report_laws(spark, sf001):
    report = spark_pdf(membership.membership_prediction(spark, sf001))
    split = spark_pdf(membership.shopper_holdout_split(spark, sf001))
    shoppers = spark_pdf(spark.read.parquet(f"{sf001}/shoppers.parquet"))
    tests = shoppers.merge(split, on="row_seq")
    tests = tests[tests["split"] == "test"]
    assert report["n"].sum() == len(tests)
    for label, count in tests["plus"].value_counts().items():
        assert report.loc[report["actual"] == label, "n"].sum() == count
    cv = report["cv_accuracy"].iloc[0]
    assert 0.0 <= cv <= 1.0 and cv > shoppers["plus"].value_counts(normalize=True).max()


def _brute_features(pdf, columns):
    """One-hot blocks in plain pandas: sorted distinct non-NULL values per column, NULL gives zeros."""
    blocks = []
    for c in columns:
        values = pdf[c].dropna()
        levels = sorted(values.unique(), key=float) if values.map(lambda v: isinstance(v, (int, float))).all() \
            else sorted(values.unique())
        blocks.append([[1.0 if (v is not None and v == lv) else 0.0 for lv in levels] for v in pdf[c].tolist()])
    return {seq: sum((b[i] for b in blocks), []) for i, seq in enumerate(pdf["row_seq"].tolist())}


def test_features_match_a_pandas_one_hot(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        raw = spark.read.parquet(f"{folder}/shoppers.parquet")
        pdf = raw.select("row_seq", *membership.FEATURE_COLUMNS).toPandas().astype(object)
        pdf = pdf.where(pdf.notna(), None)
        expected = _brute_features(pdf, membership.FEATURE_COLUMNS)
        got = {r.row_seq: r.features for r in membership.shopper_features(spark, folder).collect()}
        assert got == expected


def test_text_levels_sort_by_code_point(spark):
    df = spark.createDataFrame([(1, "10", 9), (2, "9", 10), (3, "a", None), (4, None, 9)],
                               "row_seq bigint, t string, n int")
    got = {r.row_seq: r.f for r in indicator_features(df, ["t", "n"], "f").collect()}
    # Text block ["10", "9", "a"] by code point, then the integer block [9, 10] by value.
    assert got == {1: [1.0, 0.0, 0.0, 1.0, 0.0], 2: [0.0, 1.0, 0.0, 0.0, 1.0], 3: [0.0, 0.0, 1.0, 0.0, 0.0],
                   4: [0.0, 0.0, 0.0, 1.0, 0.0]}


def test_any_integer_flag_is_a_class(spark):
    # Made-up shoppers whose flag follows their level: -1, 7 or 150.
    rows = spark.range(300).select(
        F.col("id").alias("row_seq"), F.concat(F.lit("U"), F.col("id")).alias("user_id"),
        F.element_at(F.array(F.lit(-1), F.lit(7), F.lit(150)), (F.col("id") % 3 + 1).cast("int")).alias("plus"),
        (F.col("id") % 3).cast("int").alias("user_level"), F.lit("F").alias("gender"), F.lit(1).alias("education"),
        F.lit(1).alias("purchase_power"), F.lit(1).alias("city_level"))
    settings = membership.ForestSettings(num_trees=10, max_depth=5)
    _, predictions = membership.fit_holdout(membership.training_frame(rows, settings), settings)
    got = predictions.collect()
    assert {r.predicted for r in got} == {-1, 7, 150}
    assert sum(r.actual == r.predicted for r in got) > 0.9 * len(got)


def test_imputed_status_keeps_known_flags(spark, sf001):
    settings = membership.ForestSettings(num_trees=20, max_depth=8)
    got = spark_pdf(membership.membership_imputation(spark, sf001, settings))
    users = spark.read.parquet(f"{sf001}/shoppers.parquet").select("user_id").distinct().count()
    assert len(got) == users == got["user_id"].nunique()
    assert got["status"].notna().all() and got["probability"].between(0, 1).all()
    known = got[got["plus"].notna()]
    assert (known["status"] == known["plus"]).all()
    assert (known["predicted"] == known["plus"]).mean() > known["plus"].value_counts(normalize=True).max()


class _Watched(membership.ForestSettings):
    """Settings that note how many rows each forest was fit on, and how much they weigh."""
    seen: list = []

    def estimator(self):
        forest = super().estimator()

        class Noting:
            def fit(self, rows):
                _Watched.seen.append(rows.agg(F.count("*"), F.sum("weight")).first()[:])
                return forest.fit(rows)
        return Noting()


def _repeated_profiles(spark):
    # Made-up shoppers: twelve profiles in 6,000 rows, the flag follows the level.
    return spark.range(6000).select(
        F.col("id").alias("row_seq"), F.concat(F.lit("U"), F.col("id")).alias("user_id"), (F.col("id") % 2).cast("int").alias("plus"),
        (F.col("id") % 4).cast("int").alias("user_level"), F.lit("F").alias("gender"), (F.col("id") % 3).cast("int").alias("education"),
        F.lit(1).alias("purchase_power"), F.lit(1).alias("city_level"))


def test_cross_validation_takes_equal_rows_together(spark, monkeypatch):
    monkeypatch.setattr(_Watched, "seen", [])
    monkeypatch.setattr(membership, "SAMPLED_UNITS", 24)
    settings = _Watched(num_trees=5, max_depth=4)
    assert membership.cross_validated_accuracy(membership.training_frame(_repeated_profiles(spark), settings), settings) == 1.0
    assert [n for n, _ in _Watched.seen] == [24] * 5
    assert round(sum(weight for _, weight in _Watched.seen)) == 4 * 6000


def test_imputation_takes_equal_rows_together(spark, monkeypatch):
    monkeypatch.setattr(_Watched, "seen", [])
    monkeypatch.setattr(membership, "SAMPLED_UNITS", 24)
    got = membership.impute_membership(_repeated_profiles(spark), _Watched(num_trees=5, max_depth=4))
    assert got.where("predicted = plus").count() == 6000
    assert [n for n, _ in _Watched.seen] == [24] * 5 and round(sum(weight for _, weight in _Watched.seen)) == 4 * 6000


def test_prediction_report_takes_equal_rows_together(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(_Watched, "seen", [])
    monkeypatch.setattr(membership, "SAMPLED_UNITS", 24)
    _repeated_profiles(spark).write.parquet(str(tmp_path / "shoppers.parquet"))
    report = membership.membership_prediction(spark, str(tmp_path), _Watched(num_trees=5, max_depth=4)).collect()
    assert {r.cv_accuracy for r in report} == {1.0} and sum(r.n for r in report if r.actual == r.predicted) == sum(r.n for r in report)
    assert [n for n, _ in _Watched.seen] == [24] * 6


class _Together(membership.ForestSettings):
    """Settings whose forests start only once six of them are ready."""
    ready = Barrier(6, timeout=120)

    def estimator(self):
        forest = super().estimator()

        class Waiting:
            def fit(self, rows):
                _Together.ready.wait()
                return forest.fit(rows)
        return Waiting()


def test_prediction_report_grows_all_forests_side_by_side(spark, tmp_path):
    _repeated_profiles(spark).write.parquet(str(tmp_path / "shoppers.parquet"))
    report = membership.membership_prediction(spark, str(tmp_path), _Together(num_trees=5, max_depth=4))
    assert {r.cv_accuracy for r in report.collect()} == {1.0}
    # The report reads stored answers, so counting them does not ask the forest again.
    assert "UDF" not in report._jdf.queryExecution().toString()
