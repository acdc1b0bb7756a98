"""Membership (``plus``) classifier over raw shopper profiles.

Five categorical profile columns become one-hot indicator blocks; a
100-tree Gini random forest learns ``plus`` on a repeatable 75/25 split and
is assessed on the held-out rows and by five-fold cross-validation. Every
observed ``plus`` value, out-of-domain ones included, is a class.

Five categories have few combinations, however many shoppers there are. So a
forest is fit on weighted groups of equal rows and scores each profile once.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.classify import (confusion_counts, fold_index, holdout_split, indicator_features,
                                          labelled_matrix)
from orderlens.operators.dedup import first_non_null
from orderlens.session import ensure_checkpoint_dir, run_dir, staged
from orderlens.sources.tables import read_raw

FEATURE_COLUMNS = ("user_level", "gender", "education", "purchase_power", "city_level")
SPLIT_SEED = 0
FOLD_SEED = 1
SAMPLED_UNITS = 20_000
UNITS_PER_TASK = 5_000  # every task sums up every open node of all trees, so small tasks mostly add sums


@dataclass(frozen=True)
class ForestSettings:
    """Forest settings; the defaults follow the original analysis (100 deep Gini trees)."""
    num_trees: int = 100
    max_depth: int = 30
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    seed: int = 0
    folds: int = 5
    test_fraction: float = 0.25
    # Engine settings that change speed, not the trees: a larger statistics
    # budget per pass and cached node ids (checkpointed every 10 passes).
    max_memory_mb: int = 1024
    cache_node_ids: bool = True

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(featuresCol="vec", labelCol="label", predictionCol="prediction", weightCol="weight",
                                      numTrees=self.num_trees, maxDepth=self.max_depth, impurity=self.impurity,
                                      featureSubsetStrategy=self.feature_subset, seed=self.seed,
                                      maxBins=32, minInstancesPerNode=1, subsamplingRate=1.0, bootstrap=True,
                                      maxMemoryInMB=self.max_memory_mb, cacheNodeIds=self.cache_node_ids,
                                      checkpointInterval=10)


def shopper_features_of(shoppers: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    f = indicator_features(shoppers, columns, "features")
    return f.select("row_seq", "user_id", "plus", "features")


def training_frame(shoppers: DataFrame, settings: ForestSettings) -> DataFrame:
    """Features, label, split and fold of every raw row, written once and reused by every fit.

    ``label`` numbers the observed flags, so any integer can be one.
    """
    flagged = StringIndexer(inputCol="plus", outputCol="label", stringOrderType="alphabetAsc").fit(shoppers.where("plus IS NOT NULL"))
    f = shopper_features_of(shoppers)
    f = holdout_split(f, ["row_seq"], settings.test_fraction, SPLIT_SEED)
    f = f.where(F.col("plus").isNotNull()).withColumn("fold", fold_index(["row_seq"], settings.folds, FOLD_SEED))
    return staged(flagged.transform(f), "membership-frame")


def fit_forest(rows: DataFrame, settings: ForestSettings) -> RandomForestClassificationModel:
    """A forest learned from ``features`` and ``label`` of all rows, with equal rows taken together.

    Each tree draws units of equal rows that weigh as much as the rows in them. A profile's rows
    form several units while there are fewer than ``SAMPLED_UNITS``, so that few profiles are not
    missed by a tree; small tables are drawn row by row. Units are placed and sorted by their
    values, since a forest draws by row position.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    profiles = staged(rows.groupBy("features", "label").agg(F.count("*").alias("n")), "profiles")
    distinct, total = profiles.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    units = F.least("n", F.lit(max(SAMPLED_UNITS // max(distinct, 1), 1)).cast("bigint"))
    drawn = profiles.select("features", "label", (F.col("n") / units).alias("weight"), F.explode(F.sequence(F.lit(1).cast("bigint"), units)).alias("unit"))
    size = max(distinct, min(total, SAMPLED_UNITS))
    tasks = min(size // 1_000, max(size // UNITS_PER_TASK, 3)) + 1  # smaller tasks only until there are four
    placed = drawn.repartition(tasks, "features", "label", "unit").sortWithinPartitions("features", "label", "unit")
    return settings.estimator().fit(placed.withColumn("vec", array_to_vector("features")))


def with_answers(rows: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``rows`` with the forest's ``prediction`` and ``probability`` for their features."""
    profiles = rows.select("features").distinct().withColumn("vec", array_to_vector("features"))
    return rows.join(model.transform(profiles).select("features", "prediction", "probability"), "features")


def fit_holdout(frame: DataFrame, settings: ForestSettings, model_path: str | None = None
                ) -> tuple[RandomForestClassificationModel, DataFrame]:
    """Train on the train rows, score the test rows once and store the answers; optionally store the model."""
    model = fit_forest(frame.where("split = 'train'"), settings)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = with_answers(frame.where("split = 'test'"), model)
    flags = frame.schema["label"].metadata["ml_attr"]["vals"]
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=flags).transform(scored)
    return model, staged(named.select("row_seq", F.col("plus").alias("actual"), F.col("predicted").cast("int")), "predictions")


def cross_validated_accuracy(frame: DataFrame, settings: ForestSettings, parallelism: int = 5) -> float:
    """Mean accuracy over the hash folds, each fold scored by a forest fit on the others."""
    def accuracy(fold: int) -> float | None:
        scored = with_answers(frame.where(F.col("fold") == fold), fit_forest(frame.where(F.col("fold") != fold), settings))
        return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]

    with ThreadPoolExecutor(parallelism) as pool:
        scores = [a for a in pool.map(accuracy, range(settings.folds)) if a is not None]
    return sum(scores) / len(scores)


def impute_membership(shoppers: DataFrame, settings: ForestSettings = ForestSettings(), parallelism: int = 5) -> DataFrame:
    """A membership status for every user: the recorded flag if it is 0 or 1, else a predicted one.

    Each user takes the first non-NULL value of every profile column. Users
    are dealt to folds, and a forest trained on the known flags of the other
    folds gives ``probability``; without any known flag there it is 0.5.
    """
    users = first_non_null(shoppers, ["user_id"], ["plus", *FEATURE_COLUMNS])
    users = users.withColumn("plus", F.when(F.col("plus").isin(0, 1), F.col("plus")))
    label = F.col("plus").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "name": "label",
                                                                              "vals": ["0", "1"]}})
    frame = staged(indicator_features(users, FEATURE_COLUMNS).select(
        "user_id", "plus", label, "features", fold_index(["user_id"], settings.folds, FOLD_SEED).alias("fold")), "membership-frame")

    def answered(fold: int) -> DataFrame:
        known = frame.where((F.col("fold") != fold) & F.col("label").isNotNull())
        own = frame.where(F.col("fold") == fold)
        chance = F.lit(0.5)
        if not known.isEmpty():
            own, chance = with_answers(own, fit_forest(known, settings)), vector_to_array("probability")[1]
        return own.select("user_id", "plus", chance.alias("probability"))

    with ThreadPoolExecutor(parallelism) as pool:
        parts = list(pool.map(answered, range(settings.folds)))
    predicted = (F.col("probability") > 0.5).cast("int")
    return (reduce(DataFrame.unionByName, parts).withColumn("predicted", predicted)
            .withColumn("status", F.coalesce("plus", "predicted")))


# ---------------------------------------------------------------- queries over a data folder

def shopper_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator feature vector per raw shopper row from five profile columns."""
    return shopper_features_of(read_raw(spark, data_dir, "shoppers"))


def shopper_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 75/25 train-test assignment of raw shopper rows."""
    return holdout_split(read_raw(spark, data_dir, "shoppers"), ["row_seq"], 0.25, SPLIT_SEED) \
        .select("row_seq", "split")


def membership_holdout_predictions(spark: SparkSession, data_dir: str,
                                   settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Forest predictions for the held-out shoppers."""
    frame = training_frame(read_raw(spark, data_dir, "shoppers"), settings)
    _, pred = fit_holdout(frame, settings, posixpath.join(run_dir(spark, "membership"), "holdout_model"))
    return pred


def membership_cross_validation(spark: SparkSession, data_dir: str,
                                settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Mean five-fold cross-validated accuracy of the membership forest."""
    frame = training_frame(read_raw(spark, data_dir, "shoppers"), settings)
    acc = cross_validated_accuracy(frame, settings)
    return spark.createDataFrame([(settings.folds, acc)], "folds int, cv_accuracy double")


def membership_imputation(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Every user's membership status, recorded where valid and otherwise predicted from the profile."""
    return impute_membership(read_raw(spark, data_dir, "shoppers"), settings)


def membership_confusion(spark: SparkSession, data_dir: str,
                         settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Held-out counts by actual and predicted flag over the full label grid."""
    return confusion_counts(membership_holdout_predictions(spark, data_dir, settings))


def membership_confusion_wide(spark: SparkSession, data_dir: str,
                              settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Two-by-two labelled confusion table, actual labels as rows."""
    conf = membership_confusion(spark, data_dir, settings)
    return labelled_matrix(conf, {0: "Not PLUS", 1: "PLUS"}, {0: "not_plus", 1: "plus"})


def membership_prediction(spark: SparkSession, data_dir: str,
                          settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Holdout confusion counts with the cross-validated accuracy on every row; all forests grow side by side."""
    frame = training_frame(read_raw(spark, data_dir, "shoppers"), settings)
    with ThreadPoolExecutor(1) as pool:
        holdout = pool.submit(fit_holdout, frame, settings, posixpath.join(run_dir(spark, "membership"), "holdout_model"))
        acc = cross_validated_accuracy(frame, settings)
        _, pred = holdout.result()
    return confusion_counts(pred).select("actual", "predicted", "n", F.lit(acc).alias("cv_accuracy"))
