"""The merged order lines against a plain replay of all loads."""

import datetime as dt
import os
import tempfile

import pytest

from orderlens.plans import line_merge
from orderlens.plans.curated import CuratedStore
from orderlens.sources.tables import RAW_SCHEMAS, read_raw

from .conftest import data_root

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)
VALUES = ("user_id", "order_time", "quantity", "final_unit_price")


def _replay(rows):
    """The stored lines and the faulty ones after all loads, one row at a time."""
    stored, faulty = {}, set()
    for load in sorted({r["load_no"] for r in rows}):
        batch = {}
        for row in sorted((r for r in rows if r["load_no"] == load), key=lambda r: r["row_seq"]):
            line = batch.setdefault((row["order_id"], row["sku_id"]), dict.fromkeys(VALUES))
            for column in VALUES:
                line[column] = row[column] if line[column] is None else line[column]
        for key, line in batch.items():
            values = tuple(line.values())
            if None in key + values or any(len(text) != 10 for text in (*key, line["user_id"])):
                faulty.add((load, *key))
            elif key not in stored or stored[key][:4] != values:
                stored[key] = (*values, stored[key][4] if key in stored else load, load)
    return sorted((*key, *line) for key, line in stored.items()), sorted(faulty, key=repr)


def _store():
    folder = tempfile.mkdtemp(prefix="orderlens-merge-")
    return CuratedStore("test_merge_" + os.path.basename(folder).replace("-", "_"), folder)


def test_loads_add_update_and_set_aside(spark):
    # Made-up exports. Load 2 changes a price, loses a line and has two faulty lines; load 3 repeats load 2 with one of them mended.
    def line(load, order, price, user="U000000001", seq=[0]):
        seq[0] += 1
        return (load, f"O00000000{order}", user, "S000000001", T0, 1, price, "1", seq[0])

    loads = {1: [line(1, 1, 1.0), line(1, 2, 2.0), line(1, 3, 3.0)],
             2: [line(2, 1, 1.5), line(2, 3, None), line(2, 4, 4.0, "U1"), line(2, 5, 5.0)],
             3: [line(3, 1, 1.5), line(3, 3, 3.0), line(3, 4, 4.0), line(3, 5, 5.0)]}
    store, rows = _store(), []
    for load, lines in loads.items():
        rows += lines
        for _ in range(2):  # the second run of a load changes nothing
            line_merge.merge_lines(spark, spark.createDataFrame(lines, RAW_SCHEMAS["export_lines"]), load, store)
            stored = spark.table(store.name(line_merge.LINES)).count()
            quarantine = spark.table(store.name(line_merge.QUARANTINE)).count()
    names = RAW_SCHEMAS["export_lines"].names
    lines, faulty = _replay([dict(zip(names, r)) for r in rows])
    assert sorted(map(tuple, line_merge.current_lines(spark, store).collect())) == lines
    assert [(r[0][-1], r[5], r[6], r[7]) for r in lines] == [("1", 1.5, 1, 2), ("2", 2.0, 1, 1), ("3", 3.0, 1, 1), ("4", 4.0, 3, 3), ("5", 5.0, 2, 2)]
    assert stored == 6 and quarantine == len(faulty) == 2
    reasons = {r.order_id[-1]: r.reason for r in spark.table(store.name(line_merge.QUARANTINE)).collect()}
    assert reasons == {"3": "final_unit_price is missing", "4": "user_id is not 10 characters long"}
    with pytest.raises(ValueError):
        line_merge.merge_lines(spark, spark.createDataFrame(loads[1], RAW_SCHEMAS["export_lines"]), 1, store)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_equal_a_replay(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    lines, _ = _replay([r.asDict() for r in read_raw(spark, data_dir, "export_lines").collect()])
    assert sorted(map(tuple, line_merge.order_lines_merge(spark, data_dir).collect())) == lines
