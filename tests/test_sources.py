"""Readers: CSV bound by name, saved HTML page files, landed JSON files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T
from orderlens.sources.files import arrow_address
from orderlens.sources.payloads import read_payload_files
from orderlens.sources.tables import RAW_SCHEMAS, read_csv


def test_csv_keeps_identifiers_as_text_and_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-csv-")
    with open(os.path.join(folder, "lines.csv"), "w") as f:
        # Made-up export with columns in another order and one extra column.
        f.write("extra,sku_ID,order_ID,user_ID,order_time,quantity,final_unit_price,promise,row_seq\n")
        f.write("x,123456789d,0012345e10,U000000001,2024-03-01 10:00:05,2,3.5,-,1\n")
        f.write("y,S000000002,O000000002,U000000002,not a time,,1.25,1,2\n")
    df = read_csv(spark, folder, RAW_SCHEMAS["order_lines"], timestamp_columns=["order_time"])
    assert df.schema == RAW_SCHEMAS["order_lines"] or [f.dataType for f in df.schema] == \
        [f.dataType for f in RAW_SCHEMAS["order_lines"]]
    rows = sorted(df.collect(), key=lambda r: r.row_seq)
    assert rows[0].order_id == "0012345e10" and rows[0].sku_id == "123456789d" and rows[0].promise == "-"
    assert rows[0].order_time == dt.datetime(2024, 3, 1, 10, 0, 5) and rows[0].quantity == 2
    assert rows[1].order_time is None and rows[1].quantity is None
    assert isinstance(df.schema["order_time"].dataType, T.TimestampNTZType)


@pytest.mark.parametrize("folder,address", [("s3a://bucket/ckpt", "s3://bucket/ckpt"), ("s3n://b/x", "s3://b/x"), ("dbfs:/mnt/x", "/dbfs/mnt/x"),
                                            ("dbfs:///x", "/dbfs/x"), ("file:///tmp/x", "/tmp/x"), ("file:/tmp/x", "/tmp/x"), ("/tmp/s3a://x", "/tmp/s3a://x"),
                                            ("hdfs://name:8020/x", "hdfs://name:8020/x"), ("gs://b/x", "gs://b/x")])
def test_folders_that_arrow_names_otherwise(folder, address):
    assert arrow_address(folder) == address


def test_landed_json_files(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-json-")
    with open(os.path.join(folder, "r1.json"), "w") as f:
        f.write('{\n  "jobs": [{"id": 7, "data": {"longitude": "-87.6", "latitude": 41.8}}],\n  "totalCount": 1\n}')
    with open(os.path.join(folder, "r2.json"), "w") as f:
        f.write('{"jobs": [], "totalCount": 0, "filter": {"locations": {"all": [{"key": "X", "doc_count": 17}]}}}')
    rows = {r.file_name: r for r in read_payload_files(spark, folder).collect()}
    assert rows["r1.json"].jobs[0].data.longitude == "-87.6"
    assert rows["r2.json"].filter.locations.all[0]["doc_count"] == "17"


def test_csv_keeps_quoted_text_and_rejects_missing_columns(spark, tmp_path):
    # Made-up export with quotes, a comma, a line break and a NaN price.
    (tmp_path / "x.csv").write_text('price,name\n1.5,"a ""b"", c"\nNaN,"two\nlines"\n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("price", T.DoubleType())])
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect())) == [('a "b", c', 1.5), ("two\nlines", None)]
    wider = T.StructType([*schema.fields, T.StructField("gone", T.LongType())])
    with pytest.raises(ValueError, match="gone"):
        read_csv(spark, str(tmp_path), wider)
    assert read_csv(spark, str(tmp_path), wider, optional_columns=["gone"]).where("gone is null").count() == 2
