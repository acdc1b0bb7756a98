"""The command-line runner: job discovery, writing a result, and rejecting unknown jobs."""

import os
import tempfile

import pytest

from orderlens.__main__ import available_jobs, main, run
from orderlens.plans import retail

from .compare import assert_same_rows, spark_pdf


def test_jobs_are_the_plan_queries():
    jobs = available_jobs()
    assert {"click_latency_histogram", "delivery_ols", "job_listings", "membership_prediction"} <= set(jobs)
    assert "curated_tables" not in jobs and "curate_order_lines" not in jobs
    assert all(not name.startswith("_") for name in jobs)


def test_run_writes_the_job_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="orderlens-cli-"), "coverage")
    run(spark, "delivery_coverage", sf0001, out=out)
    written = spark_pdf(spark.read.parquet(out))
    assert_same_rows(written, spark_pdf(retail.delivery_coverage(spark, sf0001)))


def test_unknown_job_and_missing_arguments_exit(spark, sf0001):
    with pytest.raises(SystemExit):
        run(spark, "no_such_job", sf0001)
    with pytest.raises(SystemExit):
        main(["delivery_coverage"])
