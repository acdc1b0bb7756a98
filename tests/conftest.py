import os
import tempfile

import pytest

from orderlens.session import build_session

TABLES = ["order_lines", "deliveries", "click_log", "shoppers", "forum_pages", "job_payloads"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="orderlens-test-ckpt-")
    session = build_session("local[4]", "orderlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="orderlens-wh-"),
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
