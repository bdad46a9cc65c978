"""Shared fixtures: one local Spark session, the test table folders, a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from storelens.session import DEFAULT_CONF

TABLES = ["purchases", "shoppers", "products", "stock_levels", "scenarios"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storelens-test-")
    builder = SparkSession.builder.master("local[*]").appName("storelens-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_query(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_match(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison with a float tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=repr)
    b = sorted((tuple(r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    key = lambda r: tuple((0, "") if x is None else (1, _norm(x, 3) if isinstance(x, float) else x) for x in r)  # sort key
    a = sorted(a, key=lambda r: repr(key(r)))
    b = sorted(b, key=lambda r: repr(key(r)))
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"width {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} vs {rb}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=10 ** (-digits)):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""
