"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tarmac-test-"))
    yield session


def canonical(value):
    """A comparable, hashable form of a result value (NaN equal to NaN, lists as tuples)."""
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def canonical_rows(rows) -> list[tuple]:
    return [tuple(canonical(v) for v in r) for r in rows]


def as_multiset(rows) -> list[tuple]:
    return sorted(canonical_rows(rows), key=repr)
