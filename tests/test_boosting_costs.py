"""Test resource usage when training boosted trees on large tables."""

import re
import threading

import pytest

from riskframe import runtime
from riskframe.operators.splitting import stratify

HUGE_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def applicants(spark):
    columns = (
        "id % 50 AS x",
        "string(id % 7) AS level",
        "int(id % 50 + id % 23 > 50) AS y",
        "id % 3 AS fold",
    )
    return spark.range(0, 900, 1, 2).selectExpr("id", *columns)


def test_cache_reservations_within_capacity_are_concurrent_after_failure(spark):
    capacity = runtime.get_cache_capacity(spark)
    barrier = threading.Barrier(3, timeout=20)
    with pytest.raises(KeyError), runtime.cache_room(spark, 2 * capacity):
        raise KeyError

    def reserve_and_wait(_) -> int:
        with runtime.cache_room(spark, capacity // 3):
            return barrier.wait()

    assert capacity > 0 and sorted(
        runtime.map_concurrently(spark, reserve_and_wait, range(3))
    ) == [0, 1, 2]
