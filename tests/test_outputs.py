"""Files of even size, published versions, and rebalanced partitions."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime

import pytest

from nestloom.plans import counterparties
from nestloom.sinks.even_files import write_even_files
from nestloom.sinks.versions import publish, version_path, versions


def _lines(df):
    return Counter(r[0] for r in df.collect())


def test_no_lines_give_no_files_to_fill(spark, scratch):
    none = spark.createDataFrame([], "n long, line string")
    assert write_even_files(none, "n", "line", scratch + "/out", 3).collect() == []


def test_failed_run_publishes_nothing(spark, scratch):
    def fail(folder):
        spark.range(3).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(spark, scratch, fail)
    assert versions(spark, scratch) == []
    with pytest.raises(FileNotFoundError):
        version_path(spark, scratch)
    assert publish(spark, scratch, lambda folder: spark.range(3).write.parquet(folder)) == 1


def test_rebalancing_gives_exactly_three_partitions(spark, sf_mid):
    found = counterparties.rebalance_partitions(spark, sf_mid)
    assert found.rdd.getNumPartitions() == 3
    sizes = [len(part) for part in found.rdd.glom().collect()]
    assert max(sizes) - min(sizes) <= 3
