"""Lookups with frequent keys, and values derived from children while they are grouped."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nestloom.operators import frequent_keys, lookup, nest, summarize


@pytest.fixture(scope="module")
def rows(spark):
    """A tenth of all rows has one id, and some have none."""
    key = F.when(F.col("n") % 10 == 0, "hot").when(F.col("n") % 97 == 1, None).otherwise(F.concat(F.lit("k"), F.col("n") % 1000))
    return spark.range(20_000).withColumnRenamed("id", "n").withColumn("k", key).repartition(6).cache()


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([("hot", 1), ("hot", 2), ("k11", 3), ("k12", 4), ("k12", 5), (None, 6)], "id string, v int")


@pytest.mark.parametrize("most", [100_000, 1])
def test_lookup_equals_left_join(monkeypatch, rows, table, most):
    monkeypatch.setattr("nestloom.operators.lookups.MOST_SENT", most)
    found, wanted = lookup(rows, table, "k", "id"), rows.join(table, F.col("k") == F.col("id"), "left")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, wanted.collect()))


def test_rows_of_a_frequent_key_stay_in_several_tasks(spark, rows, table):
    assert frequent_keys(rows, "k") == ["hot"]
    found = lookup(rows, table, "k", "id").where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(found) == 6 and sum(r["count"] for r in found) == 4000
    assert lookup(rows.limit(0), table, "k", "id").count() == 0


def test_summary_equals_what_a_list_gives(spark, rows, table):
    parent = table.withColumnRenamed("id", "k")
    found = summarize(parent, rows, "k", {"children": F.count("*"), "last": F.max("n")}, defaults={"children": F.lit(0)})
    listed = nest(parent, rows, "k", "items", value="n").select("k", "v", F.size("items").alias("children"), F.array_max("items").alias("last"))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, listed.collect()))
    assert "collect_list" not in found._jdf.queryExecution().toString()
    with pytest.raises(TypeError, match="key types differ"):
        summarize(parent, rows, "k", {"children": F.count("*")}, child_key="n")
