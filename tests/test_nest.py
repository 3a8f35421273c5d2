"""The nest join: one row per parent, lists never multiplied, [] when empty, fixed order."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestloom.operators.nest import ChildSpec, attach, group_children, nest, nest_many
from nestloom.plans import counterparties
from tests.tables import make_data_dir


@pytest.fixture(scope="module")
def person_data(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("persons"))
    return make_data_dir(
        spark,
        base,
        person_lines=["7,Ada,Roth", "8,Ben,Okoye", "9,Zoë,Kühn"],
        knowledge_lines=["7,SQL,Expert", "7,Go,Beginner", "7,Risk,Expert", "8,SQL,Expert", "8,ETL,Expert"],
        interest_lines=["7,SQL", "7,Go", "7,Risk", "8,SQL", "8,ETL"],
    )


def test_mixed_key_types_are_refused(spark):
    parent = spark.createDataFrame([(1,)], "id int")
    child = spark.createDataFrame([("1", "x")], "id string, v string")
    with pytest.raises(TypeError):
        nest(parent, child, on="id", into="vs", value="v")


def test_duplicates_empty_children_and_null_keys(spark):
    parent = spark.createDataFrame([(1, "p"), (1, "q"), (2, "r"), (None, "s")], "id int, name string")
    child = spark.createDataFrame([(1, "x"), (1, "x"), (None, "z"), (5, "w")], "id int, v string")
    rows = sorted(nest(parent, child, on="id", into="vs", value="v").collect(), key=lambda r: r.name)
    assert [(r.name, r.vs) for r in rows] == [("p", ["x", "x"]), ("q", ["x", "x"]), ("r", []), ("s", [])]
    empty = child.where(F.lit(False))
    assert all(r.vs == [] for r in nest(parent, empty, on="id", into="vs", value="v").collect())
    absent = nest(parent, child, on="id", into="vs", value="v", empty_if_missing=False)
    assert {r.name: r.vs for r in absent.collect()}["r"] is None


def test_nesting_again_replaces_the_list(spark):
    parent = spark.createDataFrame([(1, ["old"])], "id int, vs array<string>")
    child = spark.createDataFrame([(1, "b"), (1, "a")], "id int, v string")
    once = nest(parent, child, on="id", into="vs", value="v")
    twice = nest(once, child, on="id", into="vs", value="v")
    assert once.columns == ["id", "vs"]
    assert twice.first().vs == ["a", "b"]


def test_child_fields_with_parent_names_stay_apart(spark):
    parent = spark.createDataFrame([("C1", "Bank")], "id string, type string")
    child = spark.createDataFrame([("C1", "AgencyA")], "cid string, type string")
    row = nest(parent, child, on="id", into="ratings", child_key="cid", value=["cid", "type"]).first()
    assert row.type == "Bank" and row.ratings[0].type == "AgencyA"


def test_combiner_derives_fields_from_the_list(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1, 3), (1, 4)], "id int, v int")
    out = nest(parent, child, on="id", into="vs", value="v",
               combine=lambda vs: {"n": F.size(vs), "top": F.array_max(vs)})
    assert sorted((r.id, r.vs, r.n, r.top) for r in out.collect()) == [(1, [3, 4], 2, 4), (2, [], 0, None)]


def test_group_by_computed_key_keeps_records_whole(spark):
    child = spark.createDataFrame([("C1", "Kestrel"), ("C1", "KESTREL"), ("C1", "Orbis")], "cid string, type string")
    out = group_children(child, [child["cid"], F.upper(child["type"])], value=["cid", "type"],
                         into="ratings", key_names=["cid", "agency"], count="n")
    rows = {r.agency: r for r in out.collect()}
    assert [r.type for r in rows["KESTREL"].ratings] == ["KESTREL", "Kestrel"] and rows["KESTREL"].n == 2


def test_multi_child_plan_shuffles_the_parent_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parent = spark.range(100).select(F.col("id").alias("k"))
        a = spark.range(1000).select((F.col("id") % 100).alias("k"), F.col("id").alias("a"))
        b = spark.range(1000).select((F.col("id") % 50).alias("k"), F.col("id").alias("b"))
        out = nest_many(parent, [ChildSpec(a, on="k", into="as_", value="a"), ChildSpec(b, on="k", into="bs", value="b")])
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 3
        assert "Python" not in plan and "BatchEvalPython" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


pairs = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", "B", "é", "", "a b"])), max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parents=st.lists(st.integers(0, 8), max_size=12), children=pairs, parts=st.integers(1, 5))
def test_nest_equals_dictionary_model_under_any_partitioning(spark, parents, children, parts):
    parent = spark.createDataFrame([(i, k) for i, k in enumerate(parents)], "row int, id int").repartition(parts)
    child = spark.createDataFrame(children, "id int, v string").repartition(parts)
    model = defaultdict(list)
    for k, v in children:
        model[k].append(v)
    expected = sorted((i, k, sorted(model.get(k, []))) for i, k in enumerate(parents))
    got = sorted((r.row, r.id, r.vs) for r in nest(parent, child, on="id", into="vs", value="v").collect())
    assert got == expected


def test_large_texts_are_attached_without_being_sorted_or_kept(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "n int, id string")
    texts = spark.createDataFrame([("a", "long"), ("c", "unused")], "k string, text string")
    found = attach(parents, texts, "id", "k", {"text": F.lit("none")})
    assert sorted((r.n, r.text) for r in found.collect()) == [(1, "long"), (2, "long"), (3, "none"), (4, "none")]
    with pytest.raises(TypeError):
        attach(parents, texts, "n", "k", {"text": F.lit("none")})
