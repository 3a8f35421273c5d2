"""Nearest keys against a comparison of all with all."""

from __future__ import annotations

import random

import pytest

from nestloom.operators.near_keys import nearest_keys


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def folded(text: str) -> str:
    return "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in text)


@pytest.mark.parametrize("lengths", [(0, 6), (8, 14), (30, 40), (70, 75)])
def test_nearest_keys_equal_brute_force(spark, lengths):
    rng = random.Random(lengths[1])
    signs = "abAB1_ é日"
    known = ["".join(rng.choices(signs, k=rng.randint(*lengths))) for _ in range(60)]
    sought = []
    for text in known * 2:  # made-up typing mistakes, one to four in each key
        for _ in range(rng.randint(1, 4)):
            at, kind = rng.randint(0, len(text)), rng.choice(["insert", "delete", "replace"])
            text = text[:at] + ("" if kind == "delete" else rng.choice(signs)) + text[at + (kind != "insert") :]
        sought.append(text)
    wanted = set()
    for a in set(sought):
        near = {b: distance(folded(a), folded(b)) for b in set(known)}
        wanted |= {(a, b, n) for b, n in near.items() if n == min(near.values()) <= 2}
    column = lambda keys: spark.createDataFrame([(k,) for k in [*keys, None]], "id string")
    found = nearest_keys(column(sought), column(known))
    assert {tuple(r) for r in found.collect()} == wanted and wanted
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_the_index_of_keys_is_not_sent_to_every_task(spark):
    keys = spark.range(2000).selectExpr("concat('KEY_', lpad(id, 9, '0')) as id")
    found = nearest_keys(keys.where("id like '%7'").selectExpr("concat(id, 'X') as id"), keys)
    assert found.where("distance = 1").count() == 200
    found.collect()
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [entry" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
