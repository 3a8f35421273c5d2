"""Repair of lines whose fields have shifted."""

from __future__ import annotations

import itertools
import random

import numpy as np

from nestloom.operators.repair import EMPTY, LEFT_OVER, align, repair_lines
from nestloom.sources.feeds import RATING


def test_alignment_costs_as_little_as_any(spark):
    rng = np.random.default_rng(3)
    for fields, places in [(0, 3), (1, 3), (2, 2), (4, 3), (6, 3)]:
        costs = rng.uniform(0, 9, (20, fields, places))
        chosen, cost = align(costs)
        for line in range(20):
            least = min(
                sum(costs[line, f, p] for f, p in zip(some, at)) + EMPTY * (places - k) + LEFT_OVER * (fields - k)
                for k in range(min(fields, places) + 1)
                for some in itertools.combinations(range(fields), k) for at in itertools.combinations(range(places), k)
            )
            used = [f for f in chosen[line] if f >= 0]
            assert used == sorted(set(used)) and abs(cost[line] - least) < 1e-4


def test_damaged_lines_get_their_values_back(spark):
    """Invented ratings; each damaged line has lost a field or got one too many."""
    rng = random.Random(2)
    whole, damaged, wanted = [], [], {}
    for i in range(900):
        day = lambda year: f"{year}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        record = [f"ABC_{i:06}", rng.choice(["Orbis", "Kestrel", "HALVARD"]), rng.choice(["A", "AA", "B1", "BBB+", "Baa3"]), day(2012), day(2015)]
        if i % 3:
            whole.append((i, ";".join(record)))
            continue
        gone = rng.choice([1, 2, None])
        wanted[i] = [None if k == gone else v for k, v in enumerate(record)]
        fields = [v for v in wanted[i] if v is not None] if gone else [record[0], str(i), *record[1:]]
        damaged.append((i, ";".join(fields)))
    odd = [(1000, ""), (1001, ";;;"), (1002, None), (1003, "one;" * 40 + "last"), (1004, "ABC_000001;Orbis;A;2012-01-01;2013-01-01;legacy")]
    lines = spark.createDataFrame(whole + damaged + odd, "line_id long, line string")
    found = {r["line_id"]: r for r in repair_lines(lines, RATING).collect()}
    assert set(found) == set(wanted) | {1000, 1001, 1003, 1004}
    right = sum([found[i][name] for name in RATING.fields] == values for i, values in wanted.items())
    assert right >= 0.98 * len(wanted)
    assert [found[1004][name] for name in RATING.fields] == odd[-1][1].split(";")[:5]
    assert found[1004]["cost"] < found[1003]["cost"] and min(r["cost"] for r in found.values()) >= 0
    assert repair_lines(lines.limit(0), RATING).collect() == []
