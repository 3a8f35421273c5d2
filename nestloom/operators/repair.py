"""Puts the fields of shifted lines back in place.

A line with a field missing or one too many still holds most of its record. What
is usual in each place is learnt from whole lines: the frequent values, and the
shapes of all values. Dynamic programming then aligns a line's fields with the
places, in order, at the least cost: for fields that are unusual where they
stand, for places left empty and for fields left over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.functions.fields import split_fields
from nestloom.sources.feeds import FeedLayout

#: Costs of a place without a field and of a field without a place, and the most that an unusual field costs.
EMPTY, LEFT_OVER, UNUSUAL = 3.0, 3.5, 14.0
#: So many of the most frequent values and shapes are kept for each place.
KEPT = 500
_TRACKED = 10_000
_VALUE_SHARE = 0.9
#: A value that is rarer than this in every place says little about where it belongs.
_RARE = 1e-4


def shape(text: Column) -> Column:
    """A text with runs of small letters, capitals and digits written as a, A and 9."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), "[0-9]+", "9")


def usual_fields(tokens: DataFrame, width: int) -> dict[tuple[str, str], np.ndarray]:
    """How common values and shapes are in each of ``width`` places, learnt from lists of exactly that length.

    Summaries of bounded size find the frequent ones, so nothing is shuffled.
    """
    whole = tokens.where(F.size("tokens") == width)
    top = lambda text, name: F.expr(f"approx_top_k({text}, {KEPT}, {_TRACKED})").alias(name)
    places = whole.select(*(c for i in range(width) for c in (F.get("tokens", i).alias(f"v{i}"), shape(F.get("tokens", i)).alias(f"s{i}"))))
    found = places.agg(F.count("*").alias("n"), *(top(f"{kind}{i}", f"{kind}{i}") for i in range(width) for kind in "vs")).first()
    usual: dict[tuple[str, str], np.ndarray] = {}
    for i in range(width):
        for kind in "vs":
            for entry in found[f"{kind}{i}"] or []:
                if entry["count"] >= _RARE * found["n"]:
                    usual.setdefault((kind, entry["item"]), np.zeros(width))[i] = entry["count"] / found["n"]
    return usual


def align(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the field for each place (-1: none) at the least total cost, and that cost.

    ``costs`` has a line, field and place in each dimension. Of equal ways, the
    one that fills earlier places is taken.
    """
    lines, fields, places = costs.shape
    empty = EMPTY + 1e-6 * np.arange(places, 0, -1)
    best = np.full((fields + 1, places + 1, lines), np.inf)
    way = np.zeros((fields + 1, places + 1, lines), np.int8)
    best[0, 0] = 0
    for i in range(fields + 1):
        for j in range(places + 1):
            if i or j:
                ways = np.stack([
                    best[i - 1, j - 1] + costs[:, i - 1, j - 1] if i and j else np.full(lines, np.inf),
                    best[i, j - 1] + empty[j - 1] if j else np.full(lines, np.inf),
                    best[i - 1, j] + LEFT_OVER if i else np.full(lines, np.inf),
                ])
                way[i, j] = ways.argmin(axis=0)
                best[i, j] = ways.min(axis=0)
    chosen = np.full((lines, places), -1)
    at_field, at_place, line = np.full(lines, fields), np.full(lines, places), np.arange(lines)
    for _ in range(fields + places):
        step = np.where((at_field > 0) | (at_place > 0), way[at_field, at_place, line], 3)
        match = step == 0
        chosen[line[match], at_place[match] - 1] = at_field[match] - 1
        at_field, at_place = at_field - np.isin(step, (0, 2)), at_place - np.isin(step, (0, 1))
    return chosen, best[fields, places]


def repair_lines(lines: DataFrame, layout: FeedLayout, line_id: str = "line_id", line: str = "line") -> DataFrame:
    """A proposed record for each line that has not exactly the layout's number of fields: id, the fields as text, and ``cost``.

    Each value is one of the line's fields, unchanged, or null; they keep the
    line's order. ``cost`` is 0 or more, and higher for less plausible records.
    Null lines have no row. Blank lines get a record of nulls or empty texts.
    """
    width, fields = len(layout.fields), list(layout.fields)
    tokens = lines.where(F.col(line).isNotNull()).select(F.col(line_id).alias("line_id"), split_fields(F.col(line), layout.separator).alias("tokens"))
    usual = lines.sparkSession.sparkContext.broadcast(usual_fields(tokens, width))
    unknown = np.zeros(width)

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = usual.value
        for batch in batches:
            for n, rows in batch.groupby(batch["tokens"].map(len)):
                share = np.array([
                    [_VALUE_SHARE * known.get(("v", t), unknown) + (1 - _VALUE_SHARE) * known.get(("s", s), unknown) for t, s in zip(ts, ss)]
                    for ts, ss in zip(rows["tokens"], rows["shapes"])
                ]).reshape(len(rows), n, width)
                belongs = share / (share.sum(axis=2, keepdims=True) + _RARE)
                chosen, cost = align(np.minimum(-np.log(np.maximum(belongs, 1e-300)), UNUSUAL))
                values = [[ts[k] if k >= 0 else None for k in row] for ts, row in zip(rows["tokens"], chosen)]
                yield pd.DataFrame(values, columns=fields, dtype=object).assign(line_id=rows["line_id"].to_numpy(), cost=cost)[["line_id", *fields, "cost"]]

    odd = tokens.where(F.size("tokens") != width).withColumn("shapes", F.transform("tokens", shape))
    id_type = odd.schema["line_id"].dataType.simpleString()
    schema = f"line_id {id_type}, {', '.join(f'{name} string' for name in fields)}, cost double"
    return odd.mapInPandas(propose, schema).withColumnRenamed("line_id", line_id)
