"""Lookups whose frequent keys don't end up in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent from this share of all rows on, so there are fewer than 100 such keys.
FREQUENT_SHARE = 0.01
#: A summary of so many keys finds every frequent one.
_TRACKED = 10_000
#: At most so many rows of the table are sent to every task.
MOST_SENT = 100_000


def frequent_keys(rows: DataFrame, key: str, share: float = FREQUENT_SHARE) -> list:
    """The keys that at least about ``share`` of all rows have, from a summary of bounded size."""
    present = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("k"))
    found = present.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(k, {int(1 / share)}, {_TRACKED})").alias("top")).first()
    return sorted(r["item"] for r in found["top"] or [] if r["count"] >= share * found["n"])


def lookup(rows: DataFrame, table: DataFrame, on: str, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Left join of ``rows`` with ``table`` where ``on`` equals the table's ``key``; each match gives a row.

    Rows with a frequent key stay where they are and get the few table rows of
    these keys sent to them; all others are shuffled. Should the frequent keys
    have more than ``MOST_SENT`` rows in the table, all rows are shuffled. The
    result is the same either way. Column names of both sides must differ.
    """
    frequent = frequent_keys(rows, on, share)
    is_frequent = lambda name: F.coalesce(F.col(name).isin(frequent), F.lit(False))
    sent = table.where(is_frequent(key))
    if not frequent or sent.limit(MOST_SENT + 1).count() > MOST_SENT:
        return rows.join(table, F.col(on) == F.col(key), "left")
    near = rows.where(is_frequent(on)).join(F.broadcast(sent), F.col(on) == F.col(key), "left")
    return near.unionByName(rows.where(~is_frequent(on)).join(table, F.col(on) == F.col(key), "left"))
