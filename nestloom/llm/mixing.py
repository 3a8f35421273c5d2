"""Mixes the documents of several sources in given proportions by weighted fair queueing.

Documents of a source queue in shuffled order; once the queue is through, it
starts again, up to a fixed number of times. A word's virtual finish time is
the count of its source's words up to it, divided by the source's target. In
the order of these times every source delivers its words in proportion to its
target at any moment. As the targets add up to the budget, the budget is used
up at time 1 exactly, which is where the queue is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.llm.common import stored

#: A source's queue is summed in so many stretches, so that no source is summed by one task.
STRETCHES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weight: Column, repeats: int, source: str = "source", size: str = "source_size") -> DataFrame:
    """Adds ``target``: the source's share of all sizes by weight, at most ``repeats`` times its own size.

    What a source can't deliver is shared among the others by weight. Sources
    are few beside documents; their table is ordered as a whole.
    """
    most = repeats * F.col(size)
    order = Window.orderBy(most / F.col("weight"), F.col(source).asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum(size).over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(after)
    found = sizes.withColumn("weight", weight.cast("double")).withColumn("level", level)
    full = most <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~full, F.col("level"))).over(everything)
    return found.withColumn("target", F.when(full, most.cast("double")).otherwise(shared * F.col("weight"))).drop("level")


def mix(docs: DataFrame, weight: Column, doc_id: str = "doc_id", source: str = "source", text: str = "text", repeats: int = 3, seed: int = 7) -> DataFrame:
    """One row for each document, in the order of the mix: id, source, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``finish``.

    ``weight`` is an expression over the table of sources (columns ``source``,
    ``source_size``). ``taken`` counts the words that the mix takes of the
    document, repeats included, ``copies`` how often the mix begins it and
    ``finish`` is the virtual time at which its first copy ends. The last
    document that a source delivers may be taken in part. Null texts have size
    0 and are never taken; a null source is a source. Rows with equal ids are
    documents of their own.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col(doc_id))
    sized = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), shuffled.alias("place"))
    sized = stored(sized.withColumn("stretch", F.pmod(F.shiftright("place", 52), F.lit(STRETCHES))), "mix-sizes")
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    queue = Window.partitionBy("source").orderBy("stretch")
    sources = targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")), weight, repeats)
    stretches = stretches.withColumn("ahead", F.sum("words").over(queue) - F.col("words"))
    same = F.col("s.source").eqNullSafe(F.col("d.source"))
    stretches = stretches.alias("d").join(sources.alias("s"), same).select("d.source", "stretch", "ahead", "source_size", "target")
    rows = sized.alias("d").join(stretches.alias("s"), same & (F.col("d.stretch") == F.col("s.stretch")))
    within = Window.partitionBy("d.source", "d.stretch").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("id", "d.source", "size", "source_size", "target", (F.col("ahead") + F.sum("size").over(within) - F.col("size")).alias("before"))
    each = [F.greatest(F.lit(0), F.least("size", F.floor("target") - F.col("before") - k * F.col("source_size"))) for k in range(repeats)]
    return rows.select(
        F.col("id").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target",
        sum(each[1:], each[0]).cast("long").alias("taken"),
        sum((F.when(e > 0, 1).otherwise(0) for e in each[1:]), F.when(each[0] > 0, 1).otherwise(0)).alias("copies"),
        F.when(F.col("target") > 0, (F.col("before") + F.col("size")) / F.col("target")).alias("finish"),
    ).orderBy(F.col("finish").asc_nulls_last(), doc_id)
