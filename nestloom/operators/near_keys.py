"""Keys that differ by at most two typing mistakes, found without comparing all with all.

Two texts that are at most two insertions, deletions or replacements apart
become equal when at most two characters are deleted from each. So every key is
indexed under all that is left of it after up to two deletions, and only keys
that share an entry are compared. Long keys have too many deletions; they are
cut into three parts, of which two such keys always share one, moved by at most
two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTANCE = 2
#: Keys up to this length are indexed by deletions, and keys from LONG on by parts. Any two near keys have one way in common.
SHORT, LONG = 34, 33


def _without(text: Column, at: Column) -> Column:
    return F.concat(F.substring(text, 1, at - 1), F.substring(text, at + 1, F.length(text)))


def _deletions(text: Column) -> Column:
    """The text and all that is left of it after one or two deletions."""
    places = lambda t, first: F.when(F.length(t) >= first, F.sequence(first, F.length(t))).otherwise(F.array().cast("array<int>"))
    one = F.transform(places(text, F.lit(1)), lambda i: _without(text, i))
    # the second deletion is at or behind the first, so each pair of places comes once
    two = F.flatten(F.transform(places(text, F.lit(1)), lambda i: F.transform(places(_without(text, i), i), lambda j: _without(_without(text, i), j))))
    return F.concat(F.array(text), one, two)


def _parts(text: Column, length: Column, moves: range) -> Column:
    """The three parts of a text of this length, each also read a few places to the left and right."""
    third = F.floor(length / 3).cast("int")
    places = [(k, third * k + 1, third if k < 2 else length - third * 2) for k in range(3)]
    return F.array(*(
        F.concat_ws("\0", length.cast("string"), F.lit(str(k)), F.substring(text, start + move, size)) for k, start, size in places for move in moves
    ))


def _entries(text: Column, sought: bool) -> Column:
    length = F.length(text)
    moves = range(-DISTANCE, DISTANCE + 1)
    parts = F.concat(*(_parts(text, length + d, moves) for d in moves)) if sought else _parts(text, length, range(1))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.when(length <= SHORT, _deletions(text)).otherwise(none), F.when(length >= LONG, parts).otherwise(none)))


def _index(df: DataFrame, key: str, name: str, sought: bool) -> DataFrame:
    """A row for each entry of each key; short hashes stand for both, as there are over a hundred entries of a key."""
    # With a fixed number of partitions, a short list of keys isn't put into one task before it grows to its entries.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias(name)).repartition(parts, name).distinct()
    folded = keys.select(F.hash(name).alias(name), _folded(name).alias("folded"))
    return folded.select(name, F.explode(_entries(F.col("folded"), sought)).alias("entry")).select(name, F.xxhash64("entry").alias("entry"))


def _folded(text: str) -> Column:
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def nearest_keys(sought: DataFrame, known: DataFrame, key: str = "id", into: str = "near") -> DataFrame:
    """The keys of ``known`` nearest to each key of ``sought``: ``key``, ``into`` and ``distance``.

    Distance counts inserted, deleted and replaced characters, where a to z
    count as A to Z. All known keys at the smallest distance have a row each, if
    that is two or less; a key without any has none. Null keys match nothing.
    """
    # Spark judges an index by the size of its keys and would send it whole to every task, so the join is named.
    pairs = _index(sought, key, "_s", True).hint("merge").join(_index(known, key, "_k", False), "entry").select("_s", "_k").distinct()
    texts = lambda df, name, number: df.where(F.col(key).isNotNull()).select(F.col(key).alias(name)).distinct().withColumn(number, F.hash(name))
    # Keys may share a hash; their distance tells which of them are near.
    pairs = pairs.join(texts(sought, "_sought", "_s"), "_s").join(texts(known, "_known", "_k"), "_k").select("_sought", "_known")
    pairs = pairs.withColumn("distance", F.levenshtein(_folded("_sought"), _folded("_known"), DISTANCE)).where("distance >= 0")
    least = pairs.groupBy("_sought", "distance").agg(F.collect_set("_known").alias("found")).groupBy("_sought").agg(F.min_by(F.struct("distance", "found"), "distance").alias("r"))
    return least.select(F.col("_sought").alias(key), F.explode("r.found").alias(into), F.col("r.distance").alias("distance"))
