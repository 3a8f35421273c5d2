"""Language-model scores of texts by context-tree weighting over bytes.

A text is read as its words, lower-cased in A-Z, with one blank between them
and a line end after the last. Every byte is eight binary decisions. Each
decision has a node for every context of 0 to ``depth`` preceding bytes; a node
holds the zeros and ones seen there and the Krichevsky-Trofimov probability of
that count. Context-tree weighting mixes the estimates of all depths: a node's
weight is half its own estimate and half the product of its children.

Counting and weighting run as aggregations over the distinct byte runs of
``depth + 1`` bytes, level by level, so the tree may outgrow any machine. For
scoring, only runs and words with at least a fixed share of all occurrences
are broadcast (there can't be more of them than ``1 / share``); the others are
looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.llm.common import chunks, passing, stored, texts_of, word_hashes

DEPTH = 5
#: At most so many words, and so many byte runs, are held by every worker.
HELD = 1 << 21
#: Distinct byte runs or words that a counting task gathers before it hands them on.
GATHERED = 2_000_000


@dataclass
class Model:
    """``words``: key, n (occurrences in the texts learned from); ``runs``: key, n, code (log10 probability of the last byte after the others)."""

    depth: int
    words: DataFrame
    runs: DataFrame
    ends: int
    tokens: int
    distinct: int
    positions: int


def _runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte run that ends at each byte of each text, as a number, and the length of each text with its end."""
    start = b"\n" * depth
    texts = [b" ".join(t.lower().split()) for t in texts]
    buffer = np.frombuffer(start + start.join(t + b"\n" for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    run = np.zeros(len(buffer) - depth, np.int64)
    for j in range(depth + 1):
        run |= buffer[depth - j : len(buffer) - j].astype(np.int64) << (8 * j)
    own = np.ones(len(run), bool)
    after = np.cumsum(sizes + depth)[:-1] - depth
    for j in range(depth):
        own[after + j] = False
    return run[own], sizes


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    keys, sizes = word_hashes(texts)
    return (keys >> np.uint64(1)).astype(np.int64), sizes


class _Counts:
    """Sums counts by key until there are many."""

    def __init__(self, word: bool):
        self.word, self.parts, self.held = word, [], 0

    def add(self, keys: np.ndarray, learn: np.ndarray) -> Iterator[pa.RecordBatch]:
        seen, n = np.unique(keys[learn], return_counts=True)
        self.parts.append((seen, n))
        self.held += len(seen)
        if not self.word and not learn.all():  # runs only of other texts get their place in the tree
            other = np.unique(keys[~learn])
            self.parts.append((other, np.zeros(len(other), np.int64)))
            self.held += len(other)
        if self.held > GATHERED:
            self.merge()
            if self.held > GATHERED // 2:
                yield from self.hand_on()

    def merge(self) -> None:
        if len(self.parts) > 1:
            keys, place = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
            self.parts = [(keys, np.bincount(place, np.concatenate([n for _, n in self.parts]), len(keys)).astype(np.int64))]
        self.held = sum(len(k) for k, _ in self.parts)

    def hand_on(self) -> Iterator[pa.RecordBatch]:
        self.merge()
        for keys, n in self.parts:
            for at in range(0, len(keys), 100_000):
                k = keys[at : at + 100_000]
                yield pa.record_batch({"word": np.full(len(k), self.word), "key": k, "n": n[at : at + 100_000]})
        self.parts, self.held = [], 0


def _counter(depth: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = _Counts(True), _Counts(False)
        for batch in batches:
            texts, learn = texts_of(batch["text"]), np.array(batch["learn"].to_pylist(), bool)
            for a, b in chunks(texts):
                keys, sizes = _runs(texts[a:b], depth)
                yield from runs.add(keys, np.repeat(learn[a:b], sizes))
                taught = [t for t, x in zip(texts[a:b], learn[a:b]) if x]
                if taught:
                    keys = _word_keys(taught)[0]
                    yield from words.add(keys, np.ones(len(keys), bool))
        yield from words.hand_on()
        yield from runs.hand_on()

    return count


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 7, stepped back to x."""
    x = x.cast("double")
    y = x + 7
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(
        x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    )


def _bits(runs: DataFrame, *keep: str) -> DataFrame:
    """Each run's eight decisions: ``node`` (context bytes, then the byte's earlier bits behind a leading 1) and ``bit``."""
    at = runs.select("key", *keep, F.explode(F.sequence(F.lit(0), F.lit(7))).alias("j"))
    return at.select(
        *keep, "key",
        F.expr("((key >> 8) << 8) | (1L << j) | ((key & 255) >> (8 - j))").alias("node"),
        F.expr("((key & 255) >> (7 - j)) & 1").alias("bit"),
    )


def _weighted(runs: DataFrame, depth: int, folder: str) -> DataFrame:
    """The log10 probability of each run's last byte, mixed over all depths; the tree's levels are kept in ``folder``."""
    zeros, ones = F.col("zeros"), F.col("ones")
    below = _bits(runs, "n").select("node", (F.col("n") * (1 - F.col("bit"))).alias("zeros"), (F.col("n") * F.col("bit")).alias("ones"), F.lit(0.0).alias("weight"))
    levels = []
    for d in range(depth, -1, -1):
        own = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
        level = below.groupBy("node").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weight").alias("children"))
        level = level.withColumn("own", own)
        if d == depth:
            level = level.withColumn("weight", F.col("own"))
        else:
            top = F.greatest("own", "children")
            level = level.withColumn("weight", top + F.log(F.exp(F.col("own") - top) + F.exp(F.col("children") - top)) - math.log(2))
        stop = F.lit(1.0) if d == depth else F.exp(F.col("own") - math.log(2) - F.col("weight"))
        level = stored(level.select("node", "zeros", "ones", "weight", stop.alias("stop")), f"level-{d}", folder)
        levels.insert(0, level)
        below = level.withColumn("node", F.col("node").bitwiseAND(F.lit((1 << 8 * d) - 1)))  # without the farthest byte
    one, seen = (ones + 0.5) / (zeros + ones + 1), (zeros + ones) > 0
    # mixed: what the depths so far give to a one; open: the weight left for deeper contexts; final: the mix if it ends here
    path = levels[0].select("node", (F.col("stop") * one).alias("mixed"), (1 - F.col("stop")).alias("open"), F.when(seen, one).otherwise(0.5).alias("final"))
    for d in range(1, depth + 1):
        up = path.select(F.col("node").alias("up"), F.col("mixed").alias("m"), F.col("open").alias("o"), F.col("final").alias("f"))
        here = levels[d].withColumn("up", F.col("node").bitwiseAND(F.lit((1 << 8 * d) - 1))).join(up, "up")
        path = here.select(
            "node",
            F.when(seen, F.col("m") + F.col("o") * F.col("stop") * one).otherwise(F.col("m")).alias("mixed"),
            F.when(seen, F.col("o") * (1 - F.col("stop"))).otherwise(F.col("o")).alias("open"),
            F.when(seen, F.col("m") + F.col("o") * one).otherwise(F.col("f")).alias("final"),
        )
    # a context has at most 255 nodes, so each run finds its eight decisions in one row
    context = lambda name: F.shiftright(name, 8).alias("context")
    entry = F.struct(F.col("node").bitwiseAND(F.lit(255)), "final")
    nodes = path.select(context("node"), "node", "final").repartition("context").groupBy("context").agg(F.map_from_entries(F.collect_list(entry)).alias("chances"))
    code = F.expr("""aggregate(sequence(0, 7), 0D, (sum, j) -> sum + log10(abs(
        1 - ((key >> (7 - j)) & 1) - element_at(chances, (1L << j) | ((key & 255) >> (8 - j))))))""")
    return runs.select(context("key"), "key", "n").join(nodes, "context").select("key", "n", code.alias("code"))


def train(docs: DataFrame, text: str = "text", learn: Column | None = None, depth: int = DEPTH) -> Model:
    """Learn from the rows of ``docs`` where ``learn`` holds (all by default).

    Pass every text that will be scored: a byte run that only texts outside
    ``learn`` have gets the code of its longest known context. ``depth`` is 1
    to 6. Null and empty texts count as an end without words.
    """
    if not 1 <= depth <= 6:
        raise ValueError("depth must be 1 to 6")
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    rows = docs.select(F.col(text).alias("text"), learn.alias("learn"))
    found = rows.mapInArrow(_counter(depth), "word boolean, key long, n long")
    counts = stored(found.groupBy("word", "key").agg(F.sum("n").alias("n")), "text-counts")
    words, runs = (counts.where(c).select("key", "n") for c in (F.col("word"), ~F.col("word")))
    ends = rows.where("learn").count()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    positions = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    with passing(docs.sparkSession, "tree") as folder:
        coded = stored(_weighted(runs, depth, folder), "run-codes")
    return Model(depth, words, coded, ends, tokens + ends, distinct + (ends > 0), positions)


class Lookup:
    """Finds int64 keys (0 or more) among those given, by hashing; a few tables, each for what did not fit into the one before."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = max(4, int(len(keys)).bit_length() + 1)
            slot = self.slot(keys, len(self.tables), bits)
            k, v = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, values.dtype)
            k[slot] = keys  # of several keys for a slot, one stays
            stays = k[slot] == keys
            v[slot[stays]] = values[stays]
            self.tables.append((bits, k, v))
            keys, values = keys[~stays], values[~stays]

    @staticmethod
    def slot(keys: np.ndarray, table: int, bits: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * table + 1)) & (1 << 64) - 1)
        return ((keys.astype(np.uint64) ^ (keys.astype(np.uint64) >> np.uint64(29))) * odd >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it is there."""
        values, there, open_ = np.zeros(len(keys)), np.zeros(len(keys), bool), None
        for i, (bits, k, v) in enumerate(self.tables):
            ask = keys if open_ is None else keys[open_]
            slot = self.slot(ask, i, bits)
            hit = k[slot] == ask
            if open_ is None:
                values, there, open_ = np.where(hit, v[slot], 0.0), hit, np.flatnonzero(~hit)
            else:
                values[open_[hit]], there[open_[hit]] = v[slot[hit]], True
                open_ = open_[~hit]
        return values, there


def _held(table: DataFrame, value: str, least: float) -> Lookup:
    """The rows that occur ``least`` times or more, on the driver; ``least`` bounds how many there are."""
    rows = table.where(F.col("n") >= F.lit(max(least, 1.0))).select("key", F.col(value).cast("double").alias("v")).toArrow()
    return Lookup(rows["key"].to_numpy(), rows["v"].to_numpy())


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text", held: int = HELD) -> DataFrame:
    """One row for each row of ``docs``: the id and

    * ``n_tokens``, ``n_known``: words and the end; those that the model has seen,
    * ``base_score``: log10 probability under word counts with one added to each,
    * ``score``: log10 probability of the text under the context tree,
    * ``bits_per_byte``: the tree's code length for each byte with the end.

    Ids may repeat or be null. A null or empty text is an end alone.
    """
    spark = docs.sparkSession
    word_table = spark.sparkContext.broadcast(_held(model.words, "n", model.tokens / held))
    run_table = spark.sparkContext.broadcast(_held(model.runs, "code", model.positions / held))
    depth, ends, total = model.depth, model.ends, math.log10(model.tokens + model.distinct + 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_runs = word_table.value, run_table.value
        for batch in batches:
            texts, rows = texts_of(batch["text"]), batch["row"].to_numpy()
            for a, b in chunks(texts):
                words, n = _word_keys(texts[a:b])
                of = np.repeat(np.arange(b - a), n)
                count, there = known_words.find(words)
                keys, sizes = _runs(texts[a:b], depth)
                code, coded = known_runs.find(keys)
                at = np.repeat(np.arange(b - a), sizes)
                base = np.bincount(of, np.where(there, np.log10(count + 1) - total, 0), b - a) + (math.log10(ends + 1) - total)
                yield pa.record_batch({
                    "id": batch["id"][a:b], "row": rows[a:b], "word": pa.nulls(b - a, pa.bool_()), "key": -1 - rows[a:b], "n_tokens": n + 1, "bytes": sizes,
                    "n_known": np.bincount(of, there, b - a).astype(np.int64) + (ends > 0), "base": base, "score": np.bincount(at, code, b - a),
                })
                for is_word, k, doc in ((True, words[~there], of[~there]), (False, keys[~coded], at[~coded])):
                    none = np.zeros(len(k), np.int64)
                    yield pa.record_batch({"id": pa.nulls(len(k), batch["id"].type), "row": rows[a:b][doc], "word": np.full(len(k), is_word), "key": k, "n_tokens": none, "bytes": none, "n_known": none, "base": none.astype(float), "score": none.astype(float)})

    numbered = docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    parts = numbered.mapInArrow(look_up, f"id {numbered.schema['id'].dataType.simpleString()}, row long, word boolean, key long, n_tokens long, bytes long, n_known long, base double, score double")
    rare = model.words.select(F.lit(True).alias("word"), "key", "n", F.lit(0.0).alias("code")).where(F.col("n") < F.lit(max(model.tokens / held, 1.0)))
    rare = rare.unionByName(model.runs.select(F.lit(False).alias("word"), "key", "n", "code").where(F.col("n") < F.lit(max(model.positions / held, 1.0))))
    found = parts.join(rare, ["word", "key"], "left")
    n = F.coalesce("n", F.lit(0))
    sums = found.groupBy("row").agg(
        F.max("id").alias(doc_id),
        F.sum("n_tokens").alias("n_tokens"), F.sum("bytes").alias("bytes"),
        F.sum(F.col("n_known") + F.when(F.col("word") & (n > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(F.col("word"), F.log10(n + 1.0) - total).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.coalesce("code", F.lit(0.0))).alias("score"),
    )
    return sums.select(
        doc_id, "n_tokens", "n_known", "base_score", "score", (-F.col("score") / math.log10(2) / F.col("bytes")).alias("bits_per_byte")
    )
