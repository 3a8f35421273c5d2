"""Finds paragraphs that several documents share, exactly or nearly, by MinHash banding.

A paragraph is a line of the text. Signatures of its runs of five words are cut
into bands tuned for high recall, colliding paragraphs are compared by exact
Jaccard similarity, and all but the first paragraph of each component can go.

A passage can also repeat inside long lines that are otherwise different. So
pieces of long lines are looked up too. Where a piece begins depends only on the
words near by, and any ``PASSAGE`` words in a row hold a whole piece.

Passages with a changed word here and there, or with other line breaks, share
only short pieces. These are taken from the whole text, and count where two
documents have them in the same order over ``PASSAGE`` words or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.llm import near
from nestloom.llm.common import chunks, mixed, passing, shingles, stored, texts_of
from nestloom.llm.dart_minhash import buckets

COORDINATES = 44
THRESHOLD = 0.8
RECALL = 0.995
#: Shorter paragraphs recur by chance or custom and stay.
LEAST_WORDS = 10
#: Words of a piece, and how long a passage inside longer lines must be to be found for certain.
PIECE, PASSAGE = 25, 50
#: Words of a short piece, and how many equal words in a row hold one for certain.
SHORT, HOLDS_SHORT = 8, 19
#: Short pieces of one passage begin at most so many words apart, and so many words may be added or left out between two.
APART, SHIFT = 40, 3
_SEEDS = mixed(np.arange(1, COORDINATES + 1)) | np.uint64(1)


def _paragraphs(texts: list[bytes], least: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The paragraphs of enough words: their words, text, line number and count of words."""
    found, of, line, words = [], [], [], []
    for i, text in enumerate(texts):
        for k, part in enumerate(text.lower().split(b"\n")):
            if len(part) >= 2 * least - 1 and len(w := part.split()) >= least:
                found.append(b" ".join(w))
                of.append(i)
                line.append(k)
                words.append(len(w))
    return found, np.array(of, np.int64), np.array(line, np.int64), np.array(words, np.int64)


def minhash(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least value of each of ``COORDINATES`` hash functions over the runs of each paragraph (none may be empty)."""
    starts = np.cumsum(sizes) - sizes
    short = codes | np.uint64(1)
    return np.stack([np.minimum.reduceat(short * seed, starts) for seed in _SEEDS], axis=1)


def pieces(parts: list[bytes], words: int = PIECE, within: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of paragraphs: their paragraph, first word (from 0) and a hash of their words.

    Among ``within - words + 1`` runs in a row the one with the least hash is a
    piece, so two texts that share a passage choose the same ones in it. A piece
    that repeats in its paragraph is given once.
    """
    codes, sizes = shingles(parts, words)
    width = within - words + 1
    if len(codes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    of, starts = np.repeat(np.arange(len(parts)), sizes), np.cumsum(sizes) - sizes
    first = np.flatnonzero(of[: len(of) - width + 1] == of[width - 1 :])
    least = np.lib.stride_tricks.sliding_window_view(codes, width)
    at = np.unique(np.concatenate([some + least[some].argmin(axis=1) for some in np.array_split(first, len(first) // 100_000 + 1)]))
    content = (codes[at] >> np.uint64(1)).astype(np.int64)
    order = np.lexsort((at, content, of[at]))
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(content[order]) != 0) | (np.diff(of[at][order]) != 0)
    kept = np.sort(order[new])
    return of[at[kept]], at[kept] - starts[of[at[kept]]], content[kept]


def _signer(count: int, rows: int, least: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            for a, b in chunks(texts):
                parts, of, line, words = _paragraphs(texts[a:b], least)
                if not parts:
                    continue
                signature = minhash(*shingles(parts))
                found = buckets(signature, count, rows)
                lists = pa.ListArray.from_arrays(np.arange(0, len(parts) * count + 1, count, dtype=np.int32), found.reshape(-1))
                content = [xxhash.xxh3_64_intdigest(p) >> 1 for p in parts]
                ids = batch["id"][a:b]
                yield pa.record_batch({"id": ids.take(pa.array(of)), "line": line, "first": pa.nulls(len(parts), pa.int64()), "words": words, "content": pa.array(content, pa.int64()), "buckets": lists})
                long = np.flatnonzero(words >= PASSAGE)
                if len(long):
                    part, first, content = pieces([parts[i] for i in long])
                    part, n = long[part], len(first)
                    yield pa.record_batch({"id": ids.take(pa.array(of[part])), "line": line[part], "first": first, "words": np.full(n, PIECE), "content": content, "buckets": pa.nulls(n, lists.type)})

    return sign


def _short_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The short pieces of whole texts: ``at`` counts words from the start of the text; ``place`` is the line and the word in it."""
    for batch in batches:
        texts = texts_of(batch["text"])
        for a, b in chunks(texts):
            of, at, content = pieces(texts[a:b], SHORT, HOLDS_SHORT)
            if not len(of):
                continue
            lines = [text.split(b"\n") for text in texts[a:b]]
            ends = np.cumsum([len(line.split()) for some in lines for line in some])
            line_from = np.cumsum([0, *map(len, lines)])
            word_from = np.append(0, ends)[line_from]
            line = np.searchsorted(ends, word_from[of] + at, side="right")
            first = word_from[of] + at - np.append(0, ends)[line]
            place = ((line - line_from[of]) << 32) + first
            yield pa.record_batch({"id": batch["id"][a:b].take(pa.array(of)), "place": place, "at": at.astype(np.int32), "content": content})


def _loose_passages(source: DataFrame, reported: DataFrame) -> DataFrame:
    """The short pieces (id, line, first, content) of passages that two documents share nearly, or with other line breaks.

    Each document is compared with the first and the next lower one that have
    the same piece, so many copies make few pairs. Lines in ``reported`` (id,
    line) are left out, unless the other document's passage is not in it.
    """
    found = source.mapInArrow(_short_pieces, "id long, place long, at int, content long")
    by_id, columns = Window.partitionBy("content").orderBy("id"), ("id", "place", "at")
    found = found.select("*", *(F.first(c).over(by_id).alias(f"lowest_{c}") for c in columns), *(F.lag(c).over(by_id).alias(f"lower_{c}") for c in columns))
    found = found.where("lower_id is not null")

    def pair(one: str, other: str) -> Column:
        return F.struct(*(F.col(one + c).alias(c) for c in columns), *(F.col(other + c).alias(f"other_{c}") for c in columns))

    lowest = F.when(F.col("lowest_id") != F.col("lower_id"), F.array(pair("", "lowest_"), pair("lowest_", ""))).otherwise(F.array())
    pairs = found.select("content", F.explode(F.concat(F.array(pair("", "lower_"), pair("lower_", "")), lowest)).alias("pair")).select("content", "pair.*")
    line = F.shiftright("place", 32).cast("long")
    pairs = pairs.join(reported.select("id", F.col("line").alias("reported")), (pairs.id == reported.id) & (line == F.col("reported")), "left_anti")

    along = Window.partitionBy("id", "other_id").orderBy("at")
    step, other_step = (F.col(c) - F.lag(c).over(along) for c in ("at", "other_at"))
    follows = (step <= APART) & (other_step > 0) & (F.abs(step - other_step) <= SHIFT)
    chained = pairs.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("passage", F.sum("new").over(along))
    whole = Window.partitionBy("id", "other_id", "passage")
    long = chained.withColumn("length", F.max("at").over(whole) - F.min("at").over(whole) + SHORT).where(F.col("length") >= PASSAGE)
    sides = F.array(F.struct("id", "place"), F.struct(F.col("other_id").alias("id"), F.col("other_place").alias("place")))
    long = long.select("content", F.explode(sides).alias("side")).select("content", "side.*").distinct()
    return long.select("id", line.alias("line"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("first"), "content")


def _runs(least: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = texts_of(batch["text"]), batch["wanted"].to_pylist()
            for a, b in chunks(texts):
                parts, of, _, _ = _paragraphs(texts[a:b], least)
                found = {}
                for part, i in zip(parts, of):
                    content = xxhash.xxh3_64_intdigest(part) >> 1
                    if content in wanted[a + i]:
                        found[content] = part
                if found:
                    codes, sizes = shingles(list(found.values()))
                    split = np.split(codes.astype(np.int64), np.cumsum(sizes)[:-1])
                    marks = near.marks(minhash(codes, sizes))
                    yield pa.record_batch({"content": pa.array(list(found), pa.int64()), "runs": pa.array([np.unique(x) for x in split], pa.list_(pa.int64())), "mark": marks})

    return runs


def repeated_paragraphs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row for each paragraph or piece that another document has too.

    Columns: id, ``line`` (from 0), ``first_word`` (from 0, of a piece of the
    line; null for a whole line), ``n_words``, ``class_id``, ``class_docs`` and
    ``keep``, which marks the occurrence with the smallest id, line and word of
    each class; the others can be removed. Pieces are only given where the whole
    line has no row. They overlap or touch, so that together they cover a
    passage up to its ends. Passages that are shared only nearly, or with other
    line breaks, have pieces of ``SHORT`` words, which leave out what differs.

    Paragraphs below ``least_words`` words and those repeated in one document
    only are left out, as are null and empty texts and rows without an id. Ids
    are numbers and unique.
    """
    count, rows = near.bands(threshold, COORDINATES, RECALL)
    source = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    with passing(docs.sparkSession, "paragraphs") as folder:
        signed = source.mapInArrow(_signer(count, rows, least_words), "id long, line long, first long, words long, content long, buckets array<long>")
        signed = stored(signed, "paragraphs", folder)
        items = stored(signed.where("buckets is not null").groupBy("content", "buckets").agg(F.min("id").alias("at")), "contents", folder)

        def runs_of(wanted: DataFrame) -> DataFrame:
            lists = wanted.groupBy(F.col("at").alias("id")).agg(F.collect_set("content").alias("wanted"))
            found = source.join(lists, "id").select("text", "wanted").mapInArrow(_runs(least_words), "content long, runs array<long>, mark binary")
            return found.dropDuplicates(["content"])

        labels = near.similar(items, runs_of, threshold)
        places = signed.select("id", "line", "first", "words", "content")
        common = places.groupBy("content").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
        # a content without a similar one is its own class
        classed = labels.union(common.select("content", F.col("content").alias("label"))).groupBy("content").agg(F.min("label").alias("class_id"))
        found = stored(places.join(classed, "content").drop("content"), "repeated")
        classes = found.groupBy("class_id").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
        kept = found.join(classes.select("class_id"), "class_id")
        whole = kept.where("first is null").select("id", "line")
        kept = stored(kept.where("first is null").union(kept.where("first is not null").join(whole, ["id", "line"], "left_anti").select(kept.columns)), "repeated")
    loose = _loose_passages(source, kept.select("id", "line").distinct())
    kept = stored(kept.unionByName(loose.select("id", "line", "first", F.lit(SHORT).alias("words"), F.col("content").alias("class_id"))), "repeated")
    of = kept.groupBy("class_id", "id").agg(F.min(F.struct("line", F.coalesce("first", F.lit(0)).alias("first"))).alias("place"))
    of = of.groupBy("class_id").agg(F.count("*").alias("class_docs"), F.min(F.struct("id", "place")).alias("least"))
    place = F.struct("id", F.struct("line", F.coalesce("first", F.lit(0)).alias("first")))
    return kept.join(of, "class_id").select(
        F.col("id").alias(doc_id), "line", F.col("first").alias("first_word"), F.col("words").alias("n_words"), "class_id", "class_docs",
        (place == F.col("least")).alias("keep"),
    )
