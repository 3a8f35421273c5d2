"""Near-duplicate documents by DartMinHash signatures of weighted word runs.

A document is the set of its runs of five words, each weighted by its count.
Hashed darts fall on the region of every element, as wide as its weight; the
earliest dart on each coordinate makes the signature. Two documents agree on a
coordinate with the probability of their weighted Jaccard similarity. The count
of darts depends on the signature's length, not on the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.llm import near
from nestloom.llm.common import chunks, mixed, shingles, stored, texts_of

COORDINATES = 128
THRESHOLD = 0.8
RECALL = 0.995
_ONE = np.uint64(1)
#: Chances of at most 0, 1, 2, ... darts where one is expected.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 13)]))


def weighted(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every unit of weight: the n-th occurrence of a run in a document is an element of its own."""
    doc = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys = np.sort((doc << np.uint64(44)) | (codes >> np.uint64(20)))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    start = np.flatnonzero(first)
    nth = np.arange(len(keys)) - np.repeat(start, np.diff(np.append(start, len(keys))))
    return mixed((keys & np.uint64((1 << 44) - 1)) + (nth.astype(np.uint64) << np.uint64(44))), (keys >> np.uint64(44)).astype(np.int64)


def signatures(elements: np.ndarray, doc: np.ndarray, sizes: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """A row of ``coordinates`` ranks for each document; ``doc`` gives the document of each element, in order."""
    out = np.full((len(sizes), coordinates), np.uint64(2**64 - 1))
    open_, darts = np.flatnonzero(sizes > 0), near.expected_darts(coordinates)
    while len(open_):
        until = np.zeros(len(sizes))
        until[open_] = darts / sizes[open_]  # in this time about ``darts`` darts fall on the document
        mine = until[doc] > 0
        e, d = elements[mine], doc[mine]
        spans = np.ceil(until[d]).astype(np.int64)
        cell, d = np.repeat(e, spans), np.repeat(d, spans)
        time = (np.arange(len(cell)) - np.repeat(np.cumsum(spans) - spans, spans)).astype(np.uint64)
        cell = mixed(cell + time * np.uint64(0xD1342543DE82EF95))
        fallen = np.searchsorted(_POISSON, (cell >> np.uint64(11)).astype(np.float64) / 2**53)
        cell, d, time = np.repeat(cell, fallen), np.repeat(d, fallen), np.repeat(time, fallen)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(fallen) - fallen, fallen)
        dart = mixed(cell + (nth.astype(np.uint64) + _ONE) * np.uint64(0x9E3779B97F4A7C15))
        rank = (time << np.uint64(32)) | (dart >> np.uint64(32))
        early = rank <= until[d] * 2.0**32
        place = d[early] * coordinates + ((dart[early] & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(out.reshape(-1), place, rank[early])
        open_ = open_[(out[open_] == np.uint64(2**64 - 1)).any(axis=1)]
        darts *= 2
    return out


def buckets(signature: np.ndarray, count: int, rows: int) -> np.ndarray:
    """A bucket number for each band of each signature."""
    found = np.zeros((len(signature), count), np.uint64)
    for r in range(rows):
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + signature[:, r : count * rows : rows])
    return (mixed(found + np.arange(1, count + 1, dtype=np.uint64)) >> _ONE).astype(np.int64)


def _content(text: bytes) -> int | None:
    words = text.lower().split()
    return xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1 if words else None


def _signer(count: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            for a, b in chunks(texts, 2 << 20):
                codes, sizes = shingles(texts[a:b])
                signature = signatures(*weighted(codes, sizes), sizes)
                found = buckets(signature, count, rows)
                held = np.where(sizes > 0, count, 0)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(held)).astype(np.int32), found[sizes > 0].reshape(-1))
                yield pa.record_batch({"id": batch["id"][a:b], "content": pa.array([_content(t) for t in texts[a:b]], pa.int64()), "buckets": lists, "mark": near.marks(signature)})

    return sign


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # where an id repeats, only the wanted text counts
        batch = batch.filter(pa.array([_content(t) == c for t, c in zip(texts_of(batch["text"]), batch["content"].to_pylist())], pa.bool_()))
        texts = texts_of(batch["text"])
        for a, b in chunks(texts):
            codes, sizes = shingles(texts[a:b])
            elements, doc = weighted(codes, sizes)
            ends = np.append(0, np.cumsum(np.bincount(doc, minlength=b - a))).astype(np.int32)
            yield pa.record_batch({"content": batch["content"][a:b], "runs": pa.ListArray.from_arrays(ends, elements.astype(np.int64))})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document: its id, ``class_id`` (the smallest id of its class), ``class_size`` and ``keep``.

    Documents are in a class if a chain of pairs with a weighted Jaccard
    similarity of ``threshold`` or more joins them; equal texts always are.
    ``keep`` marks one document of each class. Ids are numbers and unique. A
    null or empty text is a class of its own. Documents without an id match
    equal texts only and have a null ``class_id`` if all of the class do.
    """
    count, rows = near.bands(threshold, COORDINATES, RECALL)
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(source.mapInArrow(_signer(count, rows), "id long, content long, buckets array<long>, mark binary"), "signatures")
    items = signed.where("content is not null").groupBy("content", "buckets", "mark").agg(F.min("id").alias("at"))

    def runs_of(wanted: DataFrame) -> DataFrame:
        texts = source.join(wanted.withColumnRenamed("at", "id"), "id").select("content", "text")
        return texts.mapInArrow(_runs, "content long, runs array<long>")

    labels = near.similar(items, runs_of, threshold)
    classes = signed.join(labels, "content", "left").select("id", F.coalesce("label", "content").alias("class"))
    found = stored(classes, "classes")
    named = found.where("class is not null").groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    alone = found.where("class is null").select("id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return found.join(named, "class").select("id", "class_id", "class_size").union(alone).select(
        F.col("id").alias(doc_id), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("keep")
    )
