"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes, at different places. Their token ends are
two rising lists; merging them tells which tokens overlap and where both end.
The merge is cut by its path: a binary search along every n-th diagonal finds
where the path crosses it, so the pieces between hold equally many steps and go
forward together, each for itself. What a piece finds are its overlaps and the
common ends it met; groups that reach over a border between pieces are stitched
when the common ends are put in a row.

How often two tokens meet is counted over the whole corpus. Each range of
neighbouring texts keeps a list of its distinct pairs; only these lists are
counted, and only their counts come back to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.llm.common import chunks, stored
from nestloom.llm.packing import Encoder

#: Steps of the merge in one piece; all pieces of a range of texts go forward together.
PIECE_STEPS = 256
#: Bytes of text that are aligned together and share a list of pairs.
AREA_BYTES = 2 << 20
_REMEMBERED = 400_000
_NO_BLANK = "\x01"  # marks a word without a blank before it, as the encoder does
_SPACE = "▁"


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` steps of merging ``a`` and ``b`` take from ``a``, for each ``d``; equal values come from ``a`` first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        goes_on = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low = np.where(goes_on, middle + 1, low)
        high = np.where(open_ & ~goes_on, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of overlapping tokens in ``a`` and ``b``, and how many of each have ended at every common end.

    ``a`` and ``b`` hold the rising ends of tokens that cover the same bytes.
    """
    total = len(a) + len(b)
    if not total:
        return (np.zeros(0, np.int32),) * 4
    starts = np.arange(0, total, steps)
    i = crossings(a, b, starts).astype(np.int32)
    j = (starts - i).astype(np.int32)
    ends_a, ends_b = np.append(a, a[-1] + 1), np.append(b, b[-1] + 1)
    before = np.append(-1, a)
    path_i, path_j = np.empty((steps, len(starts)), np.int32), np.empty((steps, len(starts)), np.int32)
    for t in range(steps):
        path_i[t], path_j[t] = i, j
        from_a = ends_a[i] <= ends_b[j]
        i = np.minimum(i + from_a, len(a))
        j = np.minimum(j + ~from_a, len(b))
    path_i, path_j = path_i.T.reshape(-1)[:total], path_j.T.reshape(-1)[:total]
    common = before[path_i] == ends_b[path_j]
    return path_i[~common], path_j[~common], path_i[common], path_j[common] + 1


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(seen)))}


class Pair:
    """Both tokenizers, and the tokens of words seen before.

    A word is encoded on its own, with the blank before it. This gives the same
    tokens as the whole text if no token of either vocabulary reaches from a
    word into the next; else texts are encoded whole.
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        self.a = Encoder(vocabulary)
        self.a.tokenizer.encode_special_tokens = True  # their strings in a text are text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.apart = not any(_SPACE in name.lstrip(_SPACE) or "\n" in name for name in names)
        own = self.a.tokenizer.get_vocab(with_added_tokens=True)
        as_byte = _byte_of()
        self.bytes_a = [b""] * (max(own.values()) + 1)
        for name, i in own.items():
            self.bytes_a[i] = bytes(map(as_byte.__getitem__, name)) if all(c in as_byte for c in name) else name.encode()
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        # every token's bytes and length, and its number with each sign that can follow it in a list of groups
        self.texts_a, self.texts_b = (pa.array(x, pa.large_binary()) for x in (self.bytes_a, self.bytes_b))
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        shown = [b"%d%c" % (i, sign) for i in range(len(self.bytes_a)) for sign in b",|"]
        self.shown = pa.array(shown + [b"%d%s" % (i, sign) for i in range(len(names)) for sign in (b",", b";", b"")], pa.large_binary())
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def of(self, word: str) -> tuple[bytes, bytes]:
        shown = word[1:] if word.startswith(_NO_BLANK) else " " + word
        pieces = self.b.encode("\n" + shown)[2:]  # without the blank that is always added, and the line feed
        return self.a.piece(word), np.array(pieces, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """The ids of a blank and each text, as 32-bit numbers, by both tokenizers."""
        if not self.apart:
            return [self.a.piece(t) for t in texts], [np.array(x, np.uint32).tobytes() for x in self.b.encode(texts, num_threads=1)]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        split, known = [self.a.words(" " + t) for t in texts], self.known
        for word in {w for words in split for w in words}.difference(known):
            known[word] = self.of(word)
        rows = [[known[w] for w in words] for words in split]
        return [b"".join([a for a, _ in row]) for row in rows], [b"".join([b for _, b in row]) for row in rows]


@lru_cache(1)
def _pair(vocabulary: str, pieces: bytes) -> Pair:
    """A worker keeps its tokenizers from task to task."""
    return Pair(vocabulary, pieces)


def _joined(texts: pa.Array, ids: np.ndarray) -> memoryview:
    """The bytes of all tokens, one after another."""
    return memoryview(texts.take(pa.array(ids)).buffers()[2] or b"").cast("B")


def _aligned(pair: Pair, texts: list[str]) -> dict[str, np.ndarray | list]:
    """For a range of texts: counts and digest of each, the pair of each link, and the count of links of each."""
    found_a, found_b = pair.encode(texts)
    raw = [(" " + t).encode("utf-8", "replace") if t else b"" for t in texts]
    ids_a, ids_b = (np.frombuffer(b"".join(x), np.uint32).astype(np.int64) for x in (found_a, found_b))
    n_a, n_b = (np.array([len(x) // 4 for x in found], np.int64) for found in (found_a, found_b))
    whole = np.ones(len(texts), bool)
    for table, lengths, ids, n in ((pair.texts_a, pair.sizes_a, ids_a, n_a), (pair.texts_b, pair.sizes_b, ids_b, n_b)):
        written, ends = _joined(table, ids), np.append(0, np.cumsum(lengths[ids]))[np.append(0, np.cumsum(n))]
        whole &= [t != b"" and written[s:e] == t for t, s, e in zip(raw, ends[:-1].tolist(), ends[1:].tolist())]
    if not whole.all():
        ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
        n_a, n_b = np.where(whole, n_a, 0), np.where(whole, n_b, 0)
    # texts lie one after another, so every text's end is a common end
    at_a, at_b, cut_a, cut_b = overlaps(np.cumsum(pair.sizes_a[ids_a]), np.cumsum(pair.sizes_b[ids_b]))
    ends_a, ends_b = np.cumsum(n_a), np.cumsum(n_b)
    groups = np.searchsorted(cut_a, ends_a, side="right")
    links = np.searchsorted(at_a, ends_a)
    # where each token's number stands in the list of groups: behind those of the other tokenizer before it
    size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[cut_a - 1], last_b[cut_b - 1] = 1, 1
    last_b[ends_b[n_b > 0] - 1] = 2
    order[np.arange(len(ids_a)) + np.repeat(cut_b - size_b, size_a)] = 2 * ids_a + last_a
    order[np.arange(len(ids_b)) + np.repeat(cut_a, size_b)] = 2 * len(pair.bytes_a) + 3 * ids_b + last_b
    shown = pair.shown.take(pa.array(order))
    written, places = memoryview(shown.buffers()[2] or b""), np.frombuffer(shown.buffers()[1], np.int64)
    borders = places[np.append(0, ends_a + ends_b)].tolist() if len(order) else [0] * (len(texts) + 1)
    digests = [hashlib.sha256(written[s:e]).hexdigest() if e > s else "" for s, e in zip(borders[:-1], borders[1:])]
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(links, prepend=0), "groups_sha256": digests,
        "pair": ids_a[at_a] * len(pair.bytes_b) + ids_b[at_b],
    }


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align(docs: DataFrame, vocabulary_path: str, pieces_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: how its tokens by two tokenizers fit together.

    ``vocabulary_path`` names a byte-level BPE file of the tokenizers library
    (A), ``pieces_path`` a sentencepiece model (B); the session reads both on
    the driver. Both encode a blank and the text. Columns: the id; ``n_a`` and
    ``n_b``, its tokens; ``n_groups``, the groups between places where tokens of
    both end; ``n_links``, the pairs of overlapping tokens; ``n_best``, the links
    whose ids meet as often in the corpus as any A id meets this B id;
    ``count_sum``, over all links, how often their ids meet in the corpus;
    ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2`` (ids of A and B by group).

    Null and empty texts, and those whose bytes a tokenizer does not keep, have
    zeros and an empty digest. Rows count each for itself, also with null or
    repeated ids. A text is encoded by one task, whatever its length.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    with open(pieces_path, "rb") as f:
        files = spark.sparkContext.broadcast((vocabulary, f.read()))
    width = len(sentencepiece.SentencePieceProcessor(model_file=pieces_path))
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _pair(*files.value), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for start, stop in chunks(texts, AREA_BYTES):
                found = _aligned(pair, texts[start:stop])
                pairs, at, n = np.unique(found["pair"], return_inverse=True, return_counts=True)
                rows, area = stop - start, next(number)
                ends = np.append(0, np.cumsum(found["n_links"])).astype(np.int64)
                links = pa.LargeListArray.from_arrays(ends, pa.array(at.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][start:stop], pa.array(np.full(rows, area)), *(pa.array(found[c].astype(np.int64)) for c in _COUNTS),
                     pa.array(found["groups_sha256"], pa.string()), links.cast(pa.list_(pa.int32())), pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int64()))],
                    names=names)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, batch["id"].type), pa.array([area]), *(pa.nulls(1, pa.int64()) for _ in _COUNTS), pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int32())),
                     pa.array([pairs], pa.list_(pa.int64())), pa.array([n], pa.list_(pa.int64()))],
                    names=names)

    names = ["id", "area", *_COUNTS, "groups_sha256", "links", "pairs", "times"]
    schema = f"id {id_type}, area long, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, links array<int>, pairs array<long>, times array<long>"
    found = stored(source.mapInArrow(link, schema), "token-links")
    entries = found.where("pairs is not null").select("area", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "entry")).select("area", "at", "entry.*")
    totals = entries.groupBy("pairs").agg(F.sum("times").alias("total"))
    best = totals.groupBy((F.col("pairs") % width).alias("b")).agg(F.max("total").alias("most"))
    rated = totals.withColumn("b", F.col("pairs") % width).join(best, "b").select("pairs", "total", (F.col("total") == F.col("most")).alias("best"))
    known = entries.join(rated, "pairs").select(F.col("area").alias("of"), "at", "total", "best")

    def sums(rows: pa.Table, counts: pa.Table) -> pa.Table:
        at = counts["at"].to_numpy()
        total, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        total[at], best[at] = counts["total"].to_numpy(), counts["best"].to_numpy()
        links = rows["links"].combine_chunks()
        links = links.chunk(0) if isinstance(links, pa.ChunkedArray) else links
        ends, values = links.offsets.to_numpy() - links.offsets[0].as_py(), links.flatten().to_numpy()
        added = [np.append(0, np.cumsum(x[values]))[ends] for x in (best, total)]
        return rows.drop_columns(["area", "links"]).append_column("n_best", pa.array(np.diff(added[0]))).append_column("count_sum", pa.array(np.diff(added[1])))

    texts = found.where("pairs is null").drop("pairs", "times")
    result = f"id {id_type}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, n_best long, count_sum long"
    summed = texts.groupBy("area").cogroup(known.groupBy("of")).applyInArrow(sums, result)
    return summed.select(F.col("id").alias(doc_id), *_COUNTS, "n_best", "count_sum", "groups_sha256")
