"""Packs tokenised texts into windows of equal capacity by multiway differencing.

A text's tokens fill whole windows first. What is left of it is a remainder;
remainders are partitioned into windows by Karmarkar-Karp differencing: every
remainder begins as a partial partition with one filled window, and the two
partial partitions with the largest imbalance are merged again and again, the
fullest window of one with the emptiest of the other. That gives near-equal
windows. If one exceeds the capacity, the count of windows rises and the
partition is made anew.

Each task packs the texts it reads, a bounded batch of remainders at a time, so
nothing is shuffled and a lost task is simply run again with the same result.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Remainders partitioned together; more fill windows better, and cost more.
TOGETHER = 512
#: A remainder is cut into parts of at most this share of a window, as large parts can't be balanced.
LARGEST_SHARE = 0.25
_REMEMBERED = 600_000
_CLOSING = ",.;:!?%&$*#"
_START = "\x01"  # marks a word without a blank before it
_WORD_START = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
#: White space besides blank and line feed, and the mark.
_ODD = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f" + _START
_ODD_WIDE = "\x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Partition the items into ``windows`` sets of near-equal sums; returns the items' positions.

    >>> sorted(sum([8, 7, 6, 5, 4][i] for i in part) for part in differencing([8, 7, 6, 5, 4], 2))
    [14, 16]
    """
    if not sizes:
        return [[] for _ in range(windows)]
    order = count()
    # A partial partition: its windows that hold something, fullest first; the others are empty.
    heap = [(-size, next(order), [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = windows - len(first)
        if len(second) <= free:
            merged = first + second
        else:
            # The fullest of the second go to the empty ones, the rest to the emptiest of the first.
            merged = second[:free] + first[: len(first) - len(second) + free]
            for (a, x), (b, y) in zip(reversed(first[len(first) - len(second) + free :]), second[free:]):
                merged.append((a + b, x + y))
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], next(order), merged))
    parts = [items for _, items in heap[0][2]]
    return parts + [[] for _ in range(windows - len(parts))]


def balanced(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, counting up from the sum, into which differencing fits the items."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        parts = differencing(sizes, windows)
        if max(sum(sizes[i] for i in part) for part in parts) <= capacity:
            return parts
        windows += max(1, windows // 200)


def _merge_ranks(vocabulary: dict) -> dict[bytes, int] | None:
    """The vocabulary's tokens as bytes with their ids, if ids follow the order of merging; else None."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    as_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ids = vocabulary["model"]["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in vocabulary["model"]["merges"]]
    if merged != sorted(merged):
        return None
    special = {t["content"] for t in vocabulary["added_tokens"]}
    return {bytes(map(as_byte.__getitem__, token)): i for token, i in ids.items() if token not in special}


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers, for a byte-level BPE vocabulary file.

    Such a tokenizer starts a new piece at every single blank between two
    characters that aren't blank, and around a single line feed, so words are
    encoded once and remembered.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        parsed = json.loads(vocabulary)
        ranks = _merge_ranks(parsed)
        self.quick = ranks and tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = [t["content"] for t in parsed["added_tokens"]]
        if any("<" not in t for t in self.special):
            self.quick = None
        self.known: dict[str, bytes] = {}

    @staticmethod
    def words(text: str) -> list[str]:
        """The text's words, each as it is after a blank, or behind a mark."""
        odd = _ODD if text.isascii() else _ODD + _ODD_WIDE
        if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or any(c in text for c in odd):
            if _START in text:
                return [_START + text]
            first, *others = _WORD_START.split(text)
            return [_START + first, *others]
        return (_START + text.replace("\n", f" {_START}\n {_START}")).split(" ")

    def one(self, word: str) -> bytes:
        """Encode a word; closing marks after a letter or digit are a piece of their own, so the bare word is looked up first."""
        bare = word.rstrip(_CLOSING)
        if bare != word and bare[-1:].isalnum():
            return self.looked_up(bare) + self.looked_up(_START + word[len(bare) :])
        return self.piece(word)

    def looked_up(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = self.piece(word)
        return found

    def piece(self, word: str) -> bytes:
        word = word[1:] if word[:1] == _START else " " + word
        if not word:
            return b""
        if self.quick and (word.isascii() or max(word) < "\u2000") and not ("<" in word and any(s in word for s in self.special)):
            ids = self.quick.encode_ordinary(word)
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes() if sys.byteorder == "little" else struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        split, known = [self.words(t) for t in texts], self.known
        if len(known) > _REMEMBERED:
            known.clear()
        for word in {w for words in split for w in words}.difference(known):
            known[word] = self.one(word)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(1)
def _encoder(vocabulary: str) -> Encoder:
    """A worker keeps its encoder from task to task."""
    return Encoder(vocabulary)


def pack(
    docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """One row for each piece of a text: where it lies in the text and in which window.

    Every text is its token ids and ``end_id``. Columns: the id, ``start``
    (its text's ids before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the window, without gaps) and ``ids``. A null or empty text
    is ``end_id`` alone. Rows with equal ids are packed each for itself.
    ``vocabulary_path`` names a byte-level BPE file of the tokenizers library
    that the session can read on the driver.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end, largest = struct.pack("<I", end_id), max(1, int(capacity * LARGEST_SHARE))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(vocabulary.value), count(TaskContext.get().partitionId() << 36)
        rows: list[tuple] = []
        rest: list[tuple] = []

        def place(piece: tuple, window: int, offset: int) -> None:
            key, start, ids, total = piece
            rows.append((key, start, len(ids) // 4, zlib.crc32(ids), total, window, offset, ids))

        def settle() -> None:
            for part in balanced([len(p[2]) // 4 for p in rest], capacity) if rest else []:
                if part:
                    window, offset = next(number), 0
                    for i in part:
                        place(rest[i], window, offset)
                        offset += len(rest[i][2]) // 4
            rest.clear()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            rows.clear()
            return batch

        names, types = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"], None
        for batch in batches:
            types = [batch["id"].type, *[pa.int64()] * 6, pa.binary()]
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                for key, ids in zip(some["id"].to_pylist(), encoder.encode([t or "" for t in some["text"].to_pylist()])):
                    ids += end
                    total, start = len(ids) // 4, 0
                    while total - start >= capacity:
                        place((key, start, ids[4 * start : 4 * (start + capacity)], total), next(number), 0)
                        start += capacity
                    parts = -(-(total - start) // largest)
                    for k in range(parts):  # parts of equal length
                        stop = start + -(-(total - start) // (parts - k))
                        rest.append((key, start, ids[4 * start : 4 * stop], total))
                        start = stop
                    if len(rest) >= TOGETHER:
                        settle()
                if len(rows) >= 2000:
                    yield out()
        settle()
        if rows:
            yield out()

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    return source.mapInArrow(windows, schema).withColumnRenamed("id", doc_id)
