"""Joins texts by the exact Jaccard similarity of their word runs, with an R-tree over count vectors.

The runs of a text are hashed into groups, and the counts of the groups make a
point. Two texts can't share more runs than the sum of the smaller count in
every group. A node of the R-tree keeps the largest counts of its points, so the
same sum bounds what any two texts below two nodes share, and whole branches are
left out. Pairs that survive are compared run by run.

Texts meet in the tree of a unit. As similar texts of this kind always share one
of their rarest runs, those that have such a run in common make a unit. Which
runs are rare is read from counts of hash slots over the whole corpus; they
decide how large units get, never what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.llm.common import chunks, mixed, shingles, stored, texts_of
from nestloom.llm.near import components

WIDTH = 4
PERCENT = 85
GROUPS = 256
#: Hash slots whose counts tell rare runs from common ones, and the pieces in which they are added up.
SLOTS = 1 << 20
SLICES = 64
#: Points or nodes below a node of the tree.
FANOUT = 16
#: Larger units are dealt into blocks of about this size, and every two blocks are joined.
BLOCK = 1024
_COMPARED = 50_000
_HELD_RUNS = 3_000_000


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The distinct runs of each text, sorted."""
    codes, sizes = shingles(texts, width)
    return [np.unique(x) for x in np.split(codes, np.cumsum(sizes)[:-1])] if texts else []


def _content(runs: np.ndarray) -> int | None:
    """A number for the set; equal sets have equal numbers."""
    return xxhash.xxh3_64_intdigest(runs.tobytes()) >> 1 if len(runs) else None


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs & np.uint64(SLOTS - 1)).astype(np.int64)


def slot_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many runs of all texts fall into each hash slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            found = texts_of(batch["text"])
            for a, b in chunks(found):
                total += np.bincount(_slot(shingles(found[a:b], width)[0]), minlength=SLOTS)
        yield pa.record_batch({"slice": np.arange(SLICES), "counts": pa.array([x.tobytes() for x in np.split(total, SLICES)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                total[piece] = total.get(piece, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch({"slice": pa.array(list(total), pa.int64()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    schema = "slice long, counts binary"
    rows = texts.mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    found = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in rows}
    return np.concatenate([found.get(i, np.zeros(SLOTS // SLICES, np.int64)) for i in range(SLICES)])


def point(runs: np.ndarray) -> bytes:
    """How many runs are in each group, as bytes, or as 32-bit numbers if one is over 255."""
    counts = np.bincount((runs >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def _points(column: pa.Array) -> np.ndarray:
    found = column.to_pylist()
    if all(len(p) == GROUPS for p in found):
        return np.frombuffer(b"".join(found), np.uint8).reshape(-1, GROUPS)
    return np.stack([np.frombuffer(p, np.uint8 if len(p) == GROUPS else np.uint32).astype(np.uint32) for p in found])


def _reach(points: np.ndarray, least: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs can share enough: the sum of the smaller counts against what sets of at least these sizes need."""
    shared = np.concatenate([
        np.minimum(points[a[i : i + _COMPARED]], points[b[i : i + _COMPARED]]).sum(axis=1, dtype=np.int64) for i in range(0, len(a), _COMPARED)
    ]) if len(a) else np.zeros(0, np.int64)
    return shared * (100 + percent) >= percent * (least[a] + least[b])


def tree_join(unit: np.ndarray, points: np.ndarray, sizes: np.ndarray, label: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of points in a unit, with different labels, that the counts allow to be similar.

    Rows are in the order of units. Every unit has its own tree; the trees of
    all units are walked down together, from pairs of nodes to pairs of points.
    """
    rising = np.arange(len(unit))
    tree = [(unit, points, sizes, sizes, label, rising, rising + 1)]  # largest counts; least and largest size; label, or -1 for several
    while True:
        of, most, low, high, name, _, _ = tree[-1]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        if len(first) == len(of):
            break
        within = np.arange(len(of)) - np.repeat(first, np.diff(np.append(first, len(of))))
        start = np.flatnonzero(within % FANOUT == 0)
        one = np.minimum.reduceat(name, start) == np.maximum.reduceat(name, start)
        tree.append((of[start], np.maximum.reduceat(most, start, axis=0), np.minimum.reduceat(low, start), np.maximum.reduceat(high, start),
                     np.where(one, name[start], -1), start, np.append(start[1:], len(of))))
    a = b = np.arange(len(tree[-1][0]))
    for level in range(len(tree) - 1, -1, -1):
        _, most, low, high, name, start, stop = tree[level]
        may = ((name[a] != name[b]) | (name[a] < 0)) & (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        a, b = a[may], b[may]
        may = _reach(most, low, a, b, percent)
        a, b = a[may], b[may]
        if level:
            wide, high_b = stop[a] - start[a], stop[b] - start[b]
            n = wide * high_b
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            down_a, down_b = np.repeat(start[a], n) + nth // np.repeat(high_b, n), np.repeat(start[b], n) + nth % np.repeat(high_b, n)
            keep = down_a <= down_b if level > 1 else down_a < down_b
            a, b = down_a[keep], down_b[keep]
    return a, b


_PLACED = ["unit", "content", "label", "block", "across", "n", "point"]


def _near(part: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs in ``part``, rows in the order of units, that counts allow; rows of two blocks only pair across them."""
    unit, label, block, across = (part[c].to_numpy(zero_copy_only=False) for c in ("unit", "label", "block", "across"))
    if len(part) < 2:
        return np.zeros(0, int), np.zeros(0, int)
    a, b = tree_join(unit, _points(part["point"]), part["n"].to_numpy(), label, percent)
    apart = ~across[a] | (block[a] != block[b])
    return a[apart], b[apart]


def _partners(part: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """The rows of ``part`` that counts allow to be similar to another of their unit."""
    return part.take(pa.array(np.unique(np.concatenate(_near(part, percent))))).select(_PLACED)


def _links(part: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Pairs (a, b) of similar contents that join the labels in each unit of ``part``."""
    content, label, size = (part[c].to_numpy() for c in ("content", "label", "n"))
    ends, values = part["runs"].offsets.to_numpy(), part["runs"].values.to_numpy()
    joined: dict[int, int] = {}
    sets: dict[int, set[int]] = {}
    held, found = 0, []

    def root(x: int) -> int:
        while (up := joined.get(x, x)) != x:
            joined[x] = x = joined.get(up, up)
        return x

    for i, j in zip(*(x.tolist() for x in _near(part, percent))):
        one, other = root(int(label[i])), root(int(label[j]))
        if one == other:
            continue
        for k in (i, j):
            if content[k] not in sets:
                if held > _HELD_RUNS:
                    sets, held = {content[x]: sets[content[x]] for x in (i, j) if content[x] in sets}, 0
                sets[content[k]] = set(values[ends[k] : ends[k + 1]].tolist())
                held += int(size[k])
        common = len(sets[content[i]] & sets[content[j]])
        if 100 * common >= percent * (int(size[i]) + int(size[j]) - common):
            joined[one] = other
            found.append((content[i], content[j]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.record_batch({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def _by_unit(work: Callable[[pa.RecordBatch, int], pa.RecordBatch], percent: int):
    """Apply ``work`` to rows in the order of units, never to a part of a unit."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            unit = batch["unit"].to_numpy()
            whole = int(np.searchsorted(unit, unit[-1]))  # the last unit may go on in the next batch
            if rest and (whole or unit[0] != rest[-1]["unit"][-1].as_py()):
                yield work(pa.concat_batches([*rest, batch.slice(0, whole)]), percent)
                rest = []
            elif whole:
                yield work(batch.slice(0, whole), percent)
            rest.append(batch.slice(whole))
        if rest:
            yield work(pa.concat_batches(rest), percent)

    return apply


def _dealt(shared: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The members of every unit that holds several labels; a content without a label is one by itself.

    Of units with the same members one stays. Large ones are dealt into blocks,
    and every two blocks make a unit.
    """
    now = shared.select("key", "content")
    now = now.withColumn("label", F.col("content")) if labels is None else now.join(labels, "content", "left").withColumn("label", F.coalesce("label", "content"))
    several = now.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("content")).alias("x"), F.bit_xor(F.xxhash64("content", F.lit(1))).alias("y"),
    ).where("low < high").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = now.join(several, "key").withColumn("block", F.pmod(F.xxhash64("content"), blocks))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
        "content", "label", "block", (F.col("block") != F.col("other")).alias("across"),
    )


def _with_partners(shared: DataFrame, labels: DataFrame | None, points: DataFrame, percent: int) -> DataFrame:
    """Those members of each unit that counts allow to be similar to one with another label."""
    placed = _dealt(shared, labels).join(points.select("content", "n", "point"), "content").select(_PLACED)
    placed = placed.repartition("unit").sortWithinPartitions("unit", "label")
    return placed.mapInArrow(_by_unit(_partners, percent), placed.schema)


def _may_be_similar(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = _points(batch["point"]), _points(batch["leader_point"])
            shared = np.minimum(one, other).sum(axis=1, dtype=np.int64)
            may = shared * (100 + percent) >= percent * (one.sum(axis=1, dtype=np.int64) + other.sum(axis=1, dtype=np.int64))
            yield batch.select(["content", "leader"]).filter(pa.array(may))

    return keep


def similar_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row for each text: its id, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``width`` words (the whole text, if
    it has fewer); words are lower-cased in A-Z and parted by ASCII white space.
    Two texts are linked if they share at least ``percent`` % of the runs that
    either has, and ``component_id`` is the smallest id that links lead to. Null
    texts and those without words have an empty set and no links. Ids are
    numbers; rows with repeated ids count each for itself, and a component in
    which no text has an id has none either.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(slot_counts(source.select("text"), width))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            for a, b in chunks(texts):
                sets, keys, common = _sets(texts[a:b], width), [], []
                for runs in sets:
                    n = frequent.value[_slot(runs)]
                    # sets this similar share a run among so many of the first, in any order that all sets keep
                    first = len(runs) - (-(-percent * len(runs) // 100)) + 1 if len(runs) else 0
                    keys.append(runs[np.lexsort((runs, n))[:first]].astype(np.int64))
                    common.append(float(np.log(n + 1).mean()) if len(runs) else 0.0)
                yield pa.record_batch({
                    "id": batch["id"][a:b], "n": np.array([len(s) for s in sets], np.int64), "content": pa.array(map(_content, sets), pa.int64()),
                    "common": np.array(common), "keys": pa.array(keys, pa.list_(pa.int64())), "point": pa.array(map(point, sets), pa.binary()),
                })

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            for a, b in chunks(texts):
                # where an id repeats, only the wanted text counts
                found = [(c, runs) for c, runs in zip(batch["content"][a:b].to_pylist(), _sets(texts[a:b], width)) if _content(runs) == c]
                yield pa.record_batch({"content": pa.array([c for c, _ in found], pa.int64()), "runs": pa.array([r.astype(np.int64) for _, r in found], pa.list_(pa.int64()))})

    found = stored(source.mapInArrow(profile, "id long, n long, content long, common double, keys array<long>, point binary"), "count-vectors")
    known = found.where("content is not null")
    each = known.groupBy("content").agg(F.first("keys").alias("keys"), F.first("common").alias("common")).select("content", "common", F.explode("keys").alias("key"))
    units = each.groupBy("key").agg(F.count("*").alias("members"), F.max(F.struct("common", "content"))["content"].alias("leader")).where("members > 1")
    shared = stored(each.join(units, "key").select("key", "content", "leader"), "units")
    met = shared.select("content").distinct()
    points = stored(known.join(met, "content", "left_semi").groupBy("content").agg(F.min("id").alias("at"), F.first("n").alias("n"), F.first("point").alias("point")), "points")

    # The text with the commonest runs of a unit is nearest to most others. Links with it settle large groups.
    led = shared.where("content != leader").select("content", "leader").distinct().join(points.select("content", "point"), "content")
    led = led.join(points.select(F.col("content").alias("leader"), F.col("point").alias("leader_point")), "leader")
    pairs = stored(led.mapInArrow(_may_be_similar(percent), "content long, leader long"), "pairs")
    first = pairs.groupBy("content").agg(F.min("leader").alias("label"))
    others = _with_partners(shared, first, points, percent).select("content")
    wanted = points.join(pairs.select("content").union(pairs.select("leader")).union(others).distinct(), "content").select("content", "at")
    texts = source.join(wanted, source["id"].eqNullSafe(wanted["at"])).select("content", "text")
    runs = stored(texts.mapInArrow(runs_of, "content long, runs array<long>").dropDuplicates(["content"]), "runs")

    compared = pairs.join(runs, "content").join(runs.toDF("leader", "other"), "leader")
    common = F.size(F.array_intersect("runs", "other"))
    alike = compared.where(100 * common >= percent * (F.size("runs") + F.size("other") - common))
    links = stored(alike.select(F.col("content").alias("a"), F.col("leader").alias("b")), "links")
    labels = None if links.isEmpty() else components(links).toDF("content", "label")
    left = shared.join(runs.select("content"), "content", "left_semi")
    placed = _with_partners(left, labels, points, percent).join(runs, "content").repartition("unit").sortWithinPartitions("unit", "label")
    more = stored(placed.mapInArrow(_by_unit(_links, percent), "a long, b long").distinct(), "links")
    if not more.isEmpty():
        labels = components(more if labels is None else labels.toDF("a", "b").union(more)).toDF("content", "label")

    own = found.where("content is not null").groupBy("content").agg(F.min("id").alias("least"))
    if labels is not None:
        own = own.join(labels, "content", "left").withColumn("label", F.coalesce("label", "content"))
        own = own.join(own.groupBy("label").agg(F.min("least").alias("lowest")), "label").select("content", F.col("lowest").alias("least"))
    return found.join(own, "content", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id")
    )
