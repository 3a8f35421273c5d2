"""Finds classes of similar texts from band collisions.

Distinct contents are known by a 63-bit hash. In every bucket two contents lead
and the others are compared with them first, by the exact Jaccard similarity of
their word runs. Links make components, which settles large groups of similar
texts. Where a bucket still holds several components, the signatures of all its
contents are compared, block by block, and each pair whose signatures agree
enough is compared exactly too, unless links join it already.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.llm.common import mixed, stored

#: Contents of a larger bucket are dealt into blocks of about this size, and every two blocks are compared.
BLOCK = 1024
#: Pairs at the threshold agree on so many standard deviations fewer coordinates than expected about once in 10**5 times.
DEVIATIONS = 5
#: A worker keeps about so many word runs as sets while it compares.
HELD_RUNS = 3_000_000


def bands(threshold: float, coordinates: int, recall: float) -> tuple[int, int]:
    """The most selective (bands, rows in each) that bring pairs at the threshold together with this probability."""
    for rows in range(coordinates, 0, -1):
        n = coordinates // rows
        if 1 - (1 - threshold**rows) ** n >= recall:
            return n, rows
    raise ValueError("too few coordinates for this recall")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that it is linked with over any way, for each node of ``links`` (a, b).

    Every node takes the smallest label among its neighbours until no label
    changes; as leaders link their whole group, ways are short. Each step's
    result is stored, so plans stay small and a lost executor loses nothing.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")), "labels")
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before, now = None, labels.agg(total).first()[0]
    while now != before:
        of = labels.toDF("other", "label")
        labels = stored(both.join(of, "other").groupBy("node").agg(F.min("label").alias("label")), "labels")
        before, now = now, labels.agg(total).first()[0]
    return labels


def marks(signatures: np.ndarray) -> pa.Array:
    """A byte for each coordinate of each signature; equal coordinates have equal bytes."""
    return pa.array([row.tobytes() for row in (mixed(signatures) & np.uint64(255)).astype(np.uint8)], pa.binary())


def _links(part: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Pairs (a, b) of similar contents that join the labels in each unit of ``part``, which is in the order of units."""
    unit, content, label, block, across = (part[c].to_numpy(zero_copy_only=False) for c in ("unit", "content", "label", "block", "across"))
    mark = np.frombuffer(b"".join(part["mark"].to_pylist()), np.uint8).reshape(len(part), -1)
    ends, runs = part["runs"].offsets.to_numpy(), part["runs"].values.to_numpy()
    size, n = np.diff(ends), mark.shape[1]
    least = n * threshold - DEVIATIONS * math.sqrt(n * threshold * (1 - threshold))
    joined: dict[int, int] = {}
    sets: dict[int, set[int]] = {}
    held, found = 0, []

    def root(x: int) -> int:
        while (up := joined.get(x, x)) != x:
            joined[x] = x = joined.get(up, up)
        return x

    at = np.arange(len(part))
    left = np.searchsorted(unit, unit, side="right") - at
    for step in count(1):
        at = at[left[at] > step]
        if not len(at):
            break
        to = at + step
        may = (label[at] != label[to]) & (~across[at] | (block[at] != block[to]))
        may &= np.minimum(size[at], size[to]) >= threshold * np.maximum(size[at], size[to]) - 1e-9
        a, b = at[may], to[may]
        agree = np.count_nonzero(mark[a] == mark[b], axis=1) >= least
        for i, j in zip(a[agree].tolist(), b[agree].tolist()):
            one, other = root(int(label[i])), root(int(label[j]))
            if one == other:
                continue
            for k in (i, j):
                if k not in sets:
                    if held > HELD_RUNS:
                        sets, held = {x: sets[x] for x in (i, j) if x in sets}, 0
                    sets[k] = set(runs[ends[k] : ends[k + 1]].tolist())
                    held += len(sets[k])
            common = len(sets[i] & sets[j])
            if common >= threshold * (size[i] + size[j] - common) - 1e-9:
                joined[one] = other
                found.append((content[i], content[j]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.record_batch({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def _linker(threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rest = pa.concat_batches([rest, batch]) if rest else batch
            unit = rest["unit"].to_numpy()
            whole = int(np.searchsorted(unit, unit[-1]))  # the last unit may go on in the next batch
            if whole:
                yield _links(rest.slice(0, whole), threshold)
                rest = rest.slice(whole)
        if rest:
            yield _links(rest, threshold)

    return link


def _links_left(shared: DataFrame, known: DataFrame, labels: DataFrame | None, threshold: float) -> DataFrame:
    """Links (a, b) between the different labels of each bucket, from all its pairs; ``known`` has each content's mark and runs."""
    now = shared.select("bucket", "content")
    now = now.withColumn("label", F.col("content")) if labels is None else now.join(labels, "content", "left").withColumn("label", F.coalesce("label", "content"))
    several = now.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = now.join(several, "bucket").withColumn("block", F.pmod(F.xxhash64("content"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
        "content", "label", "block", (F.col("block") != F.col("other")).alias("across"),
    )
    return dealt.join(known, "content").repartition("unit").sortWithinPartitions("unit").mapInArrow(_linker(threshold), "a long, b long").distinct()


def similar(items: DataFrame, runs_of: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """``content`` and ``label`` for each content that is similar to another; contents without a link are left out.

    ``items`` has a row for each distinct content: ``content`` (long), ``at``
    (where its text is) and ``buckets`` (array of long). ``runs_of`` takes rows
    (content, at) and returns (content, runs): the distinct hashes of the
    content's word runs. One of both also has ``mark``, its signature by ``marks``.
    """
    # both uses of these rows need the same columns in the same places, so they are shuffled once
    each = items.select("content", F.explode("buckets").alias("bucket")).repartition("bucket")
    full = each.groupBy("bucket").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high").select("bucket")
    shared = stored(each.join(full, "bucket"), "buckets")
    runs = stored(runs_of(items.select("content", "at").join(shared.select("content").distinct(), "content")), "runs")
    orders = [F.struct(F.xxhash64(F.lit(k), "content"), "content") for k in range(2)]
    first = shared.groupBy("bucket").agg(F.array(*(F.min(order)["content"] for order in orders)).alias("leaders"))
    led = shared.join(first.select("bucket", F.explode("leaders").alias("leader")), "bucket").where("content != leader")
    pairs = led.select(F.least("leader", "content").alias("a"), F.greatest("leader", "content").alias("b")).distinct()
    own = runs.select("content", "runs")
    pairs = pairs.join(own.toDF("b", "runs"), "b").join(own.toDF("a", "other"), "a")
    common = F.size(F.array_intersect("runs", "other"))
    alike = pairs.where(common >= F.lit(threshold) * (F.size("runs") + F.size("other") - common) - 1e-9)
    links = stored(alike.select("a", "b"), "links")
    labels = None if links.isEmpty() else components(links).toDF("content", "label")
    known = runs if "mark" in runs.columns else runs.join(items.select("content", "mark"), "content")
    more = stored(_links_left(shared, known, labels, threshold), "links")
    if not more.isEmpty():
        labels = components(more if labels is None else labels.toDF("a", "b").union(more)).toDF("content", "label")
    return items.select("content", F.col("content").alias("label")).limit(0) if labels is None else labels


def expected_darts(coordinates: int) -> float:
    """So many darts leave few coordinates of a signature empty."""
    return coordinates * (math.log(coordinates) + 2)
