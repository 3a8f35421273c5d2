"""Text files of even size, also where a few lines hold much of the data."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines of more than this share of a file are placed one by one; there are at most FILES * 50 of them.
LARGE_SHARE = 0.02
#: Smaller lines are dealt by hash into so many cells for each file, and whole cells are placed.
CELLS = 128


def _place(sizes: list[tuple[int, int, int]], files: int, total: int) -> dict[tuple[int, int], int]:
    """A file for each (kind, key) of ``sizes`` (bytes, kind, key): the largest first, each to the emptiest file.

    What is larger than an even share of all bytes has its file to itself.
    """
    alone = [s for s in sizes if s[0] * files > total]
    found = {(kind, key): i for i, (_, kind, key) in enumerate(alone)}
    rest = [(0, i) for i in range(len(alone), files)]
    for size, kind, key in sorted(set(sizes) - set(alone), reverse=True):
        held, i = heapq.heappop(rest)
        found[kind, key] = i
        heapq.heappush(rest, (held + size, i))
    return found


def with_even_files(lines: DataFrame, key: str, line: str, files: int) -> DataFrame:
    """Adds ``bytes``, the line's size in UTF-8 with its line break, and ``file_no``, from 1, so that files get even sizes.

    ``key`` is a number, different for each line. The sizes of small lines are
    only known by cell, so what the session holds doesn't grow with the data.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    sized = lines.withColumn("bytes", F.octet_length(line).cast("bigint") + 1)
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") > LARGE_SHARE * total / files
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS * files))
    group = sized.groupBy(F.when(large, 1).otherwise(0).alias("kind"), F.when(large, F.col(key)).otherwise(cell).alias("key"))
    placed = _place([(r["size"], r["kind"], r["key"]) for r in group.agg(F.sum("bytes").alias("size")).collect()], files, total)
    small = F.lit([placed.get((0, i), 0) + 1 for i in range(CELLS * files)])
    own = {k: i + 1 for (kind, k), i in placed.items() if kind}
    own_file = F.element_at(F.create_map(*(F.lit(x) for pair in own.items() for x in pair)).cast("map<bigint,int>"), F.col(key).cast("bigint")) if own else F.lit(None)
    return sized.withColumn("file_no", F.when(large, own_file).otherwise(F.get(small, cell)).cast("int"))


def write_even_files(lines: DataFrame, key: str, line: str, path: str, files: int) -> DataFrame:
    """Write each ``line`` into one of ``files`` text files of even size in the folder ``path``, replacing it.

    Returns ``key``, ``file_no`` and ``bytes`` of every line. ``lines`` is read
    several times; store it first if it is costly.
    """
    placed = with_even_files(lines, key, line, files)
    dealt = placed.repartitionById(files, F.col("file_no") - 1).select(F.col(line).alias("value"))
    dealt.write.mode("overwrite").option("lineSep", "\n").text(path)
    return placed.select(key, "file_no", "bytes")
