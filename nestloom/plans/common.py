"""Loading the data set's tables and parsed feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nestloom.sinks.text import write_table
from nestloom.sources.feeds import FeedLayout, parse_feed, quarantine
from nestloom.sources.tables import read_table


def feed_lines(spark: SparkSession, data_dir: str, layout: FeedLayout) -> DataFrame:
    """The stored line table of a feed: line_id, file_name, line_no, line, received_at."""
    return read_table(spark, data_dir, layout.name)


def parsed_feed(
    spark: SparkSession, data_dir: str, layout: FeedLayout, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Valid lines of a feed as typed rows, with the ``keep`` columns first."""
    return parse_feed(feed_lines(spark, data_dir, layout), layout, keep=keep)


def feed_quarantine(spark: SparkSession, data_dir: str, layouts: Sequence[FeedLayout]) -> DataFrame:
    """Malformed lines of the given feeds as ``(feed, line_id, reason, line)``."""
    frames = [quarantine(feed_lines(spark, data_dir, layout), layout) for layout in layouts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_quarantine(spark: SparkSession, data_dir: str, layouts: Sequence[FeedLayout], path: str) -> None:
    """Write the malformed lines of the given feeds as a table into ``path``, replacing it."""
    write_table(feed_quarantine(spark, data_dir, layouts), path)
