"""Feed parsing and quality checks over the five delimited feeds.

These queries make the parsing rules visible: which lines are malformed and
why, whether a strict run would pass, how each delivered file fared, and the
raw tokens and integers the parsers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.functions.fields import split_fields, strict_int
from nestloom.plans.common import feed_lines, parsed_feed
from nestloom.sources.feeds import (
    BAD_INTEGER,
    COUNTERPARTY,
    FEEDS,
    INTEREST,
    KNOWLEDGE,
    PERSON,
    RATING,
    REASON,
    TOO_FEW_FIELDS,
    FeedLayout,
    classify_lines,
    quarantine,
)

#: A task of the validation report looks up the files of about so many lines.
LINES_A_TASK = 250_000


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def counterparty_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid counterparty lines as ``(line_id, id, name, type)``."""
    return parsed_feed(spark, data_dir, COUNTERPARTY)


def rating_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines as ``(line_id, counterpartyId, type, grade, validFrom, validTill)``."""
    return parsed_feed(spark, data_dir, RATING)


def person_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid person lines as ``(line_id, id, forename, surname)``, id a strict integer."""
    return parsed_feed(spark, data_dir, PERSON)


def knowledge_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid knowledge lines as ``(line_id, personId, name, level)``."""
    return parsed_feed(spark, data_dir, KNOWLEDGE)


def interest_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid interest lines as ``(line_id, personId, interest)``; further fields dropped."""
    return parsed_feed(spark, data_dir, INTEREST)


def line_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every feed as its raw token list, of any width."""
    frames = []
    for layout in FEEDS:
        lines = feed_lines(spark, data_dir, layout)
        tokens = split_fields(F.col("line"), layout.separator)
        frames.append(
            lines.select(F.lit(layout.name).alias("feed"), "line_id", tokens.alias("tokens")).withColumn(
                "n_tokens", F.size("tokens").cast("int")
            )
        )
    return _union(frames)


def strict_int_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first field of person, knowledge and interest lines as a strict integer, or null."""
    frames = []
    for layout in (PERSON, KNOWLEDGE, INTEREST):
        lines = feed_lines(spark, data_dir, layout)
        token = F.substring_index(F.col("line"), layout.separator, 1)
        frames.append(
            lines.select(F.lit(layout.name).alias("feed"), "line_id", token.alias("token")).withColumn(
                "value", strict_int(F.col("token"))
            )
        )
    return _union(frames)


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line of the five feeds: ``(feed, line_id, reason, line)``."""
    return _union([quarantine(feed_lines(spark, data_dir, layout), layout) for layout in FEEDS])


def _reasons(spark: SparkSession, data_dir: str, layout: FeedLayout) -> DataFrame:
    """Every line of a feed with its malformation reason (null when valid) and blank flag."""
    lines = feed_lines(spark, data_dir, layout)
    blank = F.col("line").rlike("^(?:" + _quoted(layout.separator) + ")*\\z")
    return classify_lines(lines, layout).select(
        F.lit(layout.name).alias("feed"), "line_id", "file_name", "line", "received_at",
        F.col(REASON).alias("reason"), blank.alias("blank"),
    )


def _all_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([_reasons(spark, data_dir, layout) for layout in FEEDS])


def rating_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all, valid and malformed rating lines."""
    r = _reasons(spark, data_dir, RATING)
    return r.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
    )


def feed_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: would a run that fails on the first malformed line pass, and where would it fail."""
    summary = _all_reasons(spark, data_dir).groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_id"))).alias("first_bad_line_id"),
    )
    # Every feed gets a row, also one without lines.
    names = spark.createDataFrame([(f.name,) for f in FEEDS], "feed string")
    joined = names.join(F.broadcast(summary), "feed", "left")
    return joined.select(
        "feed",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("malformed"), F.lit(0)).cast("bigint").alias("malformed"),
        "first_bad_line_id",
        (F.coalesce(F.col("malformed"), F.lit(0)) == 0).alias("passes"),
    )


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and file: valid, malformed by reason, blank and repeated lines, landing time.

    A repeat is a line whose exact text came earlier (smaller line_id) in the
    same feed. Each distinct text is aggregated once to find the file of its
    first occurrence, so a text repeated very often costs no more than one
    row; repeats per file are its lines minus the first occurrences in it.
    """
    r = _all_reasons(spark, data_dir)
    per_file = r.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason") == TOO_FEW_FIELDS).alias("too_few_fields"),
        F.count_if(F.col("reason") == BAD_INTEGER).alias("bad_integer"),
        F.count_if(F.col("blank")).alias("blank"),
        F.min("received_at").alias("received_at"),
    )
    # Only the number of each text's first line is kept; its file is looked up afterwards.
    # Sorted numbers and file names take far more memory than they do in a shuffle, so lines are counted, not bytes.
    tasks = 1 + r.count() // LINES_A_TASK
    first_lines = r.groupBy("feed", "line").agg(F.min("line_id").alias("line_id")).repartition(tasks, "feed", "line_id")
    first_seen = (
        first_lines.join(r.select("feed", "line_id", "file_name").repartition(tasks, "feed", "line_id"), ["feed", "line_id"])
        .groupBy(F.col("feed").alias("_feed"), F.col("file_name").alias("_first_file"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    joined = per_file.join(
        first_seen,
        (per_file["feed"] == first_seen["_feed"]) & (per_file["file_name"] == first_seen["_first_file"]),
        "left",
    )
    return joined.select(
        "feed", "file_name", "lines", "valid", "too_few_fields", "bad_integer", "blank",
        (F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeats"),
        "received_at",
    )


def _quoted(separator: str) -> str:
    return "\\Q" + separator + "\\E"
