"""What deliveries changed: counterparty versions by business date, export differences, late files.

A file's business date is the ``yyyyMMdd`` after the first ``_`` of its name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestloom.functions.fields import strict_date
from nestloom.plans.common import feed_lines
from nestloom.plans.counterparties import export_records
from nestloom.session import new_work_dir
from nestloom.sinks.even_files import write_even_files
from nestloom.sinks.text import write_lines, write_table
from nestloom.sinks.versions import publish, version_path
from nestloom.sources.feeds import COUNTERPARTY, FEEDS, RATING, parse_feed

SINCE = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
UNTIL = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def business_date(file_name: str = "file_name") -> Column:
    """The date in a file's name, or null."""
    return strict_date(F.regexp_replace(F.regexp_extract(file_name, "^[^_]*_([0-9]{8})", 1), "^(....)(..)(..)$", "$1-$2-$3"))


def counterparty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a counterparty's name and type with the business dates it held; the current one is open-ended."""
    lines = parse_feed(feed_lines(spark, data_dir, COUNTERPARTY), COUNTERPARTY, keep=("line_id", "file_name", "received_at"))
    states = lines.withColumn("valid_from", business_date()).where("valid_from is not null").groupBy("id", "valid_from").agg(
        F.max_by(F.struct("name", "type"), F.struct("received_at", "line_id")).alias("state")
    )
    by_date = Window.partitionBy("id").orderBy("valid_from")
    versions = states.withColumn("before", F.lag("state").over(by_date)).where(~F.col("state").eqNullSafe(F.col("before")))
    return versions.select("id", "valid_from", F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to"), "state.name", "state.type")


def counterparty_export_diff(spark: SparkSession, data_dir: str, since: dt.datetime = SINCE, until: dt.datetime = UNTIL) -> DataFrame:
    """The lines of the counterparty export at ``until`` that are new or different since ``since``.

    A line changes only if a rating for its id landed between, so only the
    records of such ids are built, and only once. Ratings are not joined before
    they are grouped, as a task would then sort all ratings of a hot id.
    """
    def landed(layout):
        lines = feed_lines(spark, data_dir, layout).where(F.col("received_at") < F.lit(until))
        return parse_feed(lines, layout, keep=("line_id", "received_at"))

    new = F.col("received_at") >= F.lit(since)
    ratings = landed(RATING)
    rated = ratings.where(new).select(F.col("counterpartyId").alias("id")).distinct().withColumn("rated", F.lit(True))
    lines = landed(COUNTERPARTY).join(rated, "id", "left").withColumn("change", F.when(new, "added").when(F.col("rated"), "changed"))
    lines = lines.where("change is not null").select("line_id", "change", "id", "name", "type")
    return export_records(lines, ratings)


def counterparty_export_before(spark: SparkSession, data_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """The counterparty export over the lines that landed before a time, by default over all."""
    def landed(layout, keep):
        lines = feed_lines(spark, data_dir, layout)
        return parse_feed(lines.where(F.col("received_at") < F.lit(before)) if before else lines, layout, keep=keep)

    return export_records(landed(COUNTERPARTY, ("line_id",)), landed(RATING, ()))


def publish_counterparty_export(spark: SparkSession, data_dir: str, root: str, before: dt.datetime | None = None) -> int:
    """Publish the export as a new version in ``root``: XML lines in ``xml``, and a table of the same records in ``records``."""
    def write(folder: str) -> None:
        write_table(counterparty_export_before(spark, data_dir, before), f"{folder}/records")
        write_lines(spark.read.parquet(f"{folder}/records"), "xml", f"{folder}/xml")

    return publish(spark, root, write)


def read_counterparty_export(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The records of a published export, by default of the latest one; later publications don't change what is read."""
    return spark.read.parquet(f"{version_path(spark, root, version)}/records")


def export_counterparties_evenly(spark: SparkSession, data_dir: str, out_dir: str, files: int = 16) -> DataFrame:
    """Write the counterparty export as text files of even size into ``out_dir``; returns each line's file and size.

    The records are stored once under the shared folder, as their sizes are needed before they are written.
    """
    records = new_work_dir(spark, "export-records")
    write_table(counterparty_export_before(spark, data_dir).select("line_id", "xml"), records)
    return write_even_files(spark.read.parquet(records), "line_id", "xml", out_dir, files)


def export_counterparty_diff(spark: SparkSession, data_dir: str, out_dir: str, since: dt.datetime = SINCE, until: dt.datetime = UNTIL) -> None:
    """Write the XML records that were added or changed between two times, replacing earlier output."""
    write_lines(counterparty_export_diff(spark, data_dir, since, until), "xml", out_dir)


def late_feed_files(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Files that landed ``days`` or more after their business date, with the export lines they added or changed.

    A late file without effect on the counterparty export has one row without a line.
    """
    def files(layout):
        return feed_lines(spark, data_dir, layout).groupBy("file_name").agg(F.min("received_at").alias("landed"))

    late_by = F.datediff(F.to_date(F.to_utc_timestamp("landed", F.current_timezone())), business_date())
    late = {f.name: files(f).select(F.lit(f.name).alias("feed"), "file_name", "landed", late_by.alias("days_late")).where(F.col("days_late") >= days) for f in FEEDS}
    lines = parse_feed(feed_lines(spark, data_dir, COUNTERPARTY), COUNTERPARTY, keep=("line_id", "file_name"))
    added = late[COUNTERPARTY.name].join(lines.select("file_name", "line_id", "id", F.lit("added").alias("change")), "file_name", "left")
    rated = parse_feed(feed_lines(spark, data_dir, RATING), RATING, keep=("file_name",)).join(late[RATING.name], "file_name")
    rated = rated.select("file_name", "landed", F.col("counterpartyId").alias("id")).distinct()
    there = lines.join(files(COUNTERPARTY).withColumnRenamed("landed", "line_landed"), "file_name").select("id", "line_id", "line_landed")
    changed = rated.join(there, "id").where("line_landed <= landed").select("file_name", "line_id", "id", F.lit("changed").alias("change"))
    changed = late[RATING.name].join(changed, "file_name", "left")
    columns = ["feed", "file_name", "days_late", "line_id", "change", "id"]
    found = added.select(columns).union(changed.select(columns))
    for f in FEEDS:
        if f not in (COUNTERPARTY, RATING):
            found = found.unionByName(late[f.name].select("feed", "file_name", "days_late"), allowMissingColumns=True)
    return found
