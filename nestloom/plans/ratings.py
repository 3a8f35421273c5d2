"""Ratings over time: validity checks, the ratings in force when loans started, and migrations.

An agency is its name upper-cased; counterparty ids match exactly. Only
existing days written ``yyyy-MM-dd`` or ``dd.MM.yyyy`` count as dates. One
counterparty may hold a large share of all ratings, so ratings are first
aggregated by day: what is left of one counterparty and agency is bounded by
the days there are, however often its ratings were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestloom.functions.fields import strict_date
from nestloom.plans.counterparties import rating_rows
from nestloom.sources.tables import read_table

_SERIES = ["counterpartyId", "agency"]


def dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines with ``agency``, ``valid_from`` and ``valid_till``; the dates are null where they are none."""
    return rating_rows(spark, data_dir).select(
        "line_id", "counterpartyId", F.upper("type").alias("agency"), "grade",
        strict_date("validFrom").alias("valid_from"), strict_date("validTill").alias("valid_till"),
    )


def rating_validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with an impossible date, an end before the start, or a day shared with another rating of the same agency.

    A rating delivered repeatedly does not overlap itself.
    """
    ratings = dated_ratings(spark, data_dir)
    sound = ratings.where("valid_from <= valid_till").drop("line_id").distinct()
    days = sound.groupBy(*_SERIES, "valid_from").agg(F.count(F.lit(1)).alias("starting"), F.max("valid_till").alias("last_till"))
    by_day = Window.partitionBy(*_SERIES).orderBy("valid_from")
    days = days.select(
        *_SERIES, "valid_from", "starting",
        F.max("last_till").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_till"),
        F.lead("valid_from").over(by_day).alias("next_from"),
    )
    shares_day = (F.col("starting") > 1) | (F.col("earlier_till") >= F.col("valid_from")) | (F.col("next_from") <= F.col("valid_till"))
    backwards = F.coalesce(F.col("valid_till") < F.col("valid_from"), F.lit(False))
    flagged = ratings.join(days, [*_SERIES, "valid_from"], "left").select(
        "line_id", *_SERIES, "valid_from", "valid_till",
        (F.col("valid_from").isNull() | F.col("valid_till").isNull()).alias("bad_date"),
        backwards.alias("backwards"),
        F.coalesce((F.col("valid_from") <= F.col("valid_till")) & shares_day, F.lit(False)).alias("overlaps"),
    )
    return flagged.where("bad_date or backwards or overlaps")


def loan_ratings_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan with the rating that each agency had in force for its borrower on the loan's first day.

    Of several the one that began last counts. Of those that began on one day
    only the one that ends last can count, so few are left of a borrower with many
    ratings. They meet the borrower's start days as one list, and only the days
    on which they are in force become rows.
    """
    loans = read_table(spark, data_dir, "loans").select("loan_id", "counterparty_id", "start_date")
    days = loans.groupBy("counterparty_id").agg(F.collect_set("start_date").alias("days"))
    last = dated_ratings(spark, data_dir).where("valid_from <= valid_till").groupBy(*_SERIES, "valid_from").agg(
        F.max(F.struct("valid_till", "line_id", "grade")).alias("line")
    )
    rated = last.withColumnRenamed("counterpartyId", "counterparty_id").join(days, "counterparty_id")
    in_force = F.filter("days", lambda day: day.between(F.col("valid_from"), F.col("line.valid_till")))
    in_force = rated.select("counterparty_id", "agency", "valid_from", F.explode(in_force).alias("start_date"))
    in_force = in_force.groupBy("counterparty_id", "start_date", "agency").agg(F.max("valid_from").alias("valid_from"))
    in_force = in_force.withColumnRenamed("counterparty_id", "counterpartyId").join(last, [*_SERIES, "valid_from"])
    return loans.join(in_force.withColumnRenamed("counterpartyId", "counterparty_id"), ["counterparty_id", "start_date"], "left").select(
        "loan_id", "agency", F.col("line.grade").alias("grade"), "valid_from", F.col("line.valid_till").alias("valid_till")
    )


def rating_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a grade followed another, for each agency, and the share of all moves from that grade.

    Of several ratings that begin on a day, the line loaded last counts.
    """
    daily = dated_ratings(spark, data_dir).where("valid_from is not null").groupBy(*_SERIES, "valid_from").agg(
        F.max_by("grade", "line_id").alias("from_grade")
    )
    following = F.lead("from_grade").over(Window.partitionBy(*_SERIES).orderBy("valid_from"))
    moves = daily.withColumn("to_grade", following).where("to_grade is not null")
    counted = moves.groupBy("agency", "from_grade", "to_grade").agg(F.count(F.lit(1)).alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("agency", "from_grade")))
