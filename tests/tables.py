"""Small data sets built by the tests, written as Parquet tables like the real ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string, received_at timestamp"
LOAN_SCHEMA = (
    "loan_id bigint, start_date date, end_date date, counterparty_id string, "
    "commitment struct<amount:decimal(18,2),currency:string>, "
    "undrawn struct<amount:decimal(18,2),currency:string>"
)
DRAWING_SCHEMA = (
    "drawing_id bigint, loan_id bigint, outstanding struct<amount:decimal(18,2),currency:string>, "
    "start_date date, end_date date"
)
TYPE_SCHEMA = "type_key string, domain string, ordinal int"

FEED_TABLES = ("counterparty_lines", "rating_lines", "person_lines", "knowledge_lines", "interest_lines")


def line_rows(lines: list[str], file_name: str = "feed_20200101_000000.csv", first_id: int = 1):
    landed = dt.datetime(2020, 1, 2, 3, 4, 5)
    return [(first_id + i, file_name, i + 1, text, landed) for i, text in enumerate(lines)]


def make_data_dir(spark: SparkSession, base: str, **tables) -> str:
    """Write each given table into ``base`` as ``<name>.parquet``; feeds missing are empty.

    Line tables take a list of line texts (or ready rows); loans, drawings and
    counterparty_types take rows matching their schemas.
    """
    os.makedirs(base, exist_ok=True)
    for name in FEED_TABLES:
        rows = tables.get(name, [])
        if rows and isinstance(rows[0], str):
            rows = line_rows(rows)
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(base, f"{name}.parquet")
        )
    for name, schema in (("loans", LOAN_SCHEMA), ("drawings", DRAWING_SCHEMA), ("counterparty_types", TYPE_SCHEMA)):
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(base, f"{name}.parquet")
        )
    return base
