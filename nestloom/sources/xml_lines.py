"""Reading exported XML lines back into nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.sinks.text import read_text_lines

# The counterparty record as exported: ratings wrapped in <ratings><rating>...</rating></ratings>.
_RATINGS = "array<struct<type:string,grade:string,validFrom:string,validTill:string>>"
COUNTERPARTY_XML_SCHEMA = f"id string, name string, type string, ratings struct<rating: {_RATINGS}>"
#: Up to so many ratings are parsed at once. Spark's parser copies a list for each item that it adds, so long lists take the square of their length.
_RATINGS_AT_ONCE = 100


def parse_counterparty_xml(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One counterparty record per XML line, with a fixed schema.

    Values come back exactly as exported: entities decoded, surrounding
    spaces and tabs kept, empty elements as ``''``. ``<ratings/>`` reads as
    ``[]`` and a single rating as a one-element list, in exported order.
    """
    options = {"ignoreSurroundingSpaces": "false"}
    # Text has no raw <, so these tags are where ratings begin and end.
    body = F.locate("<rating>", F.col(line_col))
    end = F.length(line_col) - F.length(F.substring_index(line_col, "</rating>", -1))
    head = F.when(body == 0, F.col(line_col)).otherwise(F.concat(F.substring(line_col, F.lit(1), body - 1), F.substring(line_col, end + 1, F.length(line_col))))
    some = F.regexp_extract_all(line_col, F.lit(f"(?s)(?:<rating>.*?</rating>){{1,{_RATINGS_AT_ONCE}}}"), F.lit(0))
    parse = lambda part: F.from_xml(F.concat(F.lit("<ratings>"), part, F.lit("</ratings>")), f"rating {_RATINGS}", options)["rating"]
    parsed = lines.select(F.from_xml(head, COUNTERPARTY_XML_SCHEMA, options).alias("r"), F.flatten(F.transform(some, parse)).alias("ratings"))
    return parsed.select("r.id", "r.name", "r.type", "ratings")


def read_counterparty_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read every XML line in the folder ``path`` as a counterparty record."""
    return parse_counterparty_xml(read_text_lines(spark, path))
