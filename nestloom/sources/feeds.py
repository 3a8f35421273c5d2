"""Positional layouts of the delimited feeds, and parsing with quarantine.

A feed line is split at every separator and its trailing empty fields are
dropped (see :func:`nestloom.functions.split_fields`). A line with fewer fields
than its layout names is malformed (``too_few_fields``); extra fields are
ignored. Where the layout's first field is an integer, a line whose first
field is not a strict 32-bit integer is malformed too (``bad_integer``).
Nothing is trimmed, unquoted or case-folded: header lines are ordinary data.

Validity decides which rows exist, never just a projected column, so a count
over parsed rows always applies it. The fields are split once per line: the
valid record is emitted through a generator (zero or one row per line), which
keeps the optimizer from re-evaluating the split in a pushed-down filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nestloom.functions.fields import split_fields, strict_int

TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"

TOKENS = "_tokens"
REASON = "_reason"
FIRST_INT = "_first_int"


@dataclass(frozen=True)
class FeedLayout:
    """How one feed's lines are laid out.

    ``name`` is the feed's table name, ``separator`` its field separator and
    ``fields`` the field names by position. ``int_field`` names the first
    field when it must be a strict 32-bit integer.
    """

    name: str
    separator: str
    fields: tuple[str, ...]
    int_field: str | None = None

    @property
    def width(self) -> int:
        return len(self.fields)


# The five feeds: counterparties and agency ratings use ';', the person feeds ','.
COUNTERPARTY = FeedLayout("counterparty_lines", ";", ("id", "name", "type"))
RATING = FeedLayout("rating_lines", ";", ("counterpartyId", "type", "grade", "validFrom", "validTill"))
PERSON = FeedLayout("person_lines", ",", ("id", "forename", "surname"), int_field="id")
KNOWLEDGE = FeedLayout("knowledge_lines", ",", ("personId", "name", "level"), int_field="personId")
INTEREST = FeedLayout("interest_lines", ",", ("personId", "interest"), int_field="personId")

FEEDS: tuple[FeedLayout, ...] = (COUNTERPARTY, RATING, PERSON, KNOWLEDGE, INTEREST)


def tokenize(lines: DataFrame, layout: FeedLayout, line_col: str = "line", into: str = "tokens") -> DataFrame:
    """Add the list of fields of every line, of any width, as ``into``."""
    return lines.withColumn(into, split_fields(F.col(line_col), layout.separator))


def _reason(tokens: Column, layout: FeedLayout) -> Column:
    reason = F.when(F.size(tokens) < F.lit(layout.width), F.lit(TOO_FEW_FIELDS))
    if layout.int_field is not None:
        reason = reason.when(F.col(FIRST_INT).isNull(), F.lit(BAD_INTEGER))
    return reason


def classify_lines(lines: DataFrame, layout: FeedLayout, line_col: str = "line") -> DataFrame:
    """Add the field list (``_tokens``) and the malformation reason (``_reason``).

    ``_reason`` is null for a valid line.
    """
    tokens = split_fields(F.col(line_col), layout.separator)
    with_tokens = lines.withColumn(TOKENS, tokens)
    if layout.int_field is not None:
        with_tokens = with_tokens.withColumn(FIRST_INT, strict_int(F.get(F.col(TOKENS), 0)))
    return with_tokens.withColumn(REASON, _reason(F.col(TOKENS), layout))


def valid_lines(lines: DataFrame, layout: FeedLayout, line_col: str = "line") -> DataFrame:
    """The valid lines with their field list in ``_tokens``, all columns kept."""
    classified = classify_lines(lines, layout, line_col).where(F.col(REASON).isNull())
    return classified.drop(REASON, FIRST_INT) if layout.int_field else classified.drop(REASON)


def field_columns(layout: FeedLayout, tokens: Column | None = None) -> list[Column]:
    """The layout's fields picked from a token list by position."""
    tokens = F.col(TOKENS) if tokens is None else tokens
    cols = []
    for i, name in enumerate(layout.fields):
        value = F.get(tokens, i)
        if name == layout.int_field:
            value = F.col(FIRST_INT) if i == 0 else strict_int(value)
        cols.append(value.alias(name))
    return cols


def parse_feed(
    lines: DataFrame,
    layout: FeedLayout,
    keep: Sequence[str] = ("line_id",),
    line_col: str = "line",
) -> DataFrame:
    """Typed rows of the valid lines: ``keep`` columns followed by the layout's fields.

    Malformed lines give no row; :func:`quarantine` lists them.
    """
    classified = classify_lines(lines, layout, line_col)
    record = F.struct(*[F.col(c) for c in keep], *field_columns(layout))
    record_type = classified.select(record.alias("r")).schema["r"].dataType
    valid_only = F.when(F.col(REASON).isNull(), F.array(record)).otherwise(
        F.array().cast(ArrayType(record_type))
    )
    return classified.select(F.inline(valid_only))


def quarantine(
    lines: DataFrame,
    layout: FeedLayout,
    keep: Sequence[str] = ("line_id",),
    line_col: str = "line",
) -> DataFrame:
    """Malformed lines as ``feed``, the ``keep`` columns, ``reason`` and ``line``, the text unchanged."""
    classified = classify_lines(lines, layout, line_col)
    return classified.where(F.col(REASON).isNotNull()).select(
        F.lit(layout.name).alias("feed"),
        *keep,
        F.col(REASON).alias("reason"),
        F.col(line_col).alias("line"),
    )
