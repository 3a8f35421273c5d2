"""Readable text forms of records, lists, pairs and optional values.

Values are inserted raw and unescaped, like the record printers these forms
imitate, so the text is meant for reading and cannot always be parsed back.
A null value prints as ``null``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from nestloom.functions._cols import as_col

PAREN = "paren"
BRACKET = "bracket"

# How each style frames a record and separates its fields.
_STYLES = {
    PAREN: ("(", ")", ", "),
    BRACKET: ("[", "]", ","),
}


def value_text(
    col: Column | str,
    dtype: DataType,
    style: str = PAREN,
    labels: Mapping[str, str] | None = None,
    label: str | None = None,
) -> Column:
    """Render one value of type ``dtype`` as text; null prints as ``null``."""
    col = as_col(col)
    if isinstance(dtype, StructType):
        return record_text(col, dtype, label or "", style=style, labels=labels)
    if isinstance(dtype, ArrayType):
        element = dtype.elementType
        return list_text(col, lambda e: value_text(e, element, style=style, labels=labels, label=label))
    if isinstance(dtype, StringType):
        return F.coalesce(col, F.lit("null"))
    return F.coalesce(col.cast("string"), F.lit("null"))


def list_text(col: Column | str, render=None) -> Column:
    """``[a, b]`` with items joined by ``', '``; ``[]`` when empty, ``null`` when null.

    ``render`` turns one element into text; by default elements are cast to
    string and null items print as ``null``.
    """
    col = as_col(col)
    if render is None:
        items = F.array_join(col.cast("array<string>"), ", ", "null")
    else:
        items = F.array_join(F.transform(col, render), ", ", "null")
    return F.coalesce(F.concat(F.lit("["), items, F.lit("]")), F.lit("null"))


def record_text(
    col: Column | str,
    dtype: StructType,
    label: str,
    style: str = PAREN,
    labels: Mapping[str, str] | None = None,
) -> Column:
    """Render a struct as ``Label(f1=v1, f2=v2)`` or ``Label[f1=v1,f2=v2]``.

    ``labels`` names the records held in struct or list-of-struct fields, by
    field name, for example ``{"ratings": "Rating"}``.
    """
    col = as_col(col)
    opening, closing, field_sep = _STYLES[style]
    labels = dict(labels or {})
    parts: list[Column] = [F.lit(label + opening)]
    for i, field in enumerate(dtype.fields):
        if i:
            parts.append(F.lit(field_sep))
        parts.append(F.lit(field.name + "="))
        parts.append(
            value_text(col.getField(field.name), field.dataType, style=style, labels=labels,
                       label=labels.get(field.name, field.name))
        )
    parts.append(F.lit(closing))
    return F.when(col.isNull(), F.lit("null")).otherwise(F.concat(*parts))


def pair_text(key: Column | str, value: Column | str) -> Column:
    """``(key,value)`` with no space after the comma, as tuples print."""
    return F.concat(F.lit("("), as_col(key), F.lit(","), as_col(value), F.lit(")"))


def optional_text(text: Column | str, present: Column) -> Column:
    """``Optional[text]`` when ``present`` holds, else ``Optional.empty``."""
    return F.when(present, F.concat(F.lit("Optional["), as_col(text), F.lit("]"))).otherwise(
        F.lit("Optional.empty")
    )
