"""Splitting delimited lines and strict integer parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestloom.functions._cols import as_col

# Characters with a meaning in Java regular expressions.
_REGEX_SPECIAL = set(".$|()[]{}^?*+\\")

# An optional sign followed by ASCII digits only, up to the end of the text.
_STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Days as yyyy-MM-dd or dd.MM.yyyy; there is no year 0.
_ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DOTTED_DAY = r"^[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"


def separator_regex(separator: str) -> str:
    """Return a Java regex matching ``separator`` literally.

    A plain single character is returned as is, which keeps Java's fast
    non-regex split path.
    """
    if not separator:
        raise ValueError("separator must not be empty")
    if len(separator) == 1:
        return "\\" + separator if separator in _REGEX_SPECIAL else separator
    return "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(line: Column | str, separator: str) -> Column:
    """Split ``line`` at every ``separator`` and drop all trailing empty fields.

    Leading and inner empty fields stay ``''``. An empty line gives ``['']``
    and a line of separators only gives ``[]``. Fields are never trimmed and
    quotes are ordinary characters. A null line gives null.
    """
    line = as_col(line)
    sep = separator_regex(separator)
    if len(separator) == 1:
        stripped = F.rtrim(line, F.lit(separator))
    else:
        stripped = F.regexp_replace(line, F.lit(f"(?:{sep})+\\z"), F.lit(""))
    return (
        F.when((stripped == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def strict_int(token: Column | str) -> Column:
    """Parse ``token`` as a 32-bit integer under strict rules, else null.

    Accepted: an optional ``+`` or ``-`` followed by ASCII digits, within the
    signed 32-bit range; leading zeros are allowed. Spaces anywhere, decimals,
    exponents, letters, non-ASCII digits, the empty string and overflow give
    null.
    """
    token = as_col(token)
    return F.when(token.rlike(_STRICT_INT_PATTERN), token.try_cast("int"))


def strict_date(token: Column | str) -> Column:
    """Parse ``token`` as an existing day written exactly ``yyyy-MM-dd`` or ``dd.MM.yyyy``, else null."""
    token = as_col(token)
    iso = F.concat_ws("-", F.substring(token, 7, 4), F.substring(token, 4, 2), F.substring(token, 1, 2))
    return F.when(token.rlike(_ISO_DAY), token.try_cast("date")).when(token.rlike(_DOTTED_DAY), iso.try_cast("date"))
