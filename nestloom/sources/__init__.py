"""Inputs: feed layouts, positional parsing with quarantine, line scans and tables."""

from nestloom.sources.feeds import (
    COUNTERPARTY,
    FEEDS,
    INTEREST,
    KNOWLEDGE,
    PERSON,
    RATING,
    FeedLayout,
    classify_lines,
    parse_feed,
    quarantine,
    tokenize,
)
from nestloom.sources.tables import read_table

__all__ = [
    "COUNTERPARTY",
    "FEEDS",
    "INTEREST",
    "KNOWLEDGE",
    "PERSON",
    "RATING",
    "FeedLayout",
    "classify_lines",
    "parse_feed",
    "quarantine",
    "read_table",
    "tokenize",
]
