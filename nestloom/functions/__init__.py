"""Column-level building blocks: field splitting, strict integers, text and XML rendering."""

from nestloom.functions.fields import split_fields, strict_int
from nestloom.functions.text import list_text, optional_text, pair_text, record_text, value_text

__all__ = [
    "split_fields",
    "strict_int",
    "list_text",
    "optional_text",
    "pair_text",
    "record_text",
    "value_text",
]
