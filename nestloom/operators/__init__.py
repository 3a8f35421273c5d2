"""Table operators: grouping children into lists, nest joins and rebalancing."""

from nestloom.operators.lookups import frequent_keys, lookup
from nestloom.operators.nest import (
    ChildSpec,
    attach,
    empty_list,
    group_children,
    nest,
    nest_many,
    summarize,
)

__all__ = ["ChildSpec", "attach", "empty_list", "frequent_keys", "group_children", "lookup", "nest", "nest_many", "summarize"]
