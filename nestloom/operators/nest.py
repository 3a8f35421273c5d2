"""Nest join: attach child rows to each parent row as a list.

The plan is always *aggregate first, then join*: the children are grouped by
their key into one list per key (with map-side partial aggregation), and the
parents are left-joined to those lists. Joining first and collecting after
would multiply sibling lists, merge duplicate parents and turn an unmatched
parent into a list holding one null record.

Semantics:

* One output row per parent row. Duplicate parents each get the full list;
  duplicate children are all kept; children without a parent are dropped.
* A parent without children gets ``[]`` (or null, for the plain left outer
  form). A null key matches nothing.
* Keys compare with their own type; a parent and a child key of different
  types are refused rather than silently coerced.
* Each list is sorted, by the caller's columns or by the whole element, so
  the result does not depend on input order or partitioning.
* Nesting into a column the parent already has replaces that column.

A parent's whole list is one value, so the largest group bounds the memory of
the task that assembles it; grouping keeps that task's input to one partial
list per upstream partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

KeySpec = str | Column | Sequence[str | Column]
Combiner = Callable[[Column], Mapping[str, Column]]

_CHILDREN = "__nest_children"
_KEY = "__nest_key"


def _as_list(key: KeySpec) -> list[str | Column]:
    if isinstance(key, (str, Column)):
        return [key]
    return list(key)


def _key_columns(df: DataFrame, key: KeySpec) -> list[Column]:
    return [df[k] if isinstance(k, str) else k for k in _as_list(key)]


def _value_column(child: DataFrame, value: str | Column | Sequence[str] | None) -> Column:
    if value is None:
        return F.struct(*[child[c] for c in child.columns])
    if isinstance(value, str):
        return child[value]
    if isinstance(value, Column):
        return value
    return F.struct(*[child[c] for c in value])


def empty_list(dtype: DataType) -> Column:
    """An empty array literal of type ``dtype``."""
    return F.array().cast(dtype)


def collect_sorted(value: Column, order_by: Sequence[Column] | None = None, sort: bool = True) -> Column:
    """Aggregate expression: all ``value``s of a group as one list.

    Repeats are kept. The list is sorted ascending, nulls first, by
    ``order_by`` (expressions over the child row) and then by the element
    itself, or by the element alone when ``order_by`` is not given. With
    ``sort=False`` the order is whatever the shuffle delivers.
    """
    if order_by:
        packed = F.struct(F.struct(*order_by).alias("k"), value.alias("v"))
        return F.transform(F.sort_array(F.collect_list(packed)), lambda e: e.getField("v"))
    if sort:
        return F.sort_array(F.collect_list(value))
    return F.collect_list(value)


def group_children(
    child: DataFrame,
    key: KeySpec,
    value: str | Column | Sequence[str] | None = None,
    order_by: Sequence[Column] | None = None,
    into: str = "items",
    key_names: Sequence[str] | None = None,
    count: str | None = None,
    sort: bool = True,
) -> DataFrame:
    """One row per distinct non-null key with all its child values as a list.

    ``key`` is one or more column names or expressions (a computed key groups
    by a function of the row). ``value`` is a column, an expression, a list of
    columns packed into a record, or None for the whole row as a record.
    ``count`` adds the list's length under that name.
    """
    keys = _key_columns(child, key)
    names = list(key_names) if key_names else [
        k if isinstance(k, str) else f"key{i}" for i, k in enumerate(_as_list(key))
    ]
    value_col = _value_column(child, value)
    present = F.lit(True)
    for k in keys:
        present = present & k.isNotNull()
    grouped = child.where(present).groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(
        collect_sorted(value_col, order_by, sort).alias(into)
    )
    if count:
        grouped = grouped.withColumn(count, F.size(into).cast("bigint"))
    return grouped


@dataclass(frozen=True)
class ChildSpec:
    """One child table to nest: see :func:`nest` for the meaning of each field."""

    child: DataFrame
    on: str
    into: str
    child_key: str | Column | None = None
    value: str | Column | Sequence[str] | None = None
    order_by: Sequence[Column] | None = None
    empty_if_missing: bool = True
    combine: Combiner | None = None
    sort: bool = True


def nest(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    into: str,
    child_key: str | Column | None = None,
    value: str | Column | Sequence[str] | None = None,
    order_by: Sequence[Column] | None = None,
    empty_if_missing: bool = True,
    combine: Combiner | None = None,
    sort: bool = True,
) -> DataFrame:
    """Attach to every ``parent`` row the list of matching ``child`` values as ``into``.

    ``on`` is the parent's key column; ``child_key`` the child's key (a name
    or an expression, default ``on``). ``value`` and ``order_by`` are as in
    :func:`group_children`. With ``empty_if_missing`` an unmatched parent gets
    ``[]``, otherwise null. ``combine`` receives the list column (never null
    when ``empty_if_missing``) and returns further columns to set on the
    parent, such as counts derived from the list.
    """
    parent_key = parent[on]
    ck = child[child_key] if isinstance(child_key, str) else (
        child[on] if child_key is None else child_key
    )
    parent_type = parent.select(parent_key).schema.fields[0].dataType
    child_type = child.select(ck).schema.fields[0].dataType
    if parent_type != child_type:
        raise TypeError(
            f"nest key types differ: parent {on} is {parent_type.simpleString()}, "
            f"child key is {child_type.simpleString()}; cast one side explicitly"
        )
    grouped = group_children(child, ck, value, order_by, into=_CHILDREN, key_names=[_KEY], sort=sort)
    list_type = grouped.schema[_CHILDREN].dataType
    joined = parent.join(grouped, parent_key == grouped[_KEY], "left")
    children = F.col(_CHILDREN)
    if empty_if_missing:
        children = F.coalesce(children, empty_list(list_type))
    columns: dict[str, Column] = {into: children}
    if combine is not None:
        columns.update(combine(children))
    out_cols = []
    for name in parent.columns:
        out_cols.append(columns.pop(name).alias(name) if name in columns else parent[name])
    out_cols.extend(c.alias(n) for n, c in columns.items())
    return joined.select(*out_cols)


def summarize(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    aggregates: Mapping[str, Column],
    child_key: str | None = None,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Set columns on every ``parent`` row that are derived from its children, without building their list.

    ``aggregates`` are aggregate expressions over the matching ``child`` rows,
    by the name of the column that they set; Spark folds them while grouping, so
    a parent may have any number of children. A parent without children gets
    ``defaults``, or null.
    """
    grouped = child.where(child[child_key or on].isNotNull()).groupBy(child[child_key or on].alias(_KEY))
    found = grouped.agg(*(c.alias(f"__{name}") for name, c in aggregates.items()), F.lit(True).alias(_CHILDREN))
    if parent.schema[on].dataType != found.schema[_KEY].dataType:
        raise TypeError(f"key types differ: {parent.schema[on].dataType.simpleString()} and {found.schema[_KEY].dataType.simpleString()}")
    values = {name: F.when(F.col(_CHILDREN), F.col(f"__{name}")).otherwise((defaults or {}).get(name, F.lit(None))) for name in aggregates}
    kept = [parent[name] for name in parent.columns if name not in values]
    return parent.join(found, parent[on] == found[_KEY], "left").select(*kept, *(c.alias(name) for name, c in values.items()))


def attach(parent: DataFrame, found: DataFrame, on: str, key: str, defaults: Mapping[str, Column]) -> DataFrame:
    """Set the columns of ``defaults`` on every ``parent`` row from the row of ``found`` that has its key, or to the defaults.

    ``found`` has one row for each key, such as a text built from all children.
    These may be very large, so they are neither sorted nor kept for the join.
    """
    if parent.schema[on].dataType != found.schema[key].dataType:
        raise TypeError(f"key types differ: {parent.schema[on].dataType.simpleString()} and {found.schema[key].dataType.simpleString()}")
    values = found.select(F.col(key).alias(_KEY), *(F.col(name).alias(f"__{name}") for name in defaults))
    kept = [parent[name] for name in parent.columns if name not in defaults]
    joined = parent.hint("shuffle_hash").join(values, parent[on] == values[_KEY], "left")
    return joined.select(*kept, *(F.coalesce(f"__{name}", value).alias(name) for name, value in defaults.items()))


def nest_many(parent: DataFrame, specs: Sequence[ChildSpec]) -> DataFrame:
    """Nest several child tables as sibling lists, one nest join per child.

    Each child is aggregated before its join, so the lists never multiply
    each other. When all children key on the same parent column, the parent
    is shuffled once and every later join reuses that partitioning.
    """
    out = parent
    for s in specs:
        out = nest(out, s.child, s.on, s.into, child_key=s.child_key, value=s.value,
                   order_by=s.order_by, empty_if_missing=s.empty_if_missing,
                   combine=s.combine, sort=s.sort)
    return out
