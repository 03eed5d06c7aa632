"""Order-aware relational building blocks.

Extract files have an order ("the first line wins"), Spark tables do not.
Every order-sensitive operator therefore takes explicit ordering columns
(normally ``line_id``) and picks winners with ``min`` over a struct that starts
with them.  That is a plain aggregate: Spark combines map-side before the
shuffle, so a key holding a large share of all rows (a placeholder teacher, an
unassigned homeroom, one district) collapses to one row per map task instead
of landing whole in one reducer, as a window over the key would.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIRST = "_first"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with ``values`` of the row that sorts first by ``order``.

    Null keys are equal to each other, as in a file scan.  Ties on ``order``
    fall to the values themselves, which only matters for identical copies.
    """
    fields = [_c(o).alias(f"_o{i}") for i, o in enumerate(order)] + [_c(v).alias(v) for v in values]
    out = df.groupBy(*[_c(k) for k in keys]).agg(F.min(F.struct(*fields)).alias(_FIRST))
    return out.select(*[_c(k) for k in keys], *[F.col(f"{_FIRST}.`{v}`").alias(v) for v in values])


def first_by_with_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Like first_by, also returning the winning ``order`` columns under their names."""
    fields = [_c(o).alias(o) for o in order] + [_c(v).alias(v) for v in values if v not in order]
    out = df.groupBy(*[_c(k) for k in keys]).agg(F.min(F.struct(*fields)).alias(_FIRST))
    names = list(order) + [v for v in values if v not in order]
    return out.select(*[_c(k) for k in keys], *[F.col(f"{_FIRST}.`{v}`").alias(v) for v in names])


def distinct_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """Drop re-delivered copies: rows equal in ``key`` are identical, keep one.

    An aggregate on the key, combined map-side, so even a line delivered
    a very large number of times costs one row per map task in the shuffle.
    """
    return df.dropDuplicates([key])


def lookup_first(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[Column],
    right_keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    null_safe: bool = False,
    prefix: str = "_lk",
) -> DataFrame:
    """Left join that adds ``values`` of the first matching right row (by ``order``).

    The right side is reduced to one row per key before the join, so a left
    row is never repeated however many matches it has.  Added columns are
    named as in ``values``.
    """
    rk = [f"{prefix}{i}" for i in range(len(right_keys))]
    reduced = first_by(right.select(*[_c(k).alias(a) for k, a in zip(right_keys, rk)], *[_c(o) for o in order],
                                    *[_c(v) for v in values if v not in order]), rk, order, values)
    lk = [f"{prefix}l{i}" for i in range(len(left_keys))]
    l2 = left.select("*", *[c.alias(a) for c, a in zip(left_keys, lk)])
    cond = [(_c(a).eqNullSafe(_c(b)) if null_safe else _c(a) == _c(b)) for a, b in zip(lk, rk)]
    joined = l2.join(reduced, cond, "left")
    return joined.drop(*lk, *rk)
