"""Join helpers for the film key.

Two null rules exist side by side: the mart tables join logs to the catalog by
plain equality (a film without a year never matches), while the dashboard joins
treat a missing year as a value equal to itself.  Spark plans a null-safe
equality (`<=>`) as an ordinary hash or sort-merge equi-join, so both rules keep
the same physical strategies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_nullsafe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                  nulls_match: bool = True) -> DataFrame:
    """Join on `keys` with null equal to null; the key columns appear once.

    Without `nulls_match` the rows are those of plain equality.  Unlike there,
    an aggregate on the same keys does not fix the join's partitioning, so Spark
    can split a key that holds many rows.

    For `left_semi` / `left_anti` only the left columns are returned.
    """
    tmp = {k: f"__right_{k}" for k in keys}
    r = right.select(*[F.col(k).alias(tmp[k]) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[tmp[k]]) for k in keys])
    if not nulls_match:
        cond = reduce(lambda a, b: a & b, [left[k].isNotNull() for k in keys], cond)
    out = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*tmp.values())


def join_equal(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` by plain equality: a null key never matches."""
    return left.join(right, keys, how)
