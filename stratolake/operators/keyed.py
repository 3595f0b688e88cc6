"""Keyed writes as DataFrame operators: first wins, last wins, insert-if-absent, upsert.

Plain Parquet has no primary key, MERGE or DELETE, so the conflict policies
of a relational table are expressed with aggregations and anti joins:

* picking one row per key uses ``min``/``max`` aggregations, which are
  combined map-side, so a hot key is reduced before the shuffle instead of
  being gathered into one task as a window would;
* insert-if-absent is an anti join against the stored keys plus an append;
* upsert is an anti join of the stored rows against the batch keys plus a union.

NULL keys never match in an equi-join, which gives the behaviour the tables
need: a stored row without a timestamp blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(rows: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str] | None,
          pick) -> DataFrame:
    key = list(key)
    if values is None:
        values = [c for c in rows.columns if c not in key]
    # One struct, compared from its first field on, holds both order and values.
    winner = pick(F.struct(*order, *[c for c in values if c not in order])).alias("_w")
    return rows.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes first in ``order`` (first write wins)."""
    return _pick(rows, key, order, values, F.min)


def last_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes last in ``order`` (last write wins)."""
    return _pick(rows, key, order, values, F.max)


def new_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key no stored row has."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return batch.join(stored.select(*key).where(present), list(key), "left_anti")


def insert_if_absent(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows unchanged, plus batch rows with a key not yet stored.

    The batch must already hold one row per key (see ``first_per_key``).
    """
    return stored.unionByName(new_rows(stored, batch, key), allowMissingColumns=True)


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows replace every stored row of their key; other stored rows stay.

    The batch must already hold one row per key (see ``last_per_key``).
    """
    kept = stored.join(batch.select(*key), list(key), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def delete_where(rows: DataFrame, predicate) -> DataFrame:
    """Rows for which the predicate is not true; a NULL predicate keeps the row."""
    return rows.where(~F.coalesce(predicate, F.lit(False)))
