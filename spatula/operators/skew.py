"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key shared by a
third of a table (a central exchange every cable hangs off, a re-exported id)
or a mass of null keys becomes one task holding a third of the data.  The
helpers here split such keys over several tasks:

* The rows per key come from an aggregate the job computes anyway (it is
  combined map-side before its shuffle, so hot keys cost nothing there).
* A key is hot when it has more than ``target_rows`` rows; it is given
  ``ceil(rows / target_rows)`` salts.  There are at most
  ``rows / target_rows`` hot keys, so the hot-key table is small at any scale
  (a hundred billion rows give at most a hundred thousand entries) and is
  broadcast.
* Rows of the large side take a salt in ``[0, salts)`` of their key (rows with
  a null key are spread the same way; they match nothing).  Rows of the small
  side for a hot key are copied once per salt, all others keep salt 0, and the
  join runs on ``(key, salt)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_ROWS = 1_000_000
SALT = "__salt"
SALTS = "__salts"


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _any_null(key: str | list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in _keys(key)])


def hot_keys(counts: DataFrame, key: str | list[str], count_col: str, target_rows: int = TARGET_ROWS) -> DataFrame:
    """``(key..., __salts)`` for the keys of ``counts`` with more than ``target_rows`` rows."""
    return counts.filter(~_any_null(key) & (F.col(count_col) > target_rows)).select(
        *_keys(key), F.ceil(F.col(count_col) / F.lit(target_rows)).cast("int").alias(SALTS)
    )


def null_salts(df: DataFrame) -> int:
    """How many tasks rows with a null key are spread over: one per shuffle partition."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def salt_rows(big: DataFrame, key: str | list[str], hot: DataFrame) -> DataFrame:
    """Add ``__salt`` to the large side: spread over its key's salts, or over all tasks for a null key."""
    marked = big.join(F.broadcast(hot), _keys(key), "left")
    spread = F.when(_any_null(key), F.lit(null_salts(big))).otherwise(F.coalesce(F.col(SALTS), F.lit(1)))
    return marked.withColumn(SALT, F.pmod(F.monotonically_increasing_id(), spread).cast("int")).drop(SALTS)


def copy_rows(small: DataFrame, key: str | list[str], hot: DataFrame) -> DataFrame:
    """Add ``__salt`` to the small side: one copy per salt for a hot key, salt 0 otherwise."""
    marked = small.join(F.broadcast(hot), _keys(key), "left")
    salts = F.when(F.col(SALTS).isNotNull(), F.sequence(F.lit(0), F.col(SALTS) - 1)).otherwise(F.array(F.lit(0)))
    return marked.withColumn(SALT, F.explode(salts)).drop(SALTS)


def split_hot_join(big: DataFrame, small: DataFrame, key: str | list[str], how: str, hot: DataFrame) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys spread over several tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the large
    side is on the left); ``key`` is one column or several.  ``hot`` comes
    from :func:`hot_keys` over the large side's rows per key.  The other side
    is copied once per salt of a hot key, so it should hold few rows per key
    compared with the large side.
    """
    keys = _keys(key)
    joined = salt_rows(big, keys, hot).join(copy_rows(small, keys, hot), [*keys, SALT], how)
    extra = [c for c in small.columns if c not in keys] if how in ("inner", "left") else []
    return joined.select(*big.columns, *extra)
