"""Version selection over keyed rows delivered many times.

A keyed feed delivered in dated batches, with "the latest delivery wins" merge semantics, has a
closed form: for every key keep the row of its latest delivery. These operators compute it in one
shuffle on the key, so a history of any length is folded in a single pass instead of one merge
per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``.

    ``row_number() == 1`` over a key window; Spark plans it with a group limit before the
    shuffle, so each map task already keeps only one candidate per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def marked_repeats(df: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """``df`` with ``_repeat``, true for all but one row of each key, and ``_differs``, true for some row of
    a key whose rows are not all equal in ``payload``. One shuffle and one sort, both by the key alone."""
    w = Window.partitionBy(*keys).orderBy(*keys)
    repeat = F.row_number().over(w) > 1
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in payload])
    return df.select("*", repeat.alias("_repeat"), (repeat & ~equal).alias("_differs"))


def fail_on_conflicts(df: DataFrame, keys: Sequence[str], payload: Sequence[str], what: str) -> DataFrame:
    """Raise at run time when two rows of one key and one delivery differ in ``payload``.

    Exact repeats pass. The check is a window over the key and ``file_date`` and a
    ``raise_error`` in the same stage, so it adds no extra job; the query fails before any row is
    written.
    """
    w = Window.partitionBy(*keys, "file_date")
    row = F.struct(*[F.col(c) for c in payload])
    flagged = df.withColumn("_conflict", ~F.min(row).over(w).eqNullSafe(F.max(row).over(w)))
    message = F.concat(F.lit(f"conflicting duplicate key in {what}, delivery "), F.col("file_date"))
    checked = flagged.where(F.coalesce(F.when(F.col("_conflict"), F.raise_error(message)), F.lit(True)))
    return checked.drop("_conflict")


def latest_version(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[Column] = ()) -> DataFrame:
    """The row of each key's latest ``file_date`` (ties within a delivery broken by ``tiebreak``)."""
    return first_per_key(df, keys, [F.col("file_date").desc(), *tiebreak])


def latest_checked_version(df: DataFrame, keys: Sequence[str], payload: Sequence[str], what: str) -> DataFrame:
    """:func:`latest_version` plus the :func:`fail_on_conflicts` check, in one window.

    Rows of a key are ordered by delivery (newest first) and then by their payload, so two
    differing rows of one delivery are neighbours; comparing each row with its predecessor
    finds them. One shuffle and one sort serve both the check and the pick.

    The check compares window outputs only (the previous row's and this row's values, both
    produced by the window), never the input columns, so predicates of a later query that the
    optimizer merges into the same filter cannot rewrite it.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("file_date").desc(), *[F.col(c).asc_nulls_first() for c in payload])
    here = w.rowsBetween(Window.currentRow, Window.currentRow)
    marked = df.withColumn("_row", F.struct(*[F.col(c) for c in payload]))
    marked = marked.select(
        "*",
        F.lag("file_date").over(w).alias("_prev_date"), F.first("file_date").over(here).alias("_this_date"),
        F.lag("_row").over(w).alias("_prev_row"), F.first("_row").over(here).alias("_this_row"),
        F.row_number().over(w).alias("_rn"),
    )
    conflict = (F.col("_prev_date") == F.col("_this_date")) & ~F.col("_prev_row").eqNullSafe(F.col("_this_row"))
    message = F.concat(F.lit(f"conflicting duplicate key in {what}, delivery "), F.col("_this_date"))
    checked = marked.where(F.coalesce(F.when(conflict, F.raise_error(message)), F.lit(True)))
    return checked.where(F.col("_rn") == 1).drop("_row", "_prev_date", "_this_date", "_prev_row", "_this_row", "_rn")
