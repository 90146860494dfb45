"""Table maintenance as DataFrame plans: latest versions, upserts, Type 1 merges.

Parquet has no row-level update, so every merge here is a plan that yields
the whole new table; writing it is a separate step (see ``martkit.operators.tables``).
All merges are equi-joins on the key, so NULL keys never match: a NULL-keyed
source row is inserted, a NULL-keyed target row stays.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import now_column


class MergeConflictError(ValueError):
    """Several source rows would write one target row; the merge is refused. ``refused`` has all such keys."""

    def __init__(self, keys: list, refused: DataFrame):
        self.keys, self.refused = keys, refused
        super().__init__(f"merge refused: the source repeats values of {keys}, such as {tuple(refused.first()[:len(keys)])}")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, NULL lowest.

    A single ``max`` over ``struct(order..., row)``: it aggregates partially
    before the shuffle, so a key holding a large share of the rows is reduced
    to one row per map task before it reaches its reducer, and the buffer
    holds the row once. Remaining ties go to the greatest row, which makes the
    choice deterministic.
    """
    cols = df.columns
    ordered = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)],
                       F.struct(*[F.col(c) for c in cols]).alias("_row"))
    return df.groupBy(*keys).agg(F.max(ordered).alias("_m")).select(*[F.col(f"_m._row.{c}").alias(c) for c in cols])


def duplicate_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL keys that occur more than once, with their row count ``source_rows``."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (source.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
            .where(F.col("source_rows") > 1))


def refuse_duplicate_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise ``MergeConflictError`` when the source repeats a key."""
    dups = duplicate_keys(source, keys)
    if not dups.isEmpty():
        raise MergeConflictError(keys, dups)


def scd1_merge(target: DataFrame | None, source: DataFrame, keys: list[str],
               update_columns: list[str], insert_columns: list[str] | None = None,
               now: dt.datetime | Column | None = None,
               created_col: str = "created_at", updated_col: str = "updated_at",
               check_duplicates: bool = True) -> DataFrame:
    """Type 1 merge: overwrite matched rows, insert new keys, keep the rest.

    A matched row takes the source's ``update_columns`` (NULL included), keeps
    its ``created_col`` and gets ``updated_col = now``. An unmatched source row
    is inserted with its ``insert_columns`` and both audit times ``now``; other
    columns are NULL. Target rows the source lacks are unchanged. Matches are
    found with presence markers, so an update to NULL is not lost.
    """
    now_c = now_column(now)
    if check_duplicates:
        refuse_duplicate_keys(source, keys)
    if target is None:
        target = source.sparkSession.createDataFrame([], source.schema) \
            .withColumn(created_col, now_c).withColumn(updated_col, now_c)
    insert_columns = insert_columns if insert_columns is not None else \
        [c for c in source.columns if c not in (created_col, updated_col)]
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        c = F.col(f"t__{k}") == F.col(f"s__{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    out = []
    for c in target.columns:
        tc = F.col(f"t__{c}")
        sc = F.col(f"s__{c}") if c in source.columns else F.lit(None)
        if c in keys:
            expr = F.when(in_t, tc).otherwise(sc)
        elif c == created_col:
            expr = F.when(in_t, tc).otherwise(now_c)
        elif c == updated_col:
            expr = F.when(in_s, now_c).otherwise(tc)
        elif c in update_columns:
            expr = F.when(in_s, sc).otherwise(tc)
        elif c in insert_columns:
            expr = F.when(in_t, tc).otherwise(sc)
        else:
            expr = F.when(in_t, tc)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def row_digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``content``: a hash of all other columns that tells a NULL from every value and from its place."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.select(*keys, F.xxhash64(*rest, *[F.col(c).isNull() for c in rest]).alias("content"))


def count_changes(before: DataFrame | None, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``total`` rows of ``after``, how many were ``inserted`` and ``updated`` since ``before``.

    Both sides are ``row_digests``, so only keys and hashes are shuffled, never whole rows.
    """
    if before is None:
        return after.agg(F.count("*").alias("total"), F.count("*").alias("inserted"), F.lit(0).cast("bigint").alias("updated"))
    old = before.select(*[F.col(k).alias(f"old_{k}") for k in keys], F.col("content").alias("old_content"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys])
    return after.join(old, same, "left").agg(F.count("*").alias("total"), F.count_if(F.col("old_content").isNull()).alias("inserted"),
                                             F.count_if(F.col("content") != F.col("old_content")).alias("updated"))


def high_water_mark(target: DataFrame | None, column: str, floor):
    """Greatest non-NULL value of ``column`` in the target, or ``floor`` when empty or absent.

    One aggregate row reaches the driver; it becomes a literal filter that
    Catalyst pushes into the source scan.
    """
    if target is None:
        return floor
    value = target.agg(F.max(column)).first()[0]
    return floor if value is None else value


def update_where_in(target: DataFrame, keys_df: DataFrame, keys: list[str], assignments: dict) -> DataFrame:
    """Set columns on target rows whose key occurs in ``keys_df``; other rows are unchanged.

    ``assignments`` maps a column to its new value (a Column or literal). The
    keys are made distinct first, so the left join never multiplies rows.
    """
    marker = keys_df.select(*keys).distinct().withColumn("_hit", F.lit(True))
    j = target.join(marker, keys, "left")
    hit = F.col("_hit").isNotNull()
    out = []
    for c in target.columns:
        if c in assignments:
            v = assignments[c] if isinstance(assignments[c], Column) else F.lit(assignments[c])
            out.append(F.when(hit, v).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def newer_than_target(source: DataFrame, target: DataFrame | None, column: str, floor=dt.datetime(1900, 1, 1)) -> DataFrame:
    """Source rows strictly newer than the target's greatest ``column`` (or ``floor`` when empty).

    Without a target all rows are new, those without a value included.
    """
    if target is None:
        return source
    mark = high_water_mark(target, column, floor)
    return source.where(F.col(column) > F.lit(mark))


def with_audit_columns(df: DataFrame, now=None, run_id: str | None = None) -> DataFrame:
    """Add ``created_at``, ``updated_at`` (the run time) and, when given, ``run_id``."""
    now_c = now_column(now)
    out = df.withColumns({"created_at": now_c, "updated_at": now_c})
    return out.withColumn("run_id", F.lit(run_id)) if run_id is not None else out


def scd1_dimension(target: DataFrame | None, source: DataFrame, keys: list[str], columns: list[str],
                   watermark: str = "updated_at", now=None) -> DataFrame:
    """Type 1 dimension fed incrementally by a watermark column.

    Only source rows newer than the target's greatest ``watermark`` are read
    (the mark is a literal filter pushed to the scan); they are reduced to the
    latest row per key and merged: matches overwrite ``columns``, new keys are
    inserted. ``watermark`` must be one of ``columns`` so the next run can read it.
    """
    if watermark not in columns:
        raise ValueError("the watermark column must be stored in the dimension")
    fresh = newer_than_target(source, target, watermark)
    latest = latest_per_key(fresh.select(*keys, *[c for c in columns if c not in keys]), keys, [watermark])
    return scd1_merge(target, latest, keys, update_columns=[c for c in columns if c not in keys], now=now,
                      created_col="dw_created_at", updated_col="dw_updated_at")


def watermark_runs(source: DataFrame, keys: list[str], day: Column, order: list[str], mark: dt.datetime | None = None,
                   floor: dt.datetime = dt.datetime(1900, 1, 1)) -> DataFrame:
    """What daily runs take that each read only rows newer than the dimension's mark, for many days at once.

    ``order[0]`` is the watermark column and ``day`` the run that first sees a row. One row per key: its latest taken
    version with all columns of ``source``, and in ``first_run`` and ``last_run`` the days that first and last
    took it. ``mark`` is the greatest watermark stored before; without one the first day takes everything.

    After each run the mark is the greatest watermark seen so far, so a row is taken on its own day or
    never, and a table of one mark for each day replaces the runs. Rows without a watermark are taken
    by the very first run only.
    """
    water = order[0]
    rows = source.withColumn("_day", day)
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    start = F.lit(mark if mark is not None else floor).cast(source.schema[water].dataType)
    marks = rows.groupBy("_day").agg(F.max(water).alias("_top")).select(
        "_day", F.greatest(F.max("_top").over(before), start).alias("_mark"),
        (F.row_number().over(Window.orderBy("_day")) == 1).alias("_first"))
    taken = rows.join(marks, "_day").where((F.col(water) > F.col("_mark")) | (F.col("_first") & F.lit(mark is None)))
    version = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], F.struct(*source.columns).alias("row"))
    return taken.groupBy(*keys).agg(F.max(version).alias("v"), F.min("_day").alias("first_run"), F.max("_day").alias("last_run")).select(
        "v.row.*", "first_run", "last_run")
