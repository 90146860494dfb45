"""Type 2 slowly changing dimensions: versioned history with validity intervals.

A history row is ``(dim_key, key..., tracked..., valid_from, valid_to,
is_current, created_at, updated_at)``. Intervals are half-open,
``[valid_from, valid_to)``; the open end is 9999-12-31. Per merged batch and
key: with no current row a version is inserted; with a current row whose
tracked values differ (NULL equals NULL, case and empty text matter) the
current row is closed at the batch time and a new version inserted; otherwise
nothing happens. Keys missing from a batch stay current; deletes are not
tracked.

``scd2_merge`` applies one batch to a history. ``scd2_history`` applies any
number of ordered batches in one pass: per key it compares each batch's
version with the previous one in a window, so the work is one shuffle by key
whatever the number of batches, and it equals merging the batches one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import now_column, ts_literal
from martkit.functions.keys import surrogate_key, timestamp_text
from martkit.operators.merge import latest_per_key, refuse_duplicate_keys

# End of the open validity interval of a current version.
OPEN_END = dt.datetime(9999, 12, 31)


def _version_key(keys: list[str], valid_from: Column) -> Column:
    return surrogate_key(*keys, timestamp_text(valid_from))


def history_columns(keys: list[str], tracked: list[str]) -> list[str]:
    return ["dim_key", *keys, *tracked, "valid_from", "valid_to", "is_current", "created_at", "updated_at"]


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def scd2_merge(history: DataFrame | None, source: DataFrame, keys: list[str], tracked: list[str],
               now: dt.datetime | Column) -> DataFrame:
    """Merge one batch (at most one row per key) into a history at time ``now``.

    The source is classified once against the current rows as they were
    before the merge: unchanged, changed (close and insert) or new (insert).
    A source with repeated or NULL keys is refused.
    """
    refuse_duplicate_keys(source, keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if source.where(null_key).limit(1).count():
        raise ValueError("Type 2 merge refused: source has NULL keys")
    now_c = now_column(now)
    cols = history_columns(keys, tracked)
    src = source.select(*keys, F.struct(*tracked).alias("_s"))
    if history is None:
        history = source.sparkSession.createDataFrame([], _history_schema(source, keys, tracked))
    cur = current_versions(history).select(*keys, F.struct(*tracked).alias("_t"), F.lit(True).alias("_cur"))
    cls = src.join(cur, keys, "left").select(
        *keys, "_s", F.when(F.col("_cur").isNull(), "new")
        .when(~F.col("_s").eqNullSafe(F.col("_t")), "changed").otherwise("same").alias("_class"))
    changed = cls.where(F.col("_class") == "changed").select(*keys)
    h = history.join(changed.withColumn("_chg", F.lit(True)), keys, "left")
    closing = F.col("is_current") & F.col("_chg").isNotNull()
    kept = h.select(
        *[F.when(closing, now_c).otherwise(F.col(c)).alias(c) if c in ("valid_to", "updated_at")
          else F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
          else F.col(c) for c in cols])
    inserted = cls.where(F.col("_class") != "same").select(
        _version_key(keys, now_c).alias("dim_key"), *keys,
        *[F.col(f"_s.{t}").alias(t) for t in tracked],
        now_c.alias("valid_from"), ts_literal(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"),
        now_c.alias("created_at"), now_c.alias("updated_at"))
    return kept.unionByName(inserted)


def _history_schema(source: DataFrame, keys, tracked) -> str:
    types = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    parts = ["dim_key string", *[f"{c} {types[c]}" for c in keys + tracked],
             "valid_from timestamp_ntz", "valid_to timestamp_ntz", "is_current boolean",
             "created_at timestamp_ntz", "updated_at timestamp_ntz"]
    return ", ".join(parts)


def batch_versions(rows: DataFrame, keys: list[str], batch: Column, batch_time: Column,
                   order: list[str]) -> DataFrame:
    """Reduce raw versions to one per (key, batch), stamped with the batch time.

    ``batch`` names the batch of a row (e.g. the day its file arrived);
    ``batch_time`` is aggregated to the batch's latest value and becomes the
    time of every change it makes. The per-batch table is one row per batch.
    """
    r = rows.withColumn("_batch", batch).withColumn("_bt", batch_time)
    times = r.groupBy("_batch").agg(F.max("_bt").alias("_batch_time"))
    latest = latest_per_key(r.drop("_bt"), [*keys, "_batch"], order)
    return latest.join(times, "_batch")


def merged_until(existing: DataFrame | None) -> dt.datetime | None:
    """The latest time at which a history changed: batches up to it are merged."""
    if existing is None:
        return None
    return existing.agg(F.max(F.greatest("valid_from", F.when(~F.col("is_current"), F.col("valid_to"))))).first()[0]


def scd2_history(versions: DataFrame, keys: list[str], tracked: list[str],
                 existing: DataFrame | None = None, done: dt.datetime | None = None) -> DataFrame:
    """Apply ordered batches of versions to a history in one pass.

    ``versions`` has one row per (key, ``_batch``) with the tracked columns
    and ``_batch_time`` (see ``batch_versions``). With ``existing`` history,
    batches not later than its latest time are skipped (they are already
    merged), and its current rows are the starting point of each key, so a
    stopped run resumes where it stopped and gives the same history. ``done`` is
    ``merged_until(existing)``, for callers that have it.
    """
    v = versions.select(*keys, *tracked, F.col("_batch_time").alias("_t"), F.lit(False).alias("_old"))
    if existing is not None:
        done = done or merged_until(existing)
        if done is not None:
            v = v.where(F.col("_t") > F.lit(done))
        start = current_versions(existing).select(*keys, *tracked, F.col("valid_from").alias("_t"),
                                                  F.lit(True).alias("_old"))
        v = start.unionByName(v)
    w = Window.partitionBy(*keys).orderBy("_t")
    sig = F.struct(*tracked)
    changes = v.withColumn("_chg", F.lag(sig).over(w).isNull() | ~sig.eqNullSafe(F.lag(sig).over(w)))
    # the first row of a key is always a version; later rows only when they differ
    changes = changes.withColumn("_first", F.row_number().over(w) == 1) \
        .where(F.col("_first") | F.col("_chg"))
    nxt = F.lead("_t").over(w)
    chain = changes.select(*keys, *tracked, "_t", "_old", nxt.alias("_next"))
    open_end = ts_literal(OPEN_END)
    new_rows = chain.where(~F.col("_old")).select(
        _version_key(keys, F.col("_t")).alias("dim_key"), *keys, *tracked,
        F.col("_t").alias("valid_from"), F.coalesce(F.col("_next"), open_end).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"), F.col("_t").alias("created_at"),
        F.coalesce(F.col("_next"), F.col("_t")).alias("updated_at"))
    if existing is None:
        return new_rows
    closes = chain.where(F.col("_old") & F.col("_next").isNotNull()).select(*keys, F.col("_next").alias("_close"))
    old = existing.join(closes, keys, "left")
    closing = F.col("is_current") & F.col("_close").isNotNull()
    cols = history_columns(keys, tracked)
    old = old.select(*[F.when(closing, F.col("_close")).otherwise(F.col(c)).alias(c) if c in ("valid_to", "updated_at")
                       else (F.col("is_current") & ~closing).alias(c) if c == "is_current"
                       else F.col(c) for c in cols])
    return old.unionByName(new_rows.select(*cols))


def changed_rows(current: DataFrame, source: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Source rows whose key has a current row with different tracked values (inner join plus residual test)."""
    cur = current.select(*keys, F.struct(*tracked).alias("_t"))
    return source.join(cur, keys, "inner").where(~F.struct(*tracked).eqNullSafe(F.col("_t"))).drop("_t")


def new_rows(current: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key has no current row."""
    return source.join(current.select(*keys), keys, "left_anti")


def rows_with_keys(rows: DataFrame, key_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs in ``key_rows`` (a semi join; duplicates in ``key_rows`` do not multiply)."""
    return rows.join(key_rows.select(*keys), keys, "left_semi")
