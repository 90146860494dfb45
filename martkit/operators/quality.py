"""Data tests: not-NULL, unique and relationship checks over DataFrames.

Each test is declared as a ``DataTest`` and evaluated lazily. ``run_tests``
returns one row per test with its failure count; ``failing_values`` returns
the offending values; ``failing_rows`` the rows themselves, for storing.
All not-NULL tests of one table are answered by a single aggregate over that
table, so a suite scans each table once for them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "test_name string, kind string, table_name string, column_name string, failures bigint"


@dataclass(frozen=True)
class DataTest:
    kind: str  # not_null, unique, relationships
    table_name: str
    column_name: str
    table: DataFrame
    parent: DataFrame | None = None
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table_name}_{self.column_name}"


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count ``rows``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def violation_count(df: DataFrame, predicate) -> DataFrame:
    """One row ``violations``: rows meeting the predicate."""
    return df.agg(F.count_if(predicate).alias("violations"))


def _summary_row(t: DataTest, failures) -> list:
    return [F.lit(t.name).alias("test_name"), F.lit(t.kind).alias("kind"),
            F.lit(t.table_name).alias("table_name"), F.lit(t.column_name).alias("column_name"),
            failures.cast("bigint").alias("failures")]


def run_tests(tests: list[DataTest]) -> DataFrame:
    """Failure count of every test, one row per test."""
    parts = []
    by_table: dict[int, list[DataTest]] = {}
    for t in tests:
        if t.kind == "not_null":
            by_table.setdefault(id(t.table), []).append(t)
    for group in by_table.values():
        table = group[0].table
        counts = table.agg(*[F.count_if(F.col(t.column_name).isNull()).alias(f"c{i}")
                             for i, t in enumerate(group)])
        rows = F.array(*[F.struct(*_summary_row(t, F.col(f"c{i}"))) for i, t in enumerate(group)])
        parts.append(counts.select(F.inline(rows)))
    for t in tests:
        if t.kind == "unique":
            failed = unique_failures(t.table, t.column_name).agg(F.count(F.lit(1)).alias("n"))
        elif t.kind == "relationships":
            failed = relationship_failures(t.table, t.column_name, t.parent, t.parent_column) \
                .agg(F.count(F.lit(1)).alias("n"))
        else:
            continue
        parts.append(failed.select(*_summary_row(t, F.col("n"))))
    return reduce(DataFrame.unionByName, parts)


def failing_values(t: DataTest) -> DataFrame:
    """(test_name, value, rows): the offending values of one test, as text."""
    name = F.lit(t.name).alias("test_name")
    if t.kind == "not_null":
        return (t.table.agg(F.count_if(F.col(t.column_name).isNull()).alias("rows"))
                .where("rows > 0").select(name, F.lit(None).cast("string").alias("value"), "rows"))
    if t.kind == "unique":
        return unique_failures(t.table, t.column_name).select(
            name, F.col(t.column_name).cast("string").alias("value"), "rows")
    bad = relationship_failures(t.table, t.column_name, t.parent, t.parent_column)
    return bad.groupBy(t.column_name).agg(F.count(F.lit(1)).alias("rows")).select(
        name, F.col(t.column_name).cast("string").alias("value"), "rows")


def failing_rows(t: DataTest) -> DataFrame:
    """The table rows that make a test fail."""
    if t.kind == "not_null":
        return not_null_failures(t.table, t.column_name)
    if t.kind == "unique":
        dup = unique_failures(t.table, t.column_name).select(t.column_name)
        return t.table.join(dup, t.column_name, "left_semi")
    return relationship_failures(t.table, t.column_name, t.parent, t.parent_column)


def key_counts(rows: DataFrame, table: str, key: str, among: Column | None = None) -> DataFrame:
    """Rows, NULL keys and repeated keys of a table, one line for each measure.

    Only rows that satisfy ``among`` can repeat a key. Rows are counted per key first, so a
    hot key costs no more than any other.
    """
    per_key = rows.groupBy(key).agg(F.count("*").alias("n"), (F.count("*") if among is None else F.count_if(among)).alias("held"))
    counts = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                         F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null"),
                         F.count_if(F.col(key).isNotNull() & (F.col("held") > 1)).alias("repeated"))
    return counts.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*").unpivot(
        ["table_name", "column_name"], ["total", "null", "repeated"], "measure", "rows")


def orphan_count(rows: DataFrame, table: str, key: str, parent: DataFrame) -> DataFrame:
    """Rows whose non-NULL ``key`` does not occur in ``parent``, as one line like those of ``key_counts``."""
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return per_key.join(parent.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("orphans").alias("measure"), "rows")
