"""Helpers shared by the corpus operators: words, folds, bounded samples, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space is the blank and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
HASH_STEPS = 1 << 30


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and for blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the same with underscores before it if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold(key: Column, folds: int, held_out: int) -> Column:
    """Whether a row is held out of learning: CRC-32 of its key as text, modulo ``folds``.

    A NULL key is never held out.
    """
    return F.coalesce(F.crc32(key.cast("string")) % folds == held_out, F.lit(False))


def hashed_below(key: Column, share: Column | float, seed: str) -> Column:
    """A repeatable draw: true for about ``share`` of all keys (always for a share of 1)."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(HASH_STEPS)) / HASH_STEPS
    return draw < share


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int, seed: str = "sample") -> DataFrame:
    """About ``per_class`` rows of each label, or all where there are fewer.

    The draw depends on the key alone, so reruns agree. Rows without a label are left out.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    for value, n in sizes:
        chosen = chosen | ((F.col(label) == F.lit(value)) & hashed_below(F.col(key), min(1.0, per_class / n), seed))
    return rows.where(chosen)


def column_texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """The texts of a batch as Python strings, NULL as empty text."""
    return pc.fill_null(batch.column(name), "").to_pylist()


def batch_words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """All words of a batch in one array, and where each text's words begin in it (one entry more than texts)."""
    text = pc.fill_null(column, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(text) if lower else text)
    flat, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    return before[ends], flat.filter(pa.array(real))


def in_pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or of one row where a text is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def keep_rows(docs: DataFrame, mask: Callable[[pa.RecordBatch], np.ndarray], text: str = "text") -> DataFrame:
    """The rows for which ``mask`` says so, with all their columns, without a shuffle."""
    def run(batches):
        for batch in in_pieces(batches, text):
            yield batch.filter(pa.array(mask(batch), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
