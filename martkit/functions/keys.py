"""Hashed keys used by the dimensions.

``surrogate_key`` builds the warehouse key of a dimension row and
``change_hash`` fingerprints the tracked attributes of a record so that a
changed record can be found with one equality test. Both are MD5 hex digests of
the values' text joined by a delimiter. Delimiters are not escaped, so
``('a-b', 'c')`` and ``('a', 'b-c')`` give the same surrogate key; callers that
need to tell such rows apart must pick values without the delimiter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key.
NULL_TOKEN = "_null_"
# Delimiters: surrogate key parts are joined by '-', change-hash parts by '||'.
KEY_DELIMITER = "-"
HASH_DELIMITER = "||"
# How timestamps are written before hashing.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str) -> Column:
    """A timestamp as fixed-width text with microseconds, for hashing."""
    return F.date_format(_col(c), TIMESTAMP_TEXT)


def surrogate_key(*cols: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """MD5 of the values joined by '-', a NULL part written as ``null_token``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws(KEY_DELIMITER, *parts))


def change_hash(*cols: Column | str) -> Column:
    """MD5 of the values joined by '||', a NULL part written as empty text.

    NULL and empty text therefore hash alike, which is what change detection
    wants for text attributes that flip between the two.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(HASH_DELIMITER, *parts))
