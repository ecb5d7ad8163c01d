"""Surrogate keys.

A dimension key is the first 60 bits of the MD5 of the natural key, read as a
non-negative long. It needs no shuffle and no global ordering, it is the same
in every run and on every partitioning, and new members never renumber old
ones. The chance of any collision is about n^2 / 2^61 (0.4% at 100 million
members), so builds verify uniqueness before a fact is written against it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(col: Column | str) -> Column:
    """Stable non-negative bigint for a natural key; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c.cast("string")), 1, 15), 16, 10).cast("long")
