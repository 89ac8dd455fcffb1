"""Reproducible, partition-independent sampling hash.

``unit_hash(salt, id)`` maps an id to [0, 1): the first 8 hex digits of
``md5("<seed>:<salt>:<id>")`` read as an unsigned 32-bit number, divided by
2**32.  Because it depends only on the id, a row's sample membership never
changes with row order, partitioning or other rows, and any engine with md5
can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 123456789
TWO_POW_32 = 4294967296.0


def unit_hash(salt: str, id_col: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform value in [0, 1) derived from ``md5('<seed>:<salt>:<id>')``."""
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), idc.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
