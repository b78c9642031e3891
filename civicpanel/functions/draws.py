"""Random draws made from a row's values.

Unlike ``rand``, they come out the same under any partitioning and when a lost task runs again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PORTABLE_HASH_BUCKETS = 1 << 16


def portable_hash_bucket(seed: int, *parts: Column | str) -> Column:
    """A number below ``PORTABLE_DRAWS``: the first four hex digits of the MD5 of ``seed|part|...``.

    Any other tool can reproduce it, which matters for a split that is shared between teams.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *parts))
    return F.conv(F.substring(digest, 1, 4), 16, 10).cast("int")


def uniform_hash(seed: int, *parts: Column | str) -> Column:
    """A number in [0, 1), cheap enough to draw for every row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / float(1 << 53)
