"""Seeded pseudo-random numbers that depend only on a row's key.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster layout would choose other rows. These draws hash ``'<seed>:<key>'``
with MD5 instead: the same key always gets the same number, on any layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the first 13 hex digits of the digest form a 52-bit integer.
_TWO_POW_52 = 4503599627370496.0


def seeded_hash(seed, *keys: Column | str) -> Column:
    """A 52-bit integer drawn from ``md5('<seed>:<k1>:<k2>...')``."""
    parts = [F.lit(str(seed))]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(c.cast("string"))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def seeded_uniform(seed, *keys: Column | str) -> Column:
    """A uniform number in [0, 1) drawn from the key."""
    return seeded_hash(seed, *keys) / F.lit(_TWO_POW_52)
