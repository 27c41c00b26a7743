"""Portable hashing used for reproducible, partition-independent sampling decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(*parts: Column | str, buckets: int = 100) -> Column:
    """``H mod buckets`` where H is the first 8 hex digits of md5 of the parts joined by ':'.

    H is read as an unsigned 32-bit number, so any engine with md5 computes the same bucket;
    unlike ``randomSplit`` the decision depends only on the row's values, not on partitioning.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))
