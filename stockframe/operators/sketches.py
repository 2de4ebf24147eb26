"""Seeded sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(key: Column, seed: int) -> Column:
    """A uniform draw in [0, 1) that depends only on ``key`` and ``seed``.

    Unlike ``rand(seed)`` it does not depend on partitioning or row order,
    so a sample drawn with it repeats exactly on every rerun.
    """
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))
