"""A set of hashes that fits into every task, whatever the number of hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


class Bitmap:
    """Which hashes may be in a set: all that are, and a few that share a bit with one of them."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has a column ``key``. The driver gets one row for 64 bits, 2**20 at most."""
        place = F.pmod("key", F.lit(1 << BITS))
        rows = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {1 << BITS}) & 63 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (BITS - 6), dtype=np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the bit of each hash is set."""
        place = hashes & np.uint64((1 << BITS) - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
