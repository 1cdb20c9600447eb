"""A small filter that passes all of a table's hashes and few others, to drop rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.storage import stored

#: Slots for each hash, and the most slots that a filter may have, as a power of two (64 MB). With fewer slots
#: more other hashes pass, so a filter may only save work and never decide a result.
SLOTS_PER_HASH, MOST_BITS = 32, 29


@dataclass
class HashFilter:
    """2 ** bits slots, 64 to a number; the highest bits of a hash name its slot."""

    bits: int
    slots: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash (uint64) may be one of those in the filter."""
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.slots[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def hash_filter(hashes: DataFrame) -> HashFilter:
    """Filter for the values of the only column of `hashes` (long, distinct)."""
    hashes = stored(hashes.toDF("hash"), "hashes")
    bits = min(MOST_BITS, (SLOTS_PER_HASH * hashes.count() + 64).bit_length())
    slot = F.shiftrightunsigned("hash", 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    packed = hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    slots = np.zeros((1 << bits) // 64 + 1, dtype=np.uint64)
    slots[packed["at"].to_numpy()] = packed["bits"].to_numpy().astype(np.uint64)
    return HashFilter(bits, slots)
