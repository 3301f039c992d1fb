"""Status words as binary text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask to the low 32 bits, so negative ints print as 32-bit two's complement.
INT32_MASK = 0xFFFFFFFF


def status_bits(value: Column, digits: int = 8) -> Column:
    """Binary digits of an int, left-padded with '0' to ``digits`` and never truncated.

    Negative values give their 32-bit two's complement; NULL stays NULL.
    """
    bits = F.bin(value.cast("long").bitwiseAND(F.lit(INT32_MASK)))
    return F.lpad(bits, F.greatest(F.length(bits), F.lit(digits)), "0")
