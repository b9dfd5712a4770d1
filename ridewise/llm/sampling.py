"""Repeatable samples of rows by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 1 << 40


def hashed_place(id_column: str) -> Column:
    """A number in [0, 1) that depends on the id alone; ids below x are a share x of all."""
    return F.pmod(F.xxhash64(id_column), F.lit(STEPS)) / F.lit(float(STEPS))
