"""Cleaning of raw trip and fare records.

Both cleaners are a single filter and projection, fused by Catalyst into one
code-generated stage with the scan: no shuffle, and the comparisons reach the
Parquet reader as pushed filters. The two tables are cleaned independently;
rows are never deduplicated, trimmed or repaired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.functions.columns import flag_binary
from ridewise.functions.rules import fare_rule, trip_rule
from ridewise.schemas import CLEAN_FARE_COLUMNS, CLEAN_TRIP_COLUMNS


def clean_trips(raw: DataFrame, keep: Sequence[str] = (), **limits) -> DataFrame:
    """Raw trips -> the 13-column clean trip table.

    Keeps rows with 0 < distance < 22, 0 < duration < 5400 s, rate code <= 6,
    passengers <= 6, vendor exactly 'CMT' and no NULL or NaN in the 14 raw
    columns; then encodes the raw flag as store_and_fwd_flag_binary.
    `keep` names extra columns, such as provenance, carried through at the end.
    """
    cols = [F.col(c) for c in CLEAN_TRIP_COLUMNS[:-1]]
    return raw.where(trip_rule(**limits)).select(
        *cols, flag_binary().alias("store_and_fwd_flag_binary"), *keep)


def clean_fares(raw: DataFrame, keep: Sequence[str] = (), **limits) -> DataFrame:
    """Raw fares -> the 10-column clean fare table.

    Keeps rows with 0 < fare < 80, non-negative surcharge, tax, tip and tolls,
    0 < total < 90, vendor exactly 'CMT' and no NULL or NaN in the 11 raw
    columns. Totals are not reconciled and any payment text is accepted.
    """
    return raw.where(fare_rule(**limits)).select(*CLEAN_FARE_COLUMNS, *keep)
