"""Cleaning rules as named Spark Column predicates.

Each clause compares a bare column with literals so Catalyst can push it into
the file scan. Ranges are open at both ends. A clause that evaluates to NULL
rejects the row. Spark orders NaN above every number, so NaN fails an upper
bound but passes a `>= 0` check; the completeness clause removes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.schemas import FARE, TRIP

# Default limits of the trip cleaning rules.
TRIP_LIMITS = {
    "max_distance": 22.0,
    "max_duration_secs": 5400,
    "max_rate_code": 6,
    "max_passengers": 6,
    "vendor": "CMT",
}

# Default limits of the fare cleaning rules.
FARE_LIMITS = {
    "max_fare": 80.0,
    "max_total": 90.0,
    "vendor": "CMT",
}


def all_of(clauses: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, clauses)


def is_complete(schema: T.StructType) -> Column:
    """True when no column of the schema is NULL or NaN."""
    parts = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            parts.append(c.isNotNull() & ~F.isnan(c))
        else:
            parts.append(c.isNotNull())
    return all_of(parts)


def trip_clauses(max_distance=22.0, max_duration_secs=5400, max_rate_code=6,
                 max_passengers=6, vendor="CMT") -> dict[str, Column]:
    """The trip cleaning clauses by name; a row is clean when all are true."""
    return {
        "distance": (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_distance),
        "duration": (F.col("trip_time_in_secs") > 0)
        & (F.col("trip_time_in_secs") < max_duration_secs),
        "rate_code": F.col("rate_code") <= max_rate_code,
        "passengers": F.col("passenger_count") <= max_passengers,
        "vendor": F.col("vendor_id") == F.lit(vendor),
        "complete": is_complete(TRIP),
    }


def fare_clauses(max_fare=80.0, max_total=90.0, vendor="CMT") -> dict[str, Column]:
    """The fare cleaning clauses by name; a row is clean when all are true."""
    return {
        "fare": (F.col("fare_amount") > 0) & (F.col("fare_amount") < max_fare),
        "surcharge": F.col("surcharge") >= 0,
        "mta_tax": F.col("mta_tax") >= 0,
        "tip": F.col("tip_amount") >= 0,
        "tolls": F.col("tolls_amount") >= 0,
        "total": (F.col("total_amount") > 0) & (F.col("total_amount") < max_total),
        "vendor": F.col("vendor_id") == F.lit(vendor),
        "complete": is_complete(FARE),
    }


def trip_rule(**limits) -> Column:
    return all_of(list(trip_clauses(**limits).values()))


def fare_rule(**limits) -> Column:
    return all_of(list(fare_clauses(**limits).values()))
