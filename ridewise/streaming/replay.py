"""Replay recorded deliveries into a landing folder, in arrival order.

A feed table records which file arrived when. Replaying it lands the files
delivery by delivery (earliest arrivals first) and runs the given streaming
jobs after each delivery. Every run starts the streaming queries afresh from
their checkpoints, so each delivery also exercises a stop and restart.
Delivery boundaries are arrival-time quantiles computed by Spark, so nothing
but the few cut points reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.sources.landing import land_lines


def delivery_cuts(feeds: Sequence[DataFrame], deliveries: int) -> list:
    """Arrival times that split the recorded files into about `deliveries` groups."""
    arrivals = feeds[0].select("received_at")
    for f in feeds[1:]:
        arrivals = arrivals.unionByName(f.select("received_at"))
    probs = [i / deliveries for i in range(1, deliveries)]
    row = arrivals.agg(F.percentile_approx(F.unix_micros("received_at"), probs, 10_000)
                       .alias("q")).first()
    cuts = sorted(set(row["q"] or []))
    return [None, *cuts, None]


def replay(feeds: Sequence[tuple[DataFrame, str]], run: Callable[[], None],
           deliveries: int = 4) -> None:
    """Land each (feed, folder) in arrival-ordered deliveries, calling `run` after each."""
    cuts = delivery_cuts([f for f, _ in feeds], deliveries)
    at = F.unix_micros("received_at")
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (at > lo)
        if hi is not None:
            cond = cond & (at <= hi)
        for feed, folder in feeds:
            land_lines(feed.where(cond), folder)
        run()
