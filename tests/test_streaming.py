"""Streaming jobs end where the batch jobs over all files end, and restarts change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import Window

from ridewise.plans import feeds
from ridewise.schemas import CLEAN_FARE_COLUMNS, CLEAN_TRIP_COLUMNS, FARE
from ridewise.sources.landing import land_lines, read_landed
from ridewise.streaming import jobs
from ridewise.streaming.merge import MERGED, append_batch, append_keyed, latest_rows, read_keyed


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _landed(spark, tables_dir, feed, scratch, schema):
    folder = f"{scratch}/{feed}"
    land_lines(spark.read.parquet(f"{tables_dir}/{feed}.parquet"), folder)
    return read_landed(spark, folder, schema, with_received_at=True)


def test_ingest_equals_batch_cleaning(spark, sf001):
    _same(jobs.ingest_trip_feed_job(spark, sf001), feeds.clean_trip_files_job(spark, sf001))
    _same(jobs.ingest_fare_feed_job(spark, sf001), feeds.clean_fare_files_job(spark, sf001))


def test_restart_takes_no_file_twice(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/trip_feed.parquet")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land_lines(feed, landing)
    jobs.append_clean_trips(spark, landing, out, ckpt)
    first = spark.read.parquet(out).count()
    jobs.append_clean_trips(spark, landing, out, ckpt)
    assert spark.read.parquet(out).count() == first


def test_stream_pairs_equal_batch_join(spark, sf001, scratch):
    trips = feeds.clean_trip_files_job(spark, sf001)
    fares = feeds.clean_fare_files_job(spark, sf001)
    cond = [trips[c] == fares[c] for c in ["medallion", "hack_license", "pickup_datetime"]]
    batch = trips.join(fares, cond).select(
        trips["file_name"].alias("trip_file"), trips["line_no"].alias("trip_line_no"),
        fares["file_name"].alias("fare_file"), fares["line_no"].alias("fare_line_no"),
        *[trips[c] for c in CLEAN_TRIP_COLUMNS], *[fares[c] for c in CLEAN_FARE_COLUMNS[3:]])
    _same(jobs.stream_build_rides_job(spark, sf001), batch)


def test_fare_corrections_keep_latest_line(spark, sf001, scratch):
    rows = _landed(spark, sf001, "fare_feed", scratch, FARE)
    from ridewise.operators.cleaning import clean_fares

    clean = clean_fares(rows, keep=["file_name", "line_no", "received_at"])
    w = Window.partitionBy("medallion", "hack_license", "pickup_datetime").orderBy(
        F.desc("received_at"), F.desc("file_name"), F.desc("line_no"))
    want = (clean.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select(*CLEAN_FARE_COLUMNS, "file_name", "line_no"))
    _same(jobs.upsert_fare_corrections_job(spark, sf001), want)


def test_replayed_batch_changes_nothing(spark, scratch):
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    second = spark.createDataFrame([("a", 2)], "k string, v int")
    path, latest = f"{scratch}/table", latest_rows(["k"])

    def rows():
        return sorted((r.k, r.v) for r in latest(read_keyed(spark, path)).collect())

    append_keyed(first, path, 0, latest)
    # A write that stopped half-way leaves part of the batch; its replay replaces it.
    append_keyed(second.limit(0), path, 1, latest)
    append_keyed(second, path, 1, latest)
    assert rows() == [("a", 2), ("b", 1)]
    append_keyed(second, path, 1, latest)
    assert rows() == [("a", 2), ("b", 1)]


def test_merged_history_is_read_once_and_survives_a_stop(spark, scratch):
    path, latest = f"{scratch}/table", latest_rows(["k"])

    def batch(number):
        return spark.createDataFrame([(number % 5, number), (100 + number, number)], "k int, v int")

    want = {}
    for number in range(14):
        if number % 4 == 3:
            # A first attempt stopped in the merge: it wrote the batch and only some of the merged rows.
            append_batch(batch(number), f"{path}/generation={number // 4}", number)
            append_batch(batch(0).limit(1), f"{path}/generation={number // 4 + 1}", MERGED)
        want |= {number % 5: number, 100 + number: number}
        for _ in range(2):
            append_keyed(batch(number), path, number, latest, every=4)
            assert {r.k: r.v for r in latest(read_keyed(spark, path, every=4)).collect()} == want
    read = {f.split("batch_id=")[1].split("/")[0] for f in read_keyed(spark, path, every=4).inputFiles()}
    assert read == {"-1", "12", "13"}


def test_dedupe_survives_a_lost_progress_record(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/trip_feed.parquet")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for late in [False, True]:
        land_lines(feed.where(F.col("file_name").contains("-resent") == late), landing)
        jobs.append_first_copies(spark, landing, out, ckpt)
    stored = sorted(spark.read.parquet(out).collect())
    # Without its last commit record the last micro-batch runs again.
    for record in ["1", ".1.crc"]:
        os.remove(f"{ckpt}/commits/{record}")
    jobs.append_first_copies(spark, landing, out, ckpt)
    assert sorted(spark.read.parquet(out).collect()) == stored


def test_dedupe_keeps_earliest_copy(spark, sf001):
    got = jobs.stream_dedupe_redelivered_job(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/trip_feed.parquet").where("line_no > 1 AND line <> ''")
    base = F.regexp_replace("file_name", r"-resent(\.csv)$", "$1")
    w = Window.partitionBy(base, "line_no", "line").orderBy("received_at", "file_name")
    want = (feed.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("file_name", "line_no", "received_at", "line"))
    _same(got, want)


def test_running_counts_equal_batch(spark, sf001):
    trips = feeds.clean_trip_files_job(spark, sf001)
    want = (trips.groupBy(F.window("pickup_datetime", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("passenger_count").cast("long")).alias("passengers"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "trips", "passengers"))
    _same(jobs.stream_pickup_counts_15min_job(spark, sf001), want)


def test_running_earnings_equal_batch(spark, sf001, scratch):
    rows = _landed(spark, sf001, "fare_feed", scratch, FARE)
    from ridewise.operators.cleaning import clean_fares

    clean = clean_fares(rows, keep=["received_at"])
    want = clean.groupBy("hack_license").agg(
        F.count(F.lit(1)).alias("fares"),
        F.sum(F.col("total_amount").cast("double")).alias("total_sum"),
        F.max("received_at").alias("last_received_at"))
    got = jobs.stream_driver_running_earnings_job(spark, sf001)
    joined = got.join(want.withColumnRenamed("fares", "f2").withColumnRenamed("total_sum", "t2")
                      .withColumnRenamed("last_received_at", "r2"), "hack_license")
    assert joined.count() == want.count() == got.count()
    assert joined.where("fares <> f2 OR abs(total_sum - t2) > 1e-6 OR last_received_at <> r2"
                        ).count() == 0


def test_late_drops_account_for_every_clean_line(spark, sf001):
    got = jobs.stream_late_line_drops_job(spark, sf001)
    total = got.agg(F.sum("trips") + F.sum("dropped_lines")).first()[0]
    assert total == feeds.clean_trip_files_job(spark, sf001).count()


def test_late_drops_follow_the_watermark_per_delivery(spark, sf001):
    import datetime as dt

    from ridewise.streaming.replay import delivery_cuts

    feed = spark.read.parquet(f"{sf001}/trip_feed.parquet")
    cuts = [c for c in delivery_cuts([feed], 4) if c is not None]
    clean = feeds.clean_trip_files_job(spark, sf001).select("file_name", "pickup_datetime")
    arrivals = {r.file_name: r.us for r in
                feed.groupBy("file_name").agg(F.max(F.unix_micros("received_at")).alias("us"))
                .collect()}

    def delivery(us):
        return sum(1 for c in cuts if us > c)

    rows = [(delivery(arrivals[r.file_name]), r.pickup_datetime) for r in clean.collect()]
    want: dict = {}
    seen_max = None
    for k in sorted({d for d, _ in rows}):
        batch = [p for d, p in rows if d == k]
        mark = None if seen_max is None else seen_max - dt.timedelta(days=1)
        for p in batch:
            hour = p.replace(minute=0, second=0, microsecond=0)
            kept, dropped = want.get(hour, (0, 0))
            late = mark is not None and p < mark
            want[hour] = (kept + (not late), dropped + late)
        top = max(batch)
        seen_max = top if seen_max is None else max(seen_max, top)
    got = {r.window_start: (r.trips, r.dropped_lines)
           for r in jobs.stream_late_line_drops_job(spark, sf001).collect()}
    assert got == want


def test_running_query_takes_files_as_they_land(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/trip_feed.parquet")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land_lines(feed.where("file_name < 'trip_data/2013-06'"), landing)
    query = jobs.append_clean_trips(spark, landing, out, ckpt,
                                    trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        land_lines(feed.where("file_name >= 'trip_data/2013-06'"), landing)
        query.processAllAvailable()
    finally:
        query.stop()
    landed = feeds.clean_landed_trips(spark, landing)
    _same(spark.read.parquet(out), landed)
