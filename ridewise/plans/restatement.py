"""How reported revenue changed while late fare files and corrections arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.columns import day_of
from ridewise.operators.cleaning import clean_fares
from ridewise.plans.feeds import feed_rows
from ridewise.schemas import RIDE_KEY
from ridewise.sources.tables import table


def _next_month(ts: str) -> Column:
    """First day (UTC) of the month after the instant's."""
    return F.add_months(F.trunc(day_of(ts), "month"), 1)


def revenue_restatement(fare_rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Per reporting date (first of a month) and pickup month: what the fares known by then added up to.

    `fare_rows` are parsed fare lines with file_name, line_no and received_at. `landed` has the
    received_at of every file: one that holds just a header also calls for a report.
    Of each ride the latest received clean line counts. A ride's lines become
    changes to the monthly sums, dated by the first report that includes them;
    the reports are the running totals of these few changes per month.
    """
    fares = clean_fares(fare_rows, keep=["file_name", "line_no", "received_at"])
    latest = F.max(F.struct("received_at", "file_name", "line_no", "total_amount"))
    versions = (fares.groupBy(*RIDE_KEY, _next_month("received_at").alias("known"))
                .agg(latest["total_amount"].cast("double").alias("amount")))
    before = F.lag("amount").over(Window.partitionBy(*RIDE_KEY).orderBy("known"))
    is_new = F.col("earlier").isNull()
    changes = (versions.withColumn("earlier", before)
               .groupBy("known", F.trunc(day_of(), "month").alias("pickup_month"))
               .agg(F.count(F.when(is_new, 1)).alias("new_rides"),
                    F.count(F.when(F.col("amount") != F.col("earlier"), 1)).alias("changed_rides"),
                    F.sum(F.col("amount") - F.coalesce("earlier", F.lit(0.0))).alias("added")))
    last = landed.agg(F.max(_next_month("received_at"))).first()[0]
    reports = (changes.groupBy("pickup_month").agg(F.min("known").alias("first"))
               .select("pickup_month", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
                       .alias("known")))
    so_far = Window.partitionBy("pickup_month").orderBy("known")
    return (reports.join(changes, ["pickup_month", "known"], "left").fillna(0, ["new_rides", "changed_rides", "added"])
            .select(F.timestamp_seconds(F.unix_date("known").cast("long") * 86_400).alias("known_at"), "pickup_month",
                    F.sum("new_rides").over(so_far).alias("rides"), F.sum("added").over(so_far).alias("revenue"),
                    "new_rides", "changed_rides"))


def revenue_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_restatement(feed_rows(spark, tables_dir, "fare"), table(spark, tables_dir, "fare_feed"))
