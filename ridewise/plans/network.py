"""Network views of the trips: cab-driver pools and the cell flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.columns import cell, point_counts
from ridewise.operators.graph import connected_components, pagerank
from ridewise.sources.tables import clean_trip_table

# Node ids: cabs sort before drivers, so a component's smallest id is a cab.
CAB_PREFIX, DRIVER_PREFIX = "0", "1"

# Cell indexes packed into one long node id: lon offset to 0..40000, lat to 0..20000.
LON_OFFSET, LAT_OFFSET, LAT_SPAN = 20_000, 10_000, 100_000


def cab_sharing_components(trips: DataFrame) -> DataFrame:
    """Per cab: its component (smallest cab in binary order) and the component's cabs and drivers."""
    edges = trips.select(F.concat(F.lit(CAB_PREFIX), "medallion").alias("src"),
                         F.concat(F.lit(DRIVER_PREFIX), "hack_license").alias("dst")).distinct()
    labels = connected_components(edges)
    is_cab = F.substring("node", 1, 1) == CAB_PREFIX
    sizes = labels.groupBy("label").agg(
        F.count(F.when(is_cab, 1)).alias("component_cabs"),
        F.count(F.when(~is_cab, 1)).alias("component_drivers"))
    return (labels.where(is_cab).join(sizes, "label")
            .select(F.expr("substring(node, 2)").alias("medallion"),
                    F.expr("substring(label, 2)").alias("component"),
                    "component_cabs", "component_drivers"))


def od_cell_pagerank(trips: DataFrame) -> DataFrame:
    """PageRank of 0.01-degree cells over trip flows weighted by trip counts."""
    usable = (point_counts("pickup_longitude", "pickup_latitude")
              & point_counts("dropoff_longitude", "dropoff_latitude"))

    def node(lon: str, lat: str):
        return ((cell(lon).cast("long") + LON_OFFSET) * LAT_SPAN
                + (cell(lat).cast("long") + LAT_OFFSET))

    edges = (trips.where(usable)
             .groupBy(node("pickup_longitude", "pickup_latitude").alias("src"),
                      node("dropoff_longitude", "dropoff_latitude").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = pagerank(edges)
    return ranks.select(
        (F.floor(F.col("node") / LAT_SPAN) - LON_OFFSET).cast("int").alias("cell_lon"),
        (F.col("node") % LAT_SPAN - LAT_OFFSET).cast("int").alias("cell_lat"),
        "rank")


def cab_sharing_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cab_sharing_components(clean_trip_table(spark, tables_dir))


def od_cell_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return od_cell_pagerank(clean_trip_table(spark, tables_dir))
