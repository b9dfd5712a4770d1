"""The city by place: dense pickup areas, travel times between cells, lasting shifts of demand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.columns import cell, day_of, point_counts
from ridewise.operators.analytics import top_values_with_ties
from ridewise.operators.graph import connected_components, shortest_paths
from ridewise.plans.cleaning import with_clean_tables
from ridewise.plans.drivers import CELL_SQL, POINT_COUNTS_SQL, od_cells
from ridewise.sources.tables import clean_trip_table
from ridewise.sources.workspace import checkpoint_root

# Squares per degree of the hotspot grid.
SQUARES_PER_DEGREE = 500

# Both indexes of a square or cell in one number that sorts by longitude, then latitude.
LAT_SPAN = 1 << 20


def place_id(lon: str | Column, lat: str | Column) -> Column:
    lon, lat = (F.col(c) if isinstance(c, str) else c for c in (lon, lat))
    return lon.cast("long") * LAT_SPAN + lat + LAT_SPAN // 2


def place_lon(place: str | Column) -> Column:
    place = F.col(place) if isinstance(place, str) else place
    return F.floor(place / LAT_SPAN).cast("int")


def place_lat(place: str | Column) -> Column:
    return (F.pmod(place, F.lit(LAT_SPAN)) - LAT_SPAN // 2).cast("int")


def pickup_hotspots(trips: DataFrame, share: float = 0.005, reach: int = 2) -> DataFrame:
    """Squares in dense areas, each with the area that it belongs to.

    A square with pickups is busy if it and the squares up to `reach` steps away hold at
    least `share` of all pickups. Busy squares that touch form one hotspot of
    any shape, named by its westernmost, then southernmost square. There are at most
    (2 reach + 1)^2 / share busy squares, whatever the number of trips.
    """
    checkpoint_root(trips.sparkSession)
    squares = (trips.where(point_counts("pickup_longitude", "pickup_latitude"))
               .groupBy(cell("pickup_longitude", SQUARES_PER_DEGREE).alias("square_lon"),
                        cell("pickup_latitude", SQUARES_PER_DEGREE).alias("square_lat"))
               .agg(F.count(F.lit(1)).alias("pickups")).checkpoint())
    least = Decimal(str(share)) * (squares.agg(F.sum("pickups")).first()[0] or 0)

    def around(steps: int) -> DataFrame:
        """Every square once for each square up to so many steps away."""
        offsets = [F.lit(n) for n in range(-steps, steps + 1)]
        return (squares.withColumn("east", F.explode(F.array(*offsets))).withColumn("north", F.explode(F.array(*offsets)))
                .select((F.col("square_lon") + F.col("east")).alias("square_lon"),
                        (F.col("square_lat") + F.col("north")).alias("square_lat"), "pickups"))

    dense = (around(reach).groupBy("square_lon", "square_lat").agg(F.sum("pickups").alias("nearby"))
             .where(F.col("nearby") >= least))
    busy = squares.join(dense, ["square_lon", "square_lat"]).select(
        place_id("square_lon", "square_lat").alias("place"), "pickups").checkpoint()
    neighbours = F.array(*[F.col("place") + (lon * LAT_SPAN + lat) for lon in (-1, 0, 1) for lat in (-1, 0, 1)])
    touching = (busy.select("place", F.explode(neighbours).alias("dst"))
                .join(busy.select(F.col("place").alias("dst")), "dst").select(F.col("place").alias("src"), "dst"))
    members = busy.join(connected_components(touching).withColumnRenamed("node", "place"), "place")
    sizes = members.groupBy("label").agg(F.sum("pickups").alias("hotspot_pickups"))
    return members.join(sizes, "label").select(
        place_lon("place").alias("square_lon"), place_lat("place").alias("square_lat"), "pickups",
        place_lon("label").alias("hotspot_lon"), place_lat("label").alias("hotspot_lat"), "hotspot_pickups")


def cell_travel_times(trips: DataFrame, starts: int = 5) -> DataFrame:
    """The quickest way in seconds from the busiest pickup cells to every cell that can be reached.

    A link between two cells takes the mean time of the trips between them; ways
    may consist of any number of links.
    """
    checkpoint_root(trips.sparkSession)
    cells = od_cells(trips, "trip_time_in_secs").select(place_id("o_cell_lon", "o_cell_lat").alias("src"),
                                   place_id("d_cell_lon", "d_cell_lat").alias("dst"), "trip_time_in_secs")
    links = cells.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips"),
                                            F.avg("trip_time_in_secs").alias("length")).checkpoint()
    busiest = top_values_with_ties(links.groupBy("src").agg(F.sum("trips").alias("pickups")), "pickups", starts)
    found = shortest_paths(links.where("src <> dst"), busiest.select(F.col("src").alias("node")))
    return found.select(place_lon("start").alias("start_lon"), place_lat("start").alias("start_lat"),
                        place_lon("node").alias("cell_lon"), place_lat("node").alias("cell_lat"),
                        F.col("length").alias("secs"))


def demand_change_points(trips: DataFrame, least_days: int = 14) -> DataFrame:
    """Per pickup cell, the day on which daily demand most clearly moved to another level.

    A split leaves as much variation within its two parts as is missing between
    their means. Between two days with pickups the variation between the means is a convex
    function of the split, so it is largest at one of the ends. Only splits
    next to days with pickups, and the first and last allowed ones, are looked at; days
    without pickups need no rows.
    """
    checkpoint_root(trips.sparkSession)
    daily = (trips.where(point_counts("pickup_longitude", "pickup_latitude"))
             .groupBy(cell("pickup_longitude").alias("cell_lon"), cell("pickup_latitude").alias("cell_lat"),
                      day_of().alias("day")).agg(F.count(F.lit(1)).alias("pickups")).checkpoint())
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 0
    at = F.date_diff("day", F.lit(first).cast("date"))  # days of the series before this one
    key = ["cell_lon", "cell_lat"]
    series = daily.select(*key, at.alias("at"), "pickups")
    whole = series.groupBy(*key).agg(F.sum("pickups").alias("total"),
                                     F.sum(F.col("pickups") * F.col("pickups")).alias("squares"))
    # Pickups before each candidate: a day itself, the day after it, and both ends of the allowed range.
    so_far = Window.partitionBy(*key).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (series.withColumn("upto", F.sum("pickups").over(so_far))
             .withColumn("next", F.coalesce(F.lead("at").over(Window.partitionBy(*key).orderBy("at")), F.lit(days))))
    runs = steps.select(*key, "upto", (F.col("at") + 1).alias("from"), F.col("next").alias("to")).unionByName(
        steps.groupBy(*key).agg(F.min("at").alias("to")).select(*key, F.lit(0).cast("long").alias("upto"),
                                                                F.lit(0).alias("from"), "to"))
    allowed = runs.select(*key, "upto", F.greatest("from", F.lit(least_days)).alias("from"),
                          F.least("to", F.lit(days - least_days)).alias("to")).where("from <= to")
    splits = allowed.select(*key, "upto", F.explode(F.array_distinct(F.array("from", "to"))).alias("split"))
    rest, n, m = F.col("total") - F.col("upto"), F.col("split"), days - F.col("split")
    within = F.col("squares") - F.col("upto") * F.col("upto") / n - rest * rest / m
    judged = splits.join(whole, key).withColumn("within", F.greatest(within, F.lit(0.0)))
    least = judged.groupBy(*key).agg(F.min("within").alias("least"))
    # What rounding leaves of the sums counts as nothing.
    near = F.col("within") <= F.col("least") * (1 + 1e-9) + 1e-12 * F.col("squares")
    best = (judged.join(least, key).where(near).groupBy(*key)
            .agg(F.min(F.struct("split", "upto", "within", "total", "squares")).alias("best")).select(*key, "best.*"))
    varies = F.col("squares") - F.col("total") * F.col("total") / F.lit(float(max(days, 1)))
    return best.select(
        *key, F.date_add(F.lit(first).cast("date"), F.col("split")).alias("change_day"),
        (F.col("upto") / n).alias("mean_before"), (rest / m).alias("mean_after"),
        F.when(varies > 1e-12 * F.col("squares"), 1 - F.col("within") / varies).otherwise(0.0).alias("explained"))


def pickup_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_hotspots(clean_trip_table(spark, tables_dir))


def cell_travel_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_travel_times(clean_trip_table(spark, tables_dir))


def demand_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_change_points(clean_trip_table(spark, tables_dir))


# Reference SQL (DuckDB dialect over tables registered under their names).

DEMAND_CHANGE_POINTS_SQL = with_clean_tables(f"""
, p AS (SELECT {CELL_SQL.format(c="pickup_longitude")} AS cell_lon, {CELL_SQL.format(c="pickup_latitude")} AS cell_lat,
               CAST(pickup_datetime AS DATE) AS day, count(*) AS pickups
        FROM clean_trips WHERE {POINT_COUNTS_SQL.format(lon="pickup_longitude", lat="pickup_latitude")} GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM p), (SELECT max(day) FROM p), INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT c.cell_lon, c.cell_lat, d.day, coalesce(p.pickups, 0) AS x
      FROM (SELECT DISTINCT cell_lon, cell_lat FROM p) c CROSS JOIN days d
      LEFT JOIN p ON p.cell_lon = c.cell_lon AND p.cell_lat = c.cell_lat AND p.day = d.day),
w AS (SELECT *, coalesce(sum(x) OVER before, 0) AS s1, count(*) OVER before AS n1,
             sum(x) OVER cell AS st, count(*) OVER cell AS n, CAST(sum(x * x) OVER cell AS DOUBLE) AS q
      FROM s WINDOW cell AS (PARTITION BY cell_lon, cell_lat),
                    before AS (PARTITION BY cell_lon, cell_lat ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (SELECT *, greatest(0, q - s1 * s1 / n1 - (st - s1) * (st - s1) / (n - n1)) AS sse, greatest(0, q - st * st / n) AS sst
      FROM w WHERE n1 >= 14 AND n - n1 >= 14),
b AS (SELECT *, row_number() OVER (PARTITION BY cell_lon, cell_lat ORDER BY day) AS k
      FROM (SELECT *, min(sse) OVER (PARTITION BY cell_lon, cell_lat) AS least FROM e)
      WHERE sse <= least * (1 + 1e-9) + 1e-12 * q)
SELECT cell_lon, cell_lat, day AS change_day, s1 / n1 AS mean_before, (st - s1) / (n - n1) AS mean_after,
       CASE WHEN sst > 1e-12 * q THEN 1 - sse / sst ELSE 0 END AS explained
FROM b WHERE k = 1
""")
