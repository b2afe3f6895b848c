"""Trip-record jobs: sketches per station, validation, and latest-version merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.times import wall_clock_hour
from kiln.operators.validate import reject_reason, write_validated
from kiln.session import materialize, read_table, scratch_path, unique_name
from kiln.sources.warehouse import latest_versions, merge_latest

# HyperLogLog sketch size (log2 of buckets): 2^14 buckets give about 0.8%
# relative standard error, and small sets are counted exactly.
HLL_LG_K = 14


def approx_distinct_bikes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct bikes per start station from mergeable HLL sketches.

    Each task builds one bounded-size sketch per station and only sketches are
    shuffled, so a station with a third of all trips costs no more than any
    other.
    """
    trips = read_table(spark, root, "trips")
    return trips.groupBy("start_station").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("bike_id", HLL_LG_K)).cast("bigint").alias("bikes")
    )


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile duration per start station.

    Uses mergeable quantile summaries (``percentile_approx``) with rank error
    about ``n / 10000``; rows with NULL or negative duration are left out.
    """
    trips = read_table(spark, root, "trips").where(F.col("duration") >= 0)
    q = F.percentile_approx("duration", [0.5, 0.9], 10000)
    return (
        trips.groupBy("start_station")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "start_station",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


# Declared types of delivered trip records; reading with it fails on drift.
TRIPS_SCHEMA = (
    "trip_id BIGINT, duration BIGINT, start_date TIMESTAMP_NTZ, start_station STRING, "
    "start_terminal INT, end_date TIMESTAMP_NTZ, end_station STRING, end_terminal INT, "
    "bike_id INT, subscriber_type STRING, zip_code STRING, loaded_at TIMESTAMP_NTZ"
)
TRIP_COLUMNS = [c.strip().split(" ")[0] for c in TRIPS_SCHEMA.split(",")]


def trip_rules() -> dict:
    """Named invalidity rules for a trip record."""
    return {
        "duration_null": F.col("duration").isNull(),
        "duration_negative": F.col("duration") < 0,
        "ends_before_start": F.col("end_date") < F.col("start_date"),
    }


def load_trips_validated(spark: SparkSession, root: str) -> DataFrame:
    """Read trips with the declared schema, quarantine invalid rows, write the clean table."""
    source = f"{root.rstrip('/')}/trips.parquet"
    missing = set(TRIP_COLUMNS) - set(spark.read.parquet(source).columns)
    if missing:
        raise ValueError(f"{source} lacks the columns {sorted(missing)}")
    raw = spark.read.schema(TRIPS_SCHEMA).parquet(source)
    path = scratch_path(spark, "trips-validated")
    write_validated(raw, trip_rules(), path)
    clean_table, quarantine_table = unique_name("trips_clean"), unique_name("trips_quarantine")
    spark.sql(f"CREATE TABLE {clean_table} ({TRIPS_SCHEMA}) USING parquet LOCATION '{path}/status=clean'")
    spark.sql(
        f"CREATE TABLE {quarantine_table} ({TRIPS_SCHEMA}, reject_reason STRING) "
        f"USING parquet LOCATION '{path}/status=quarantine'"
    )
    return spark.table(clean_table).select(*TRIP_COLUMNS)


def trips_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge every delivered trip row into a trips table keyed by ``trip_id`` (latest ``loaded_at`` wins)."""
    rows = spark.read.schema(TRIPS_SCHEMA).parquet(f"{root.rstrip('/')}/trips.parquet")
    return merge_latest(
        spark, unique_name("trips_latest"), rows, ["trip_id"], "loaded_at", scratch_path(spark, "trips-latest")
    )


LOAD_TRIPS_VALIDATED_SQL = """
SELECT * FROM trips WHERE duration IS NOT NULL AND duration >= 0 AND NOT (end_date < start_date)
"""

TRIPS_UPSERT_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips
) WHERE rn = 1
"""


def valid_trips(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` of every trip, each trip once by the latest loaded of its valid versions."""
    rows = read_table(spark, root, "trips").where(reject_reason(trip_rules()).isNull())
    return latest_versions(rows.select("trip_id", "loaded_at", *columns), ["trip_id"], "loaded_at").drop("loaded_at")


def route_duration_stats(spark: SparkSession, root: str, least_trips: int = 30) -> DataFrame:
    """Median and 90th-percentile duration of each route with at least ``least_trips`` trips.

    Trips are first counted per route and duration, so a busy route is sorted
    by its distinct durations and not by its trips.  Both values are durations
    that occur: those at positions n/2 and 9n/10, rounded up.
    """
    route = ["start_station", "end_station"]
    counts = valid_trips(spark, root, *route, "duration").groupBy(*route, "duration").agg(F.count("*").alias("trips"))
    whole = Window.partitionBy(*route)
    placed = counts.select(
        *route,
        "duration",
        F.sum("trips").over(whole).alias("n"),
        F.sum("trips").over(whole.orderBy("duration")).alias("up_to"),
    ).where(F.col("n") >= least_trips)
    return placed.groupBy(*route).agg(
        F.max("n").alias("n"),
        F.min(F.when(2 * F.col("up_to") >= F.col("n"), F.col("duration"))).alias("p50"),
        F.min(F.when(10 * F.col("up_to") >= 9 * F.col("n"), F.col("duration"))).alias("p90"),
    )


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Moves of bikes between rides: the next trip starts elsewhere than the last one ended.

    Each bike's trips are compared in order of start, first within a day and
    then from the end of one day of use to the start of the next, so that no
    task has to sort all trips of one bike.
    """
    rides = valid_trips(spark, root, "bike_id", "start_date", "start_station", "end_station").select(
        "bike_id",
        F.to_date("start_date").alias("day"),
        F.struct("start_date", "trip_id").alias("place"),
        F.trim("start_station").alias("start"),
        F.trim("end_station").alias("end"),
    )
    rides = materialize(rides, scratch_path(spark, "rides"))
    in_day = Window.partitionBy("bike_id", "day").orderBy("place")
    within = rides.select("bike_id", F.lag("end").over(in_day).alias("from_station"), F.col("start").alias("to_station"))
    days = rides.groupBy("bike_id", "day").agg(
        F.min_by("start", "place").alias("to_station"), F.max_by("end", "place").alias("last_end")
    )
    by_day = Window.partitionBy("bike_id").orderBy("day")
    between = days.select("bike_id", F.lag("last_end").over(by_day).alias("from_station"), "to_station")
    moves = within.union(between).where("from_station <> to_station")
    return (
        moves.groupBy("from_station", "to_station", "bike_id")
        .agg(F.count("*").alias("moves"))
        .groupBy("from_station", "to_station")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("bikes"))
    )


def peak_bikes_in_use(spark: SparkSession, root: str) -> DataFrame:
    """The most bikes in use at the same moment of each day, and the first such moment: the size a fleet needs.

    A bike is in use from the start of a trip up to its end, and is one bike
    while trips of it overlap.  Starts and ends are summed by moment and then run
    through hour by hour, each hour going on from the total of those before, so
    the running count needs no global sort.
    """
    rides = valid_trips(spark, root, "bike_id", "start_date", "end_date").where("start_date < end_date")
    before = Window.partitionBy("bike_id").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    busy_until = F.max("end_date").over(before)
    # What a trip adds to the time that the bike was in use anyway.
    added = rides.withColumn("since", F.greatest("start_date", busy_until)).where("since < end_date")
    changes = added.select(F.inline(F.array(
        F.struct(F.col("since").alias("moment"), F.lit(1).alias("bikes")),
        F.struct(F.col("end_date").alias("moment"), F.lit(-1).alias("bikes")),
    )))
    days = changes.agg(F.min(F.to_date("moment")).alias("first"), F.max(F.to_date("moment")).alias("last"))
    midnights = days.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = midnights.select(F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("bikes"))
    moments = changes.union(midnights).groupBy("moment").agg(F.sum("bikes").alias("bikes"))
    moments = materialize(moments.withColumn("hour", wall_clock_hour("moment")), scratch_path(spark, "bike-moments"))
    hours = moments.groupBy("hour").agg(F.sum("bikes").alias("bikes")).select(
        "hour", (F.sum("bikes").over(Window.orderBy("hour")) - F.col("bikes")).alias("at_start")
    )
    running = F.sum("bikes").over(Window.partitionBy("hour").orderBy("moment"))
    in_use = moments.withColumn("running", running).join(hours, "hour").select(
        F.to_date("moment").alias("day"), "moment", (F.col("at_start") + F.col("running")).alias("bikes")
    )
    return (
        in_use.groupBy("day")
        .agg(F.max("bikes").alias("peak_bikes"), F.max_by("moment", F.struct("bikes", -F.unix_micros(F.col("moment").cast("timestamp")))).alias("peak_at"))
        .where("peak_bikes > 0")
    )


PEAK_BIKES_IN_USE_SQL = """
WITH valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn
    FROM trips WHERE duration >= 0 AND coalesce(end_date >= start_date, true)
  ) WHERE rn = 1
), rides AS (
  SELECT bike_id, end_date, greatest(start_date, max(end_date) OVER (
    PARTITION BY bike_id ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS since
  FROM valid WHERE start_date < end_date
), changes AS (
  SELECT since AS moment, 1 AS n FROM rides WHERE since < end_date
  UNION ALL SELECT end_date, -1 FROM rides WHERE since < end_date
), moments AS (
  SELECT moment, sum(n) AS n FROM (
    FROM changes UNION ALL
    SELECT unnest(generate_series(date_trunc('day', min(moment)), max(moment), INTERVAL 1 DAY)), 0 FROM changes
  ) GROUP BY moment
), in_use AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS bikes FROM moments)
SELECT CAST(moment AS DATE) AS day, CAST(max(bikes) AS BIGINT) AS peak_bikes, arg_max(moment, (bikes, -epoch_us(moment))) AS peak_at
FROM in_use GROUP BY 1 HAVING max(bikes) > 0
"""


def station_departure_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Departures of each station by day, forecast for the coming week and, as a test, for the past one.

    A forecast is the station's daily mean of the last four weeks times the
    share that the weekday had of the last eight.  It uses no trip from the week
    that it forecasts.
    """
    trips = valid_trips(spark, root, "start_date", "start_station")
    daily = trips.groupBy(F.trim("start_station").alias("station"), F.to_date("start_date").alias("day")).agg(
        F.count("*").alias("departures")
    )
    daily = materialize(daily, scratch_path(spark, "daily-departures"))
    last = daily.agg(F.max("day")).scalar()
    both_weeks = F.explode(F.array(F.date_sub("last", 7), "last"))  # the past week and the coming one
    age = F.datediff("from_day", "day")
    past = daily.withColumn("last", last).withColumn("from_day", both_weeks).where((age > 0) & (age <= 56))
    n = F.col("departures")
    by_weekday = past.groupBy("station", "from_day", F.weekday("day").alias("weekday")).agg(F.sum(n).alias("on_weekday"))
    level = past.groupBy("station", "from_day").agg(F.sum(n).alias("eight_weeks"), F.sum(F.when(age <= 28, n)).alias("four_weeks"))
    wanted = daily.select("station").distinct().withColumn("last", last).withColumn("from_day", both_weeks)
    wanted = wanted.withColumn("day", F.explode(F.sequence("from_day", F.date_add("from_day", 6))))
    wanted = wanted.withColumn("weekday", F.weekday("day"))
    expected = F.col("four_weeks") / 28 * F.col("on_weekday") * 7 / F.col("eight_weeks")
    return (
        wanted.join(by_weekday, ["station", "from_day", "weekday"], "left")
        .join(level, ["station", "from_day"], "left")
        .join(daily, ["station", "day"], "left")
        .select(
            "station",
            "day",
            F.when(F.col("day") < F.col("last"), F.coalesce("departures", F.lit(0))).alias("departures"),
            F.coalesce(expected, F.lit(0.0)).alias("forecast"),
        )
    )


def station_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net inflow per station and day, for dock rebalancing.

    Each trip counts once, by the latest loaded of its valid versions.  A trip departs on its start day from its start station
    and arrives on its end day at its end station; both ends come from one
    aggregation over the trips.
    """
    rows = spark.read.schema(TRIPS_SCHEMA).parquet(f"{root.rstrip('/')}/trips.parquet")
    latest = latest_versions(rows.where(reject_reason(trip_rules()).isNull()), ["trip_id"], "loaded_at")
    ends = latest.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station").alias("station"), F.to_date("start_date").alias("day"), F.lit(0).alias("arrival")),
                F.struct(F.col("end_station").alias("station"), F.to_date("end_date").alias("day"), F.lit(1).alias("arrival")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.groupBy("station", "day")
        .agg(
            F.sum(1 - F.col("arrival")).cast("bigint").alias("departures"),
            F.sum("arrival").cast("bigint").alias("arrivals"),
        )
        .withColumn("net_inflow", F.col("arrivals") - F.col("departures"))
    )


STATION_DAILY_FLOW_SQL = """
WITH sound AS (
  SELECT * FROM trips WHERE duration >= 0 AND coalesce(end_date >= start_date, true)
), valid AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM sound) WHERE rn = 1
), ends AS (
  SELECT start_station AS station, CAST(start_date AS DATE) AS day, 0 AS arrival FROM valid
  UNION ALL
  SELECT end_station, CAST(end_date AS DATE), 1 FROM valid
)
SELECT station, day, CAST(sum(1 - arrival) AS BIGINT) AS departures, CAST(sum(arrival) AS BIGINT) AS arrivals,
       CAST(sum(arrival) - sum(1 - arrival) AS BIGINT) AS net_inflow
FROM ends GROUP BY station, day
"""

_VALID_TRIPS = """
valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn
    FROM trips WHERE duration >= 0 AND coalesce(end_date >= start_date, true)
  ) WHERE rn = 1
)"""

ROUTE_DURATION_STATS_SQL = f"""
WITH {_VALID_TRIPS}, placed AS (
  SELECT start_station, end_station, duration,
         row_number() OVER (PARTITION BY start_station, end_station ORDER BY duration) AS place,
         count(*) OVER (PARTITION BY start_station, end_station) AS n
  FROM valid
)
SELECT start_station, end_station, n, max(duration) FILTER (place = (n + 1) // 2) AS p50,
       max(duration) FILTER (place = (9 * n + 9) // 10) AS p90
FROM placed WHERE n >= 30 GROUP BY ALL
"""

BIKE_RELOCATIONS_SQL = f"""
WITH {_VALID_TRIPS}, rides AS (
  SELECT bike_id, trim(start_station, ' ') AS to_station,
         lag(trim(end_station, ' ')) OVER (PARTITION BY bike_id ORDER BY start_date, trip_id) AS from_station
  FROM valid
)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT bike_id) AS bikes
FROM rides WHERE from_station <> to_station GROUP BY ALL
"""

BIKES_AT_STATIONS_SQL = f"""
WITH {_VALID_TRIPS}, last AS (
  SELECT bike_id, end_station, row_number() OVER (PARTITION BY bike_id ORDER BY end_date DESC, trip_id DESC) AS place
  FROM valid
)
SELECT trim(end_station, ' ') AS station, count(*) AS bikes FROM last WHERE place = 1 GROUP BY ALL
"""
