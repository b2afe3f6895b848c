"""Streaming jobs over delivered trip records, read in load order.

``land_trips`` drops exact re-deliveries and quarantines invalid rows;
``hourly_routes`` keeps counts of trips per start hour and route up to date;
``bikes_at_stations`` tells where the bikes stand, from a log of the trip
versions that arrived.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.times import wall_clock_hour
from kiln.operators.validate import reject_reason
from kiln.streaming.files import ANY_AGE, read_sink, run_query


def _trip_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
        .parquet(source)
    )


def land_trips(
    spark: SparkSession,
    source: str,
    schema: str,
    rules: Mapping[str, Column],
    checkpoint: str,
    sink: str,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Land trip files into ``status=clean`` and ``status=quarantine`` under ``sink``.

    Exact re-deliveries (same ``trip_id`` and ``loaded_at``) are dropped by
    comparison with the batch itself and with the landed rows of the same load
    days, so files may arrive in any order and no row is lost; rows breaking any of ``rules`` go to quarantine with a
    reason.  ``partitions`` sets the shuffle partition count.  One write per
    batch, partitioned by status, load day and ``batch_id`` and
    overwriting only that batch, makes a replayed batch idempotent.
    """
    stream = _trip_stream(spark, source, schema, files_per_batch)
    keys = ["trip_id", "loaded_at"]
    reason = reject_reason(rules)

    def _write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(keys).withColumn("load_day", F.to_date("loaded_at"))
        if batch_id:
            days = [row["load_day"] for row in fresh.select("load_day").distinct().collect()]
            landed = (
                batch.sparkSession.read.schema(f"{schema}, load_day DATE, batch_id BIGINT")
                .parquet(sink)
                .where((F.col("batch_id") != batch_id) & (F.col("load_day").isin(days) | F.col("load_day").isNull()))
                .select(*[F.col(key).alias(f"landed_{key}") for key in keys])
            )
            same = [F.col(key).eqNullSafe(F.col(f"landed_{key}")) for key in keys]
            fresh = fresh.join(landed, same, "left_anti")
        (
            fresh.withColumns(
                {
                    "reject_reason": reason,
                    "status": F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantine")),
                    "batch_id": F.lit(batch_id).cast("bigint"),
                }
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("status", "load_day", "batch_id")
            .parquet(sink)
        )

    run_query(spark, stream.writeStream.foreachBatch(_write).option("checkpointLocation", checkpoint), partitions)
    stored = read_sink(spark, sink, f"{schema}, reject_reason STRING, status STRING, load_day DATE, batch_id BIGINT")
    clean = stored.where(F.col("status") == "clean").drop("status", "reject_reason", "load_day", "batch_id")
    quarantine = stored.where(F.col("status") == "quarantine").drop("status", "load_day", "batch_id")
    return clean, quarantine


def latest_trips(
    spark: SparkSession,
    source: str,
    schema: str,
    checkpoint: str,
    sink: str,
    columns: Mapping[str, Column],
    rules: Mapping[str, Column] | None = None,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Log the trip versions that arrive and return ``trip_id``, ``loaded_at`` and ``columns`` of each version.

    Each micro-batch writes the latest version of each of its trips to its own
    part of the log under ``sink``, without rows that break any of ``rules``.  A
    replayed batch overwrites its own part and a restart goes on after the last
    one, so rows are neither lost nor counted twice.  Nothing is kept in stream
    state.  A trip that arrived in several batches has several versions here;
    readers take the one loaded last.
    """
    stream = _trip_stream(spark, source, schema, files_per_batch)
    version_columns = [F.col("loaded_at"), *[value.alias(name) for name, value in columns.items()]]
    version = F.struct(*version_columns)

    def _write(batch: DataFrame, batch_id: int) -> None:
        sound = batch.where(reject_reason(rules).isNull()) if rules else batch
        (
            sound.groupBy("trip_id")
            .agg(F.max_by(version, "loaded_at").alias("v"))
            .select("trip_id", "v.*")
            .write.mode("overwrite")
            .parquet(f"{sink}/batch_id={batch_id}")
        )

    run_query(spark, stream.writeStream.foreachBatch(_write).option("checkpointLocation", checkpoint), partitions)
    kinds = spark.createDataFrame([], schema).select("trip_id", *version_columns).schema
    return read_sink(spark, sink, kinds)


#: State is kept on the executors' disks, not in their memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def hourly_routes(
    spark: SparkSession,
    source: str,
    schema: str,
    checkpoint: str,
    sink: str,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Trips per ``(start_hour, start_station, end_station)``, each trip by its latest version.

    The stream's state remembers the versions of every trip.  A batch takes a
    trip off the count of the version that was latest before it and adds it to
    that of the latest now, so a corrected version moves its trip, a late row
    still counts in its start hour, and a repeated one changes nothing.  Only
    these changes are written, summed by route and hour, and only they are read:
    neither a batch nor a read goes back to old trips.

    A replayed batch starts from the same state and overwrites its own changes,
    so a restart neither loses nor double-counts rows.
    """
    group = ["start_hour", "start_station", "end_station"]
    # All rows of a batch carry the batch's own time, also when it is replayed.
    rows = _trip_stream(spark, source, schema, files_per_batch).select(
        "trip_id", "loaded_at", wall_clock_hour("start_date").alias("start_hour"), *group[1:], F.current_timestamp().alias("batch")
    )
    trips = (
        rows.groupBy("trip_id")
        .agg(F.collect_set(F.struct("loaded_at", *group, "batch")).alias("versions"))
        .withColumn("batch", F.current_timestamp())
    )

    def _write(batch: DataFrame, batch_id: int) -> None:
        latest = F.array_max("versions")
        earlier = F.array_max(F.filter("versions", lambda v: v["batch"] != F.col("batch")))
        moves = F.array(
            F.struct(latest.alias("version"), F.lit(1).alias("trips")), F.struct(earlier.alias("version"), F.lit(-1).alias("trips"))
        )
        (
            batch.select(F.inline(moves))
            .where("version IS NOT NULL")
            .groupBy(*[F.col("version")[name].alias(name) for name in group])
            .agg(F.sum("trips").alias("trips"))
            .where("trips <> 0")
            .write.mode("overwrite")
            .parquet(f"{sink}/batch_id={batch_id}")
        )

    writer = trips.writeStream.outputMode("update").foreachBatch(_write).option("checkpointLocation", checkpoint)
    run_query(spark, writer, partitions, DISK_STATE)
    changes = read_sink(spark, sink, "start_hour TIMESTAMP_NTZ, start_station STRING, end_station STRING, trips BIGINT")
    return changes.groupBy(*group).agg(F.sum("trips").alias("trips")).where("trips > 0")


def bikes_at_stations(
    spark: SparkSession,
    source: str,
    schema: str,
    rules: Mapping[str, Column],
    checkpoint: str,
    sink: str,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number of bikes at each station: ``station``, ``bikes``.

    A bike stands where its trip with the latest ``end_date`` ended, ties by
    the greatest ``trip_id``.  Each trip counts by its latest version that
    breaks none of ``rules``, so late and corrected rows can move a bike, also
    back to where an earlier trip ended.
    """
    columns = {
        "bike_id": F.col("bike_id"),
        "end_date": F.col("end_date"),
        "station": F.trim("end_station"),
    }
    versions = latest_trips(spark, source, schema, checkpoint, sink, columns, rules, files_per_batch, partitions)
    trip = F.struct("bike_id", "end_date", "trip_id", "station")
    trips = versions.groupBy("trip_id").agg(F.max_by(trip, "loaded_at").alias("trip")).select("trip.*")
    places = trips.groupBy("bike_id").agg(F.max_by("station", F.struct("end_date", "trip_id")).alias("station"))
    return places.groupBy("station").agg(F.count("*").alias("bikes"))
