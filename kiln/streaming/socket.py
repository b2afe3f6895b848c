"""Word counts of lines arriving on a text socket, one batch per second.

The socket source attaches each line's arrival time; a batch is the set of
lines that arrived within one whole second, and counts never carry over
between seconds.  The counting itself is :func:`word_counts_per_second`, a
plain DataFrame operator, so the same code serves the live stream (inside
``foreachBatch``) and any table of lines with arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.functions.text import space_pieces
from kiln.functions.times import wall_clock_second


def word_counts_per_second(lines: DataFrame, value_col: str, time_col: str) -> DataFrame:
    """``batch_start, word, count`` for tokens split at single spaces, per arrival second.

    Every empty piece between spaces is a token ``''``, including leading and
    trailing ones; an empty line gives one ``''``.
    """
    return (
        lines.select(
            wall_clock_second(time_col).alias("batch_start"),
            F.explode(space_pieces(value_col)).alias("word"),
        )
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A streaming DataFrame of ``value, timestamp`` lines read from ``host:port``."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )


def start_socket_word_count(
    spark: SparkSession, host: str, port: int, sink_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Count words per second from a socket every second into Parquet under ``sink_path``.

    Each micro-batch overwrites only its own ``batch_id`` partition, so a
    replayed batch never duplicates rows.
    """

    def _write(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts_per_second(batch, "value", "timestamp").withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink_path)
        )

    return (
        socket_lines(spark, host, port)
        .writeStream.foreachBatch(_write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime="1 second")
        .start()
    )
