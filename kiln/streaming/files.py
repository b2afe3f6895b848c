"""Per-batch jobs over text files arriving in a folder.

Each new file (oldest first) is a batch of its own, numbered by its place in
order of arrival.  A stream trigger takes one or many batches and hands them
to a plain DataFrame operator that groups by ``batch_id``, so counts never
carry over between batches and many small files do not cost a trigger each.
The sink is Parquet in one folder per trigger, named by its first
``batch_id``; a trigger replayed after a failure overwrites its own folder
instead of duplicating its output.  The checkpoint records which files were
taken, so a restart resumes with the next unprocessed file.

Creating and opening a file costs far more than reading a few lines, so many
small files can also arrive bundled: Parquet files whose rows are lines with
the name and the time of arrival of the file they belong to.  Each file in a
bundle is still a batch of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kiln.operators import text as X


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]):
    """Set session ``settings`` while a stream query starts.

    A streaming query copies the session settings when it starts and keeps
    its shuffle (and state) partition count in its checkpoint, so the values
    only need to hold during ``start()``.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Rows of a bundle of small text files.
BUNDLE_SCHEMA = "file STRING, arrived_at TIMESTAMP_NTZ, value STRING"

#: File age limit that no file reaches: copied and restored files keep old modification times.
ANY_AGE = "36500d"


def run_query(
    spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None, settings: dict[str, str] | None = None
) -> None:
    """Run a stream query until its input is used up, with ``partitions`` shuffle and state partitions if given."""
    settings = dict(settings or {})
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    with _session_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, sink: str, schema: StructType | str) -> DataFrame:
    """What a stream has written to ``sink`` so far; no rows if nothing has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_file_batches(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    batch_op: Callable[[DataFrame, list[str]], DataFrame],
    files_per_batch: int = 1,
    fmt: str = "text",
    schema: str | None = None,
    partitions: int | None = None,
    batches_per_trigger: int = 1,
    bundled: bool = False,
) -> DataFrame:
    """Process every file available under ``source`` in batches of ``files_per_batch``, oldest first.

    ``batch_op`` maps rows and the names of the key columns, here ``batch_id``,
    to a result for each key.  ``batches_per_trigger`` batches are computed
    together; the results do not depend on it.  ``partitions`` sets the query's
    shuffle partition count (size it to one trigger, not to the whole data).
    Runs until the files present now are done, then returns the whole sink.
    With ``bundled``, ``source`` holds bundles (see ``BUNDLE_SCHEMA``) of whole
    files, older files in older bundles, and a bundle counts as one file towards
    the size of a trigger.
    Empty files have no rows and take no place in a batch, but a trigger that
    finds nothing else still counts as one batch.
    """

    def _write(arrived: DataFrame, trigger: int) -> None:
        session = arrived.sparkSession
        first = session.read.parquet(f"{sink}/_next/{trigger - 1}").first()["batch_id"] if trigger else 0
        arrived = arrived.persist()
        place = F.row_number().over(Window.orderBy("_arrived_at", "_file")) - 1
        files = arrived.select("_arrived_at", "_file").distinct()
        places = files.select("_file", (F.lit(first) + F.floor(place / files_per_batch)).cast("bigint").alias("batch_id"))
        rows = arrived.join(F.broadcast(places), "_file").drop("_file", "_arrived_at")
        batch_op(rows, ["batch_id"]).write.mode("overwrite").parquet(f"{sink}/first_batch={first}")
        following = places.agg((F.coalesce(F.max("batch_id"), F.lit(first)) + 1).alias("batch_id"))
        following.write.mode("overwrite").parquet(f"{sink}/_next/{trigger}")
        arrived.unpersist()

    if bundled:
        fmt, schema = "parquet", BUNDLE_SCHEMA
    reader = spark.readStream.format(fmt).option("maxFilesPerTrigger", files_per_batch * batches_per_trigger).option(
        "recursiveFileLookup", "true"
    ).option("maxFileAge", ANY_AGE)
    if schema is not None:
        reader = reader.schema(schema)
    # By default every folder under the source is listed by a task of its own.
    listing = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)}
    with _session_settings(spark, listing):
        arrivals = reader.load(source)
        if bundled:
            arrivals = arrivals.withColumnsRenamed({"file": "_file", "arrived_at": "_arrived_at"})
        else:
            arrivals = arrivals.select(
                "*",
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_modification_time").alias("_arrived_at"),
            )
        writer = arrivals.writeStream.foreachBatch(_write).option("checkpointLocation", checkpoint)
        run_query(spark, writer, partitions)
    return spark.read.parquet(sink).drop("first_batch")


def batch_word_counts(batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Word frequencies of a batch of lines, or of each of several told apart by ``keys``.

    Words are maximal non-whitespace runs.
    """
    return X.word_count(batch, "value", mode="words", keys=keys)


def batch_words_by_length(batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each batch's space-separated tokens grouped by length, sorted and comma-joined."""
    return X.words_by_length(batch, "value", mode="space_pieces", keys=keys)


def batch_top_words(batch: DataFrame, keys: list[str] | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` word counts of each batch by count descending, then word, ranked 1..n."""
    keys = keys or []
    order = Window.partitionBy(*keys).orderBy(F.desc("count"), "word")
    ranked = batch_word_counts(batch, keys).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(*keys, F.col("rank").cast("int"), "word", "count")


def stream_word_count(
    spark: SparkSession, source: str, checkpoint: str, sink: str, partitions: int | None = None, batches_per_trigger: int = 1,
    bundled: bool = False,
) -> DataFrame:
    """``batch_id, word, count`` with counts within each one-file batch."""
    out = run_file_batches(
        spark, source, checkpoint, sink, batch_word_counts, partitions=partitions, batches_per_trigger=batches_per_trigger,
        bundled=bundled,
    )
    return out.select("batch_id", "word", "count")


def stream_words_by_length(
    spark: SparkSession, source: str, checkpoint: str, sink: str, partitions: int | None = None, batches_per_trigger: int = 1,
    bundled: bool = False,
) -> DataFrame:
    """``batch_id, length, words`` per one-file batch."""
    out = run_file_batches(
        spark, source, checkpoint, sink, batch_words_by_length, partitions=partitions, batches_per_trigger=batches_per_trigger,
        bundled=bundled,
    )
    return out.select("batch_id", "length", "words")


def stream_preview_top_words(
    spark: SparkSession, source: str, checkpoint: str, sink: str, partitions: int | None = None, batches_per_trigger: int = 1,
    bundled: bool = False,
) -> DataFrame:
    """``batch_id, rank, word, count``: each batch's first ten word counts."""
    out = run_file_batches(
        spark, source, checkpoint, sink, batch_top_words, partitions=partitions, batches_per_trigger=batches_per_trigger,
        bundled=bundled,
    )
    return out.select("batch_id", "rank", "word", "count")
