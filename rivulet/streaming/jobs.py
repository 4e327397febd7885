"""Continuous jobs over landing folders, restartable from their checkpoints.

Each job reads a raw table's schema from a folder where Parquet files arrive,
with a bounded number of files per trigger, and writes through a sink that is
exactly-once across restarts: the file sink's commit log, or ``foreachBatch``
writes that overwrite one folder per batch id, so a replayed batch changes
nothing.  Deduplication of records that may arrive again "however late" keeps
its keys in the state store (RocksDB, on disk); windowed jobs bound their state
with a watermark and append each window once it is final.

A job function returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.
The default trigger processes what has landed and stops (``availableNow``);
pass ``trigger={"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import hashtags
from rivulet.operators.errors import stop_on
from rivulet.plans.chat import greeting
from rivulet.session import use_disk_state
from rivulet.streaming import ordered
from rivulet.streaming.frames import decode_frame_stream
from rivulet.sources.tables import IDENTITY, SCHEMAS, not_nan

AVAILABLE_NOW = {"availableNow": True}


def read_landing(spark: SparkSession, table: str, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of a raw table's rows from Parquet files arriving in ``landing``.

    At most ``max_files_per_trigger`` new files enter each micro-batch, which
    bounds a batch's size whatever the backlog.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def _append_files(df: DataFrame, table: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def distinct_arrivals(stream: DataFrame, table: str) -> DataFrame:
    """Drop repeated arrivals of a record, however late they come (keys kept in state)."""
    return stream.dropDuplicates(IDENTITY[table])


def ingest_posts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Land the post stream into a clean table: one row per ``tweet_id``, columns unchanged."""
    use_disk_state(spark)
    posts = distinct_arrivals(read_landing(spark, "tweets", landing, max_files_per_trigger), "tweets")
    return _append_files(posts, table, checkpoint, trigger, "ingest_posts")


def hourly_tag_counts(posts: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Posts per hashtag per UTC hour of creation, from a post stream.

    Copies of a post are dropped while its hour is open; a post later than
    ``lateness`` behind the newest creation time seen may be left out.
    """
    timed = posts.withWatermark("created_at", lateness).dropDuplicates(["tweet_id", "created_at"])
    tags = timed.select("created_at", F.explode(hashtags("body")).alias("tag"))
    counts = tags.groupBy(F.window("created_at", "1 hour").alias("w"), "tag").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(F.col("w.start").alias("window_start"), "tag", "posts")


def stream_hashtag_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain hourly hashtag counts; each window is appended once, when final."""
    use_disk_state(spark)
    counts = hourly_tag_counts(read_landing(spark, "tweets", landing, max_files_per_trigger))
    return _append_files(counts, table, checkpoint, trigger, "hashtag_counts")


def minute_stats(readings: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Size, mean and population standard deviation of numeric values per sensor-minute."""
    timed = readings.withWatermark("ts", lateness).dropDuplicates(["sensor_key", "seq", "ts"])
    counted = timed.where(not_nan("value"))
    stats = counted.groupBy("sensor_key", F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("size"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev")
    )
    return stats.select("sensor_key", F.col("w.start").alias("window_start"), "size", "mean", "stddev")


def stream_sensor_stats(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain per sensor-minute statistics; each window is appended once, when final."""
    use_disk_state(spark)
    stats = minute_stats(read_landing(spark, "sensor_readings", landing, max_files_per_trigger))
    return _append_files(stats, table, checkpoint, trigger, "sensor_stats")


def stream_running_sums(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, seed: float = 0.0, lateness: str = "7 days",
    max_files_per_trigger: int = 1, trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each sensor's running sum, the seed first, an hour at a time, once no reading within ``lateness`` can change it."""
    readings = read_landing(spark, "sensor_readings", landing, max_files_per_trigger)
    sums = ordered.stream_running_sum(readings, seed, lateness, window="1 hour")
    return _append_files(sums, table, checkpoint, trigger, "running_sums")


def stream_chat_greetings(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Reply to each text message once, even when it arrives twice or after later ones."""
    use_disk_state(spark)
    msgs = distinct_arrivals(read_landing(spark, "chat_messages", landing, max_files_per_trigger), "chat_messages")
    replies = msgs.where((F.col("kind") == "text") & F.col("text").isNotNull()).select(
        "session_id", "seq", greeting(F.col("text")).alias("reply")
    )
    return _append_files(replies, table, checkpoint, trigger, "chat_greetings")


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Overwrite the folder of one batch id: a replayed batch rewrites the same rows."""
    batch.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def ingest_readings(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Land readings into a table deduplicated on ``(sensor_key, seq)``, one folder per batch id."""
    use_disk_state(spark)
    readings = distinct_arrivals(
        read_landing(spark, "sensor_readings", landing, max_files_per_trigger), "sensor_readings"
    )
    return (
        readings.writeStream.queryName("ingest_readings")
        .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def store_job_batches(
    spark: SparkSession, landing: str, store: str, acks: str, checkpoint: str, *,
    max_files_per_trigger: int = 1, trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deliver distinct jobs to a store, one overwritten partition per batch id, acknowledging each batch.

    The acknowledgement of batch ``n`` is written after its partition, also
    keyed by batch id, so a crash between the two only repeats work that
    overwrites itself.
    """
    use_disk_state(spark)
    jobs = distinct_arrivals(read_landing(spark, "job_queue", landing, max_files_per_trigger), "job_queue")

    def deliver(df: DataFrame, batch_id: int) -> None:
        write_batch(df, store, batch_id)
        stored = df.sparkSession.read.parquet(batch_folder(store, batch_id)).count()
        ack = df.sparkSession.createDataFrame(
            [(batch_id, stored)], "batch_id long, rows long"
        ).withColumn("acknowledged_at", F.current_timestamp())
        ack.write.mode("overwrite").parquet(batch_folder(acks, batch_id))

    return (
        jobs.writeStream.queryName("store_job_batches")
        .foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table written one folder per batch id, without the batch id."""
    names = [f.split()[0] for f in schema.split(",")]
    return spark.read.parquet(table).select(*names)


def stream_frame_decode(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Decode frames from the chunk stream as chunks arrive; a stream idle for an hour is closed."""
    use_disk_state(spark)
    chunks = read_landing(spark, "frame_chunks", landing, max_files_per_trigger)
    return _append_files(decode_frame_stream(chunks), table, checkpoint, trigger, "frame_decode")


def validate_readings_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int = 1,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Land readings, stopping the run at the first reading with status ``error``."""
    readings = read_landing(spark, "sensor_readings", landing, max_files_per_trigger)
    checked = stop_on(
        readings,
        F.col("status") == "error",
        F.concat(F.lit("error reading "), F.col("sensor_key"), F.lit(" #"), F.col("seq").cast("string")),
    )
    return _append_files(checked, table, checkpoint, trigger, "validate_readings")
