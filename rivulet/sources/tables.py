"""Raw tables of the ordered-event service, read with fixed schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.  The
schemas are declared here, so a job never depends on inference, and Parquet
column pruning and filter pushdown apply to every read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "tweets": "tweet_id bigint, author_id bigint, author_handle string, created_at timestamp, "
    "received_at timestamp, lang string, body string",
    "author_directory": "author_id bigint, handle string, email string, phone string, op string, "
    "updated_at timestamp",
    "sensor_readings": "sensor_key string, seq bigint, ts timestamp, received_at timestamp, "
    "value double, status string",
    "frame_chunks": "stream_id bigint, seq bigint, received_at timestamp, chunk binary",
    "chat_messages": "session_id bigint, seq bigint, sent_at timestamp, local_addr string, "
    "remote_addr string, kind string, text string, data binary",
    "upload_parts": "upload_id bigint, part_no int, uploaded_at timestamp, name string, "
    "filename string, content_type string, content binary",
    "request_log": "request_id bigint, ts timestamp, client_ip string, method string, url string, "
    "headers array<struct<name:string,value:string>>, body binary",
    "response_log": "request_id bigint, responded_at timestamp, bytes bigint",
    "frame_progress": "stream_id bigint, through_seq bigint, decoded_at timestamp",
    "job_queue": "job_id bigint, submitted_at timestamp, lane string, source_no int, "
    "payload string, weight int",
}

# Columns that identify one record; rows equal in them are exact copies.
IDENTITY = {
    "tweets": ["tweet_id"],
    "sensor_readings": ["sensor_key", "seq"],
    "frame_chunks": ["stream_id", "seq"],
    "chat_messages": ["session_id", "seq"],
    "upload_parts": ["upload_id", "part_no"],
    "request_log": ["request_id"],
    "response_log": ["request_id"],
    "job_queue": ["job_id"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_records(
    spark: SparkSession, folder: str, name: str, where: F.Column | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a raw table and drop exact repeats.

    ``where`` is a row-local condition applied before repeats are dropped:
    copies are exact, so they pass or fail together, and the shuffle that
    drops them moves only the rows a job needs.  ``columns`` are the columns
    the job needs.  They are read with the identity of a record, and a distinct
    over them is a hash aggregate with a map-side step, so a hot key is combined
    before the shuffle.  Without ``columns`` a record has all of its columns.
    """
    df = read_table(spark, folder, name)
    if where is not None:
        df = df.where(where)
    if columns is None:
        return df.dropDuplicates(IDENTITY[name])
    return df.select(*dict.fromkeys([*IDENTITY[name], *columns])).distinct()


def not_nan(c) -> F.Column:
    """True for a non-null number that is not NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)
