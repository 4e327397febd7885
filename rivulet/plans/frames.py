"""Jobs over chunked binary streams (``frame_chunks``).

Each stream is a run of length-prefixed frames cut into chunks at arbitrary
points.  A chunk is one distinct ``(stream_id, seq)``; resent chunks are exact
copies and count once.  Decoding is :func:`rivulet.operators.segmented.decode_frames`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import frames, order, segmented
from rivulet.operators.sinks import materialize
from rivulet.session import new_folder
from rivulet.sources.tables import read_records, read_table


def chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct chunk."""
    return read_records(spark, folder, "frame_chunks", columns=["chunk"])


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Frames and stopping errors of every stream."""
    return segmented.decode_frames(spark, chunks(spark, folder)).select(*frames.DECODED_SCHEMA.names)


def _le32_sql(h: str, i: str) -> str:
    """DuckDB: the signed little-endian int32 at byte ``i`` of hex string ``h``."""
    b = [f"substr({h}, 2 * ({i}) + {2 * k + 1}, 2)" for k in range(4)]
    u = f"('0x' || {b[3]} || {b[2]} || {b[1]} || {b[0]})::BIGINT"
    return f"(CASE WHEN {u} >= 2147483648 THEN {u} - 4294967296 ELSE {u} END)"


_AVAIL = "(b.n - w.off)"
_LEN = _le32_sql("b.h", "w.off")

DECODE_FRAME_STREAMS_SQL = f"""
WITH RECURSIVE
bytes AS (
  SELECT stream_id, string_agg(hex(chunk), '' ORDER BY seq) AS h,
         sum(octet_length(chunk)) AS n
  FROM (SELECT DISTINCT stream_id, seq, chunk FROM frame_chunks) GROUP BY stream_id
),
walk AS (
  SELECT stream_id, 0::BIGINT AS frame_no, 0::BIGINT AS off FROM bytes WHERE n > 0
  UNION ALL
  SELECT w.stream_id, w.frame_no + 1, w.off + 4 + {_LEN}
  FROM walk w JOIN bytes b USING (stream_id)
  WHERE {_AVAIL} >= 4 AND {_LEN} >= 0 AND {_AVAIL} - 4 >= {_LEN} AND w.off + 4 + {_LEN} < b.n
),
framed AS (
  SELECT w.stream_id, w.frame_no, w.off,
         CASE WHEN {_AVAIL} < 4 THEN NULL ELSE {_LEN} END AS len,
         {_AVAIL} AS avail,
         CASE WHEN {_AVAIL} >= 5 THEN ('0x' || substr(b.h, 2 * w.off + 9, 2))::INTEGER END AS tag,
         CASE WHEN {_AVAIL} >= 9 THEN {_le32_sql("b.h", "w.off + 5")} END AS v
  FROM walk w JOIN bytes b USING (stream_id)
),
judged AS (
  SELECT *, CASE
      WHEN len IS NULL THEN 'truncated'
      WHEN len < 0 THEN 'negative_length'
      WHEN avail - 4 < len THEN 'truncated'
      WHEN len = 0 THEN 'short_payload'
      WHEN tag NOT IN (1, 2) THEN 'unknown_tag'
      WHEN len < 5 THEN 'short_payload'
    END AS error
  FROM framed
)
SELECT stream_id, frame_no, off AS "offset",
       CASE WHEN error IS NULL THEN CASE tag WHEN 1 THEN 'ping' ELSE 'pong' END END AS kind,
       CASE WHEN error IS NULL THEN v::INTEGER END AS value, error
FROM judged
"""


def decode_frame_streams(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Decode every stream into frames and error rows; error rows also land in a quarantine table.

    The decoded rows are written once, partitioned by ``quarantined``: the
    ``quarantined=true`` folder is the quarantine table and the whole folder
    is the decoded table.  Returns the decoded table read back.
    """
    target = out_path or new_folder(spark, "frames-decoded")
    out = decoded(spark, folder).withColumn("quarantined", F.col("error").isNotNull())
    out.write.mode("error").partitionBy("quarantined").parquet(target)
    return spark.read.parquet(target).select(*frames.DECODED_SCHEMA.names)


def quarantine_path(decoded_path: str) -> str:
    """Where :func:`decode_frame_streams` keeps the error rows of a decoded table."""
    return f"{decoded_path.rstrip('/')}/quarantined=true"


FRAME_STREAM_BYTES_SQL = """
SELECT stream_id, count(*) AS chunks, sum(octet_length(chunk))::BIGINT AS byte_count,
       unhex(string_agg(hex(chunk), '' ORDER BY seq)) AS bytes
FROM (SELECT DISTINCT stream_id, seq, chunk FROM frame_chunks) GROUP BY stream_id
"""


def frame_stream_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Each stream's distinct chunks joined in ``seq`` order into one byte string."""
    joined = frames.join_bytes(chunks(spark, folder), by="stream_id", order_by="seq", value="chunk")
    return joined.select(
        "stream_id",
        F.col("parts").alias("chunks"),
        F.octet_length("bytes").cast("long").alias("byte_count"),
        "bytes",
    )


# DuckDB: the int ``value`` as little-endian hex.
_LE_VALUE_HEX = (
    "lpad(hex(value::BIGINT & 255), 2, '0') || lpad(hex((value::BIGINT >> 8) & 255), 2, '0') || "
    "lpad(hex((value::BIGINT >> 16) & 255), 2, '0') || lpad(hex((value::BIGINT >> 24) & 255), 2, '0')"
)

PING_PONG_REPLIES_SQL = f"""
SELECT stream_id, frame_no, value,
       unhex('0500000002' || {_LE_VALUE_HEX}) AS reply
FROM ({DECODE_FRAME_STREAMS_SQL}) WHERE kind = 'ping'
"""


def ping_pong_replies(spark: SparkSession, folder: str) -> DataFrame:
    """A framed pong, carrying the same number, for every decoded ping."""
    pings = decoded(spark, folder).where(F.col("kind") == "ping")
    reply = frames.add_length_header(frames.encode_message(F.lit("pong"), F.col("value")))
    return pings.select("stream_id", "frame_no", "value", reply.alias("reply"))


def encoded_messages(messages: DataFrame) -> DataFrame:
    """Each decoded message framed again: length header, tag byte, little-endian value."""
    return messages.withColumn(
        "frame", frames.add_length_header(frames.encode_message(F.col("kind"), F.col("value")))
    )


ENCODE_MESSAGE_FRAMES_SQL = f"""
SELECT stream_id, count(*) AS frames,
       unhex(string_agg('05000000' || CASE kind WHEN 'ping' THEN '01' ELSE '02' END || {_LE_VALUE_HEX},
                        '' ORDER BY frame_no)) AS bytes
FROM ({DECODE_FRAME_STREAMS_SQL}) WHERE error IS NULL GROUP BY stream_id
"""


def encode_message_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode each stream's decoded messages and join them in frame order.

    Decoding the result gives the same messages and no error.
    """
    messages = decoded(spark, folder).where(F.col("error").isNull())
    joined = frames.join_bytes(encoded_messages(messages), by="stream_id", order_by="frame_no", value="frame")
    return joined.select("stream_id", F.col("parts").alias("frames"), "bytes")


FRAME_STREAM_INTEGRITY_SQL = f"""
WITH raw AS (
  SELECT stream_id, count(*) AS input_rows FROM frame_chunks GROUP BY stream_id
), dist AS (
  SELECT stream_id, count(*) AS chunks, sum(octet_length(chunk))::BIGINT AS byte_count
  FROM (SELECT DISTINCT stream_id, seq, chunk FROM frame_chunks) GROUP BY stream_id
), dec AS (
  SELECT stream_id, count(*) FILTER (WHERE kind = 'ping') AS pings,
         count(*) FILTER (WHERE kind = 'pong') AS pongs,
         count(*) FILTER (WHERE error IS NOT NULL) AS errors,
         arg_min(error, frame_no) FILTER (WHERE error IS NOT NULL) AS first_error
  FROM ({DECODE_FRAME_STREAMS_SQL}) GROUP BY stream_id
)
SELECT d.stream_id, d.chunks, r.input_rows - d.chunks AS resent, d.byte_count,
       coalesce(x.pings, 0) AS pings, coalesce(x.pongs, 0) AS pongs, coalesce(x.errors, 0) AS errors,
       x.first_error, coalesce(x.errors, 0) = 0 AS clean
FROM dist d JOIN raw r USING (stream_id) LEFT JOIN dec x USING (stream_id)
"""


def frame_stream_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: chunks, resent copies, bytes, pings, pongs, errors and the first error."""
    raw = read_table(spark, folder, "frame_chunks")
    per_chunk = raw.groupBy("stream_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.octet_length("chunk")).alias("size")
    )
    sizes = per_chunk.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resent"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("byte_count"),
    )
    stats = decoded(spark, folder).groupBy("stream_id").agg(
        F.count_if(F.col("kind") == "ping").alias("pings"),
        F.count_if(F.col("kind") == "pong").alias("pongs"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("frame_no", "error"))).alias("_first"),
    )
    out = sizes.join(stats, "stream_id", "left")
    errors = F.coalesce(F.col("errors"), F.lit(0))
    return out.select(
        "stream_id",
        "chunks",
        "resent",
        "byte_count",
        F.coalesce(F.col("pings"), F.lit(0)).alias("pings"),
        F.coalesce(F.col("pongs"), F.lit(0)).alias("pongs"),
        errors.alias("errors"),
        F.col("_first.error").alias("first_error"),
        (errors == 0).alias("clean"),
    )


FRAME_STREAM_GAPS_SQL = """
WITH c AS (SELECT DISTINCT stream_id, seq FROM frame_chunks),
n AS (SELECT stream_id, seq, lag(seq) OVER (PARTITION BY stream_id ORDER BY seq) AS prev FROM c)
SELECT stream_id, coalesce(prev + 1, 0) AS gap_start, seq - 1 AS gap_end, seq - coalesce(prev + 1, 0) AS missing
FROM n WHERE seq > coalesce(prev + 1, 0)
"""


def frame_stream_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of chunk numbers missing from each stream, between 0 and its highest ``seq``."""
    return stream_gaps(chunks(spark, folder))


def stream_gaps(chunk_rows: DataFrame) -> DataFrame:
    """Gaps in the ``seq`` numbers of each ``stream_id``: start, end and count of missing numbers.

    A gap ends just before a present chunk whose predecessor is absent, and
    starts just after a present chunk whose successor is absent (or at 0).
    Starts and ends are found with anti-joins on ``seq +/- 1`` and paired by
    their order, so no stream is gathered into one task.
    """
    c = chunk_rows.select("stream_id", "seq").distinct()
    prev = c.select("stream_id", (F.col("seq") + 1).alias("seq"))
    after = c.select("stream_id", (F.col("seq") - 1).alias("seq"))
    ends = c.where(F.col("seq") > 0).join(prev, ["stream_id", "seq"], "left_anti").select(
        "stream_id", (F.col("seq") - 1).alias("gap_end")
    )
    top = c.groupBy("stream_id").agg(F.max("seq").alias("_top"), F.min("seq").alias("_low"))
    starts_after = (
        c.join(after, ["stream_id", "seq"], "left_anti")
        .join(top, "stream_id")
        .where(F.col("seq") < F.col("_top"))
        .select("stream_id", (F.col("seq") + 1).alias("gap_start"))
    )
    starts_zero = top.where(F.col("_low") > 0).select("stream_id", F.lit(0).cast("long").alias("gap_start"))
    starts = starts_after.unionByName(starts_zero)
    ranked_starts = order.with_index(
        starts, by=["stream_id"], order_by=["gap_start"], bucket=F.floor(F.col("gap_start") / 65536), name="k"
    )
    ranked_ends = order.with_index(
        ends, by=["stream_id"], order_by=["gap_end"], bucket=F.floor(F.col("gap_end") / 65536), name="k"
    )
    gaps = ranked_starts.join(ranked_ends, ["stream_id", "k"])
    return gaps.select(
        "stream_id", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing")
    )


FRAME_STREAM_LATENCY_SQL = f"""
WITH c AS (
  SELECT *, sum(octet_length(chunk)) OVER (PARTITION BY stream_id ORDER BY seq) AS upto
  FROM (SELECT DISTINCT stream_id, seq, received_at, chunk FROM frame_chunks)
), d AS (
  SELECT *, lead("offset") OVER (PARTITION BY stream_id ORDER BY frame_no) AS upto FROM ({DECODE_FRAME_STREAMS_SQL})
), f AS (
  SELECT d.stream_id, d.frame_no, max(c.received_at) AS arrived, max(c.seq) AS last_seq
  FROM d JOIN c ON c.stream_id = d.stream_id AND c.upto > d."offset" AND octet_length(c.chunk) > 0
   AND (d.upto IS NULL OR c.upto - octet_length(c.chunk) < d.upto)
  WHERE d.error IS NULL GROUP BY ALL
), t AS (
  SELECT f.stream_id, f.frame_no, epoch_us(min(p.decoded_at)) - epoch_us(f.arrived) AS delay
  FROM f LEFT JOIN frame_progress p ON p.stream_id = f.stream_id AND p.through_seq >= f.last_seq
  GROUP BY f.stream_id, f.frame_no, f.arrived
)
SELECT s.stream_id, count(t.frame_no) AS frames, count(t.frame_no) - count(delay) AS waiting,
       avg(delay) / 1e6 AS mean_delay, max(delay) / 1e6 AS max_delay
FROM (SELECT DISTINCT stream_id FROM frame_chunks) s LEFT JOIN t USING (stream_id) GROUP BY s.stream_id
"""


def frame_stream_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream, how long frames waited between the arrival of their last chunk and their decoding."""
    pieces = read_records(spark, folder, "frame_chunks", columns=["received_at", "chunk"])
    return frame_delays(spark, pieces, read_table(spark, folder, "frame_progress"))


def frame_delays(spark: SparkSession, pieces: DataFrame, progress: DataFrame) -> DataFrame:
    """``frames``, those still ``waiting``, and ``mean_delay`` and ``max_delay`` in seconds, for every stream.

    A frame has arrived with the latest of the chunks that hold its bytes, and
    is decoded at the first time by which ``progress`` reached its last chunk.
    Frames and chunks are looked up by their place in the stream: the chunk in which a frame
    starts, and the frame in which each other chunk starts.  So a frame of many
    chunks costs no more than they do, and a long stream is spread over tasks.
    """
    decoded_frames = segmented.decode_frames(spark, pieces).select("stream_id", "frame_no", "offset", F.col("error").isNull().alias("good"))
    found = materialize(decoded_frames, spark, "frames")
    placed = segmented.place_chunks(pieces).select("stream_id", "seq", "received_at", "start")

    def place(at: str) -> Column:
        return F.floor(F.col(at) / segmented.SEGMENT_BYTES)

    opened = order.as_of(found, placed, by=["stream_id"], time="offset", since="start", bucket=place, name="chunk")
    within = order.as_of(placed, found, by=["stream_id"], time="start", since="offset", bucket=place, name="frame")
    parts = opened.where("good").select("stream_id", "frame_no", "chunk.seq", "chunk.received_at").union(
        within.where("frame.good").select("stream_id", "frame.frame_no", "seq", "received_at")
    )
    arrived = parts.groupBy("stream_id", "frame_no").agg(F.max("seq").alias("seq"), F.max("received_at").alias("arrived"))

    # Looked up from the end of a stream: the first report at or after a chunk, with the earliest time of all those from there on.
    reports = progress.groupBy("stream_id", (-F.col("through_seq")).alias("from_end")).agg(F.min("decoded_at").alias("at"))
    earliest = order.running(
        reports, {"decoded_at": ("min", F.col("at"))}, by=["stream_id"], order_by=["from_end"], bucket=F.floor(F.col("from_end") / 4096)
    )
    timed = order.as_of(
        arrived.withColumn("place", -F.col("seq")), earliest.drop("at"), by=["stream_id"], time="place", since="from_end",
        bucket=lambda at: F.floor(F.col(at) / 4096), name="report",
    )
    delay = F.unix_micros("report.decoded_at") - F.unix_micros("arrived")
    stats = timed.withColumn("delay", delay).groupBy("stream_id").agg(
        F.count("*").alias("frames"), (F.count("*") - F.count("delay")).alias("waiting"),
        (F.avg("delay") / 1e6).alias("mean_delay"), (F.max("delay") / 1e6).alias("max_delay"),
    )
    streams = pieces.select("stream_id").distinct().join(stats, "stream_id", "left")
    return streams.fillna(0, ["frames", "waiting"])
