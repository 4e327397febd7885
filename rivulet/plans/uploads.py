"""Jobs over multipart form uploads (``upload_parts``).

A part is one distinct ``(upload_id, part_no)``.  CSV file parts become one
entry per line; every other field of an upload becomes one entry of a map.
Lines are cut on raw bytes by :mod:`rivulet.operators.lines`, inside each row,
so no part is ever spread over tasks or gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import lines
from rivulet.session import new_folder
from rivulet.sources.tables import read_records

# Longest CSV line accepted, in bytes; a longer one fails its part.
MAX_LINE_BYTES = 256
# A field that parses as an integer: optional minus, then 1 to 18 ASCII digits.
INTEGER_FIELD = "^-?[0-9]{1,18}\\z"
# Part name whose content is a stored file rather than a text field.
FILE_FIELD = "file"


def parts(spark: SparkSession, folder: str, where=None) -> DataFrame:
    """One row per distinct part; ``where`` is applied before repeats are dropped."""
    return read_records(spark, folder, "upload_parts", where)


def is_csv_file():
    """Parts whose file name ends with '.csv', exactly in that case."""
    return F.col("filename").endswith(".csv")


def csv_parts(df: DataFrame) -> DataFrame:
    """Parts whose file name ends with '.csv', exactly in that case."""
    return df.where(is_csv_file())


def csv_lines(df: DataFrame, keys: list[str], content: str = "content") -> DataFrame:
    """Lines of CSV payloads, each with its error: no unterminated tail, lines of at most 256 bytes."""
    return lines.cut_lines(df, content, keys, max_bytes=MAX_LINE_BYTES, allow_truncation=False)


def csv_entries(cut: DataFrame, keys: list[str]) -> DataFrame:
    """The lines before a part's failure, as field arrays."""
    good = cut.where(F.col("error").isNull())
    return good.select(*keys, "line_no", lines.split_fields(F.col("line")).alias("fields"))


def csv_failures(cut: DataFrame, keys: list[str]) -> DataFrame:
    """One row per failed part: the line where it failed and why."""
    return cut.where(F.col("error").isNotNull()).select(*keys, "line_no", F.col("error").alias("reason"))


def csv_upload_entries(spark: SparkSession, folder: str, failures_path: str | None = None) -> DataFrame:
    """One entry per line of each CSV file part: its fields, split on ',' with no quoting.

    A line over 256 bytes or a non-empty tail after the last newline fails the
    part: the lines before it are entries and none after.  Failed parts are
    written to ``failures_path`` (a fresh work folder by default) with their
    reason.
    """
    keys = ["upload_id", "part_no"]
    cut = csv_lines(parts(spark, folder, where=is_csv_file()), keys)
    csv_failures(cut, keys).write.mode("error").parquet(failures_path or new_folder(spark, "csv-failed-parts"))
    return csv_entries(cut, keys)


def upload_lines(
    spark: SparkSession,
    folder: str,
    delimiter: str = "\n",
    max_bytes: int = 256,
    allow_truncation: bool = True,
) -> DataFrame:
    """File parts cut into delimited lines, with a length cap and a choice about an unterminated tail."""
    files = parts(spark, folder, where=F.col("filename").isNotNull())
    return lines.cut_lines(
        files,
        "content",
        ["upload_id", "part_no"],
        delimiter=delimiter,
        max_bytes=max_bytes,
        allow_truncation=allow_truncation,
    )


def upload_forms(spark: SparkSession, folder: str, files_path: str | None = None) -> DataFrame:
    """Each upload's text fields as one map, and a summary of its file parts.

    File parts (named ``file``) are stored with their bytes under
    ``(upload_id, part_no)`` in ``files_path``.  When a field name repeats,
    the part with the greatest ``part_no`` wins.
    """
    p = parts(spark, folder)
    is_file = F.col("name") == FILE_FIELD
    p.where(is_file).select("upload_id", "part_no", "filename", "content_type", "content").write.mode(
        "error"
    ).parquet(files_path or new_folder(spark, "upload-files"))

    latest = (
        p.where(~is_file)
        .groupBy("upload_id", "name")
        .agg(F.max_by(lines.binary_text(F.col("content")), F.col("part_no")).alias("value"))
    )
    fields = latest.groupBy("upload_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("fields")
    )
    summary = p.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("parts"),
        F.count_if(is_file).alias("files"),
        F.collect_list(F.when(is_file, F.struct("part_no", "filename"))).alias("_files"),
    )
    out = summary.join(fields, "upload_id", "left")
    return out.select(
        "upload_id",
        "parts",
        F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>")).alias("fields"),
        "files",
        F.transform(F.array_sort("_files"), lambda x: x["filename"]).alias("file_names"),
    )


def _parses(field):
    return field.rlike(INTEGER_FIELD)


def typed_entries(entries: DataFrame) -> DataFrame:
    """CSV entries as integer arrays, with the count of fields that do not parse and a status."""
    good = _parses
    ints = F.transform(F.filter("fields", good), lambda f: f.cast("long"))
    bad = F.size(F.filter("fields", lambda f: ~good(f)))
    return entries.select(
        "upload_id",
        "part_no",
        "line_no",
        ints.alias("ints"),
        bad.cast("int").alias("bad_fields"),
        F.when((bad == 0) & (F.size("fields") > 0), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
    )


def upload_csv_typed(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Typed integer rows from CSV entries; lines that do not parse go to a quarantine table.

    One write, partitioned by ``status``: ``status=ok`` is the typed table and
    ``status=quarantined`` the quarantine.  Returns both, read back.
    """
    target = out_path or new_folder(spark, "csv-typed")
    typed_entries(csv_upload_entries(spark, folder)).write.mode("error").partitionBy("status").parquet(target)
    return spark.read.parquet(target).select("upload_id", "part_no", "line_no", "ints", "bad_fields", "status")


# A CSV file named by the part it came from.
FILE_NAME_PATTERN = "upload_([0-9]+)_part_([0-9]+)\\.csv$"


def csv_file_name(upload_id: int, part_no: int) -> str:
    """The file name that :func:`ingest_csv_files` reads back as ``(upload_id, part_no)``."""
    return f"upload_{upload_id}_part_{part_no}.csv"


def ingest_csv_files(spark: SparkSession, files_folder: str, failures_path: str | None = None) -> DataFrame:
    """Read CSV files whole as binary, with path and length, and parse them as CSV uploads.

    Files are named as :func:`csv_file_name` gives.  Files that fail are
    written to ``failures_path`` with their reason.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(files_folder)
        .select(
            F.regexp_extract("path", FILE_NAME_PATTERN, 1).cast("long").alias("upload_id"),
            F.regexp_extract("path", FILE_NAME_PATTERN, 2).cast("int").alias("part_no"),
            "path",
            "length",
            "content",
        )
    )
    keys = ["upload_id", "part_no", "length"]
    cut = csv_lines(files, keys)
    csv_failures(cut, keys).write.mode("error").parquet(failures_path or new_folder(spark, "csv-failed-files"))
    return csv_entries(cut, keys)
