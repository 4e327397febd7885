"""Upload jobs against a plain-Python reading of the same parts."""

import re

import duckdb
import pytest

from rivulet.plans import uploads
from tests.compare import rows_of


def distinct_parts(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT upload_id, part_no, name, filename, content FROM read_parquet('{folder}/upload_parts.parquet')"
    ).fetchall()


def java_split(line: str) -> list[str]:
    """Split on ',' dropping trailing empty fields, except that '' gives ['']."""
    if line == "":
        return [""]
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def cut(content: bytes, max_bytes=256, allow_truncation=True):
    """(line_no, line, error) rows of one payload, by hand."""
    pieces = content.split(b"\n")
    out = []
    for i, piece in enumerate(pieces):
        tail = i == len(pieces) - 1
        if tail and piece == b"":
            break
        if len(piece) > max_bytes:
            out.append((i, None, "too_long"))
            break
        if tail and not allow_truncation:
            out.append((i, None, "truncated"))
            break
        out.append((i, piece.decode("utf-8", "replace"), None))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_csv_entries_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for upload_id, part_no, _, filename, content in distinct_parts(folder):
        if filename is None or not filename.endswith(".csv"):
            continue
        for line_no, line, error in cut(bytes(content), allow_truncation=False):
            if error is None:
                want.append((upload_id, part_no, line_no, tuple(java_split(line))))
    got = rows_of(uploads.csv_upload_entries(spark, folder))
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upload_lines_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for upload_id, part_no, _, filename, content in distinct_parts(folder):
        if filename is None:
            continue
        want += [(upload_id, part_no, *r) for r in cut(bytes(content))]
    got = rows_of(uploads.upload_lines(spark, folder))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_upload_lines_without_truncation_reports_the_tail(spark, small):
    df = uploads.upload_lines(spark, small, allow_truncation=False)
    tails = [r for r in rows_of(df) if r[4] == "truncated"]
    assert all(r[3] is None for r in tails)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upload_forms_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    per_upload: dict = {}
    for upload_id, part_no, name, filename, content in sorted(distinct_parts(folder), key=lambda r: (r[0], r[1])):
        u = per_upload.setdefault(upload_id, {"parts": 0, "fields": {}, "files": []})
        u["parts"] += 1
        if name == "file":
            u["files"].append(filename)
        else:
            u["fields"][name] = bytes(content).decode("utf-8", "replace")
    want = [
        (k, v["parts"], tuple(sorted(v["fields"].items())), len(v["files"]), tuple(v["files"]))
        for k, v in per_upload.items()
    ]
    got = rows_of(uploads.upload_forms(spark, folder))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_typed_entries_by_hand(spark, small):
    pattern = re.compile(r"-?[0-9]{1,18}")
    entries = rows_of(uploads.csv_upload_entries(spark, small))
    want = []
    for upload_id, part_no, line_no, fields in entries:
        ints = tuple(int(f) for f in fields if pattern.fullmatch(f))
        bad = sum(1 for f in fields if not pattern.fullmatch(f))
        want.append((upload_id, part_no, line_no, ints, bad, "ok" if bad == 0 and fields else "quarantined"))
    got = rows_of(uploads.upload_csv_typed(spark, small))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_field_splitting(spark):
    from pyspark.sql import functions as F

    from rivulet.operators.lines import split_fields

    samples = ["a,b,,", ",,", "", "a,,b", "x,\r", "a", ",a"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"))).collect()]
    assert got == [java_split(s) for s in samples]
