import hashlib

from pyspark.sql import functions as F

from rivulet.llm.warc import pages_archived, read_archives, write_archives
from rivulet.session import new_folder


def test_round_trip_with_shared_and_odd_pages(spark):
    long, other = "é" * 60, "x" * 100
    rows = [(5, "http://a/\r\n b", long), (3, None, long), (9, "http://c", long), (1, "u", "short"), (2, "u", "short"), (7, "", None),
            (8, "u", ""), (11, "u", other), (12, "u", "a\r\n\r\nb\n" * 400_000), (5, "http://a/\r\n b", long)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string")
    folder = new_folder(spark, "test-warc")
    index = write_archives(spark, pages, folder)
    assert sorted(r.url or "" for r in index.collect()) == sorted(u or "" for _, u, _ in rows)
    got = read_archives(index, folder).collect()
    assert len(got) == len(rows)
    texts = {i: (t or "").encode() for i, _, t in rows}
    for r in got:
        first = 3 if r.page_id in (5, 9) else None
        assert (r.refers_to, r.record_type) == (first, "revisit" if first else "response")
        assert (r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), hashlib.sha256(texts[r.page_id]).hexdigest())
        assert (None if r.payload is None else bytes(r.payload)) == (None if first else texts[r.page_id])
    some = read_archives(index.where("page_id in (1, 12)"), folder)
    assert sorted(r.page_id for r in some.collect()) == [1, 12]
    assert write_archives(spark, pages.limit(0)).count() == 0


def test_every_page_has_a_record(spark, small):
    assert pages_archived(spark, small).count() == spark.read.parquet(f"{small}/pages.parquet").count()


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(200).selectExpr("id as page_id", "'u' as url", "repeat(string(id), 50) as html").coalesce(1)
    folder = new_folder(spark, "test-warc")
    read = read_archives(write_archives(spark, pages, folder), folder, payloads=False)
    assert read.select(F.spark_partition_id()).distinct().count() > 1
    assert read.where("payload is not null").count() == 0
