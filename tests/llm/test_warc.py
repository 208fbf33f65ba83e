import hashlib

from wayfarer.llm import warc
from wayfarer.session import scratch_path

LONG = "é" * 600


def test_round_trip_with_shared_payloads(spark):
    rows = [(1, "http://a", LONG), (2, "http://b\r\nX: y", LONG), (3, None, "short"), (4, "d", "short"), (5, "e", None), (2, "http://b\r\nX: y", LONG), (None, "n", LONG),
            (None, None, "only"), *[(i, "u", f"<p>{i}</p>" * 300) for i in range(10, 90)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = scratch_path(spark, "archive-test")
    manifest = warc.write_archives(pages, folder, range_bytes=40_000, file_bytes=2_000).collect()
    assert sum(f.records for f in manifest) == len(rows) and len(manifest) > 5
    found = warc.read_archives(spark, folder).collect()
    digest = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.page_id, r.payload_digest, r.payload_bytes) for r in found), key=key) == sorted(
        ((i, digest(text), len((text or "").encode())) for i, _, text in rows), key=key)
    shared = [(r.page_id or 0, r.record_type, r.refers_to) for r in found if r.payload_digest == digest(LONG)]
    assert sorted(shared, key=str) == [(0, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "revisit", 2)]
    assert all(r.record_type == "response" and (r.payload is not None) for r in found if r.payload_digest != digest(LONG))


def test_same_rows_give_the_same_files(spark):
    pages = spark.createDataFrame([(i, f"u{i}", f"<p>{i}</p>" * 50) for i in range(60)], "page_id long, url string, html string")
    seen = []
    for parts in (1, 4):
        folder = scratch_path(spark, "archive-test")
        warc.write_archives(pages.repartition(parts), folder, range_bytes=8_000, file_bytes=1_000)
        files = spark.read.format("binaryFile").load(f"{folder}/*.warc.gz").collect()
        seen.append(sorted((f.path.rsplit("/", 1)[1], hashlib.sha1(f.content).hexdigest()) for f in files))
    assert seen[0] == seen[1]


def test_empty_table(spark):
    folder = scratch_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_ranges_are_even_whatever_the_ids(spark):
    ends = [-(2**63), 2**63 - 1, 0]
    ids = [*ends, *range(10**15, 10**15 + 300), *[None] * 200]
    pages = spark.createDataFrame([(i, "u", f"<p>{n}</p>" + "x" * 990) for n, i in enumerate(ids)], "page_id long, url string, html string")
    folder = scratch_path(spark, "archive-test")
    manifest = warc.write_archives(pages.repartition(5), folder, range_bytes=20_000).collect()
    assert sum(f.records for f in manifest) == len(ids)
    assert len(manifest) >= 25 and max(f.records for f in manifest) <= 40
    assert {r.page_id for r in warc.read_archives(spark, folder).collect()} == set(ids)
