import gzip
import hashlib
from glob import glob

from termsift.llm import warc


def pages(spark):
    """Invented pages with equal, empty, null, repeated and very long payloads."""
    long, big = "<p>Übung</p>" * 100, "ab\r\n\r\nWARC/1.1\r\n" * 400_000
    rows = [
        (1, "http://a.example/\r\nX: 1", long), (2, None, long), (3, "u", long), (3, "u", long), (4, "u", "short"), (5, "u", "short"),
        (6, "u", None), (7, "u", ""), (8, "u", big), (9, "u", "\0\r\n\r\n"), (None, "u", long), (10, "u", "x" * 1000), (11, "u", "x" * 1000),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as original")


def expected(rows):
    largest = {}
    for r in rows:
        if r["page_id"] is not None:
            largest[r["html"]] = max(r["page_id"], largest.get(r["html"], 0))
    for r in rows:
        raw = (r["html"] or "").encode()
        first = largest.get(r["html"])
        again = len(raw) >= 1000 and r["page_id"] is not None and r["page_id"] < first
        yield (r["page_id"], len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response", first if again else None)


def test_pages_come_back_from_single_members(spark, out_dir):
    df = pages(spark)
    warc.write_archives(df, f"{out_dir}/in")
    warc.normalise(spark, f"{out_dir}/in", f"{out_dir}/out")
    got = [tuple(r) for r in warc.read_records(spark, f"{out_dir}/out").collect()]
    assert sorted(got, key=str) == sorted(expected(df.collect()), key=str)


def test_normalised_archives_hold_the_same_stream(spark, out_dir):
    warc.write_archives(pages(spark).coalesce(1), f"{out_dir}/in")
    warc.normalise(spark, f"{out_dir}/in", f"{out_dir}/out")
    (old,), (new,) = glob(f"{out_dir}/in/*.gz"), glob(f"{out_dir}/out/kind=archives/*/part-*")
    with open(new, "rb") as f:
        content = f.read()
    assert gzip.decompress(content) == gzip.open(old).read()
    index = warc.read_index(spark, f"{out_dir}/out").orderBy("offset").collect()
    for r in index:
        member = gzip.decompress(content[r["offset"] : r["offset"] + r["length"]])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n") and r["record_id"].encode() in member
    assert sum(r["length"] for r in index) == len(content) and len(index) == 13


def test_records_split_at_any_boundary():
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, b"\r\n\r\n"[:1] * n) for n in (0, 1, 7, 40)]
    stream = b"".join(records)
    for size in (1, 2, 3, 17, 1000):
        parts = (stream[i : i + size] for i in range(0, len(stream), size))
        assert [r for _, r in warc.split_records(parts)] == records


def test_archives_of_many_members_and_long_records():
    data = b"".join(gzip.compress(x) for x in (b"ab", b"", b"cd" * 10)) + b"\0\0"
    assert b"".join(warc.inflate(data)) == b"ab" + b"cd" * 10
    record = bytes(17 << 20)
    assert warc.as_member(record).endswith(b"\0") and gzip.decompress(warc.as_member(record)) == record


def test_no_pages(spark, out_dir):
    warc.write_archives(pages(spark).limit(0), f"{out_dir}/in")
    warc.normalise(spark, f"{out_dir}/in", f"{out_dir}/out")
    assert warc.read_records(spark, f"{out_dir}/out").count() == 0
