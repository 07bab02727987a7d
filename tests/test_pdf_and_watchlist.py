"""PDF files to papers, and landing from tracked keywords, on small made-up lakes."""

import datetime as dt
import zlib

from strata.plans import pdf_papers, watchlist
from strata.sources.pdf import pdf_pages


def made_up_pdf(*pages: bytes) -> bytes:
    """A PDF whose pages show these content streams; its objects lie in reverse order of their numbers."""
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(len(pages)))
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: b"<< /Type /Pages /Count 9 /Kids [3 0 R] >>",
               3: b"<< /Type /Pages /Parent 2 0 R /Kids [" + kids + b"] >>"}
    for i, page in enumerate(pages):
        body = zlib.compress(page) if i % 2 else page
        objects[10 + 2 * i] = b"<< /Type /Page /Contents %d 0 R >>" % (11 + 2 * i)
        objects[11 + 2 * i] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
            len(body), b" /Filter /FlateDecode" if i % 2 else b"", body)
    out, at = b"%PDF-1.4\n", {}
    for number in sorted(objects, reverse=True):
        at[number] = len(out)
        out += b"%d 0 obj\n%s\nendobj\n" % (number, objects[number])
    table = b"".join(b"%d 1\n%010d 00000 n \n" % (n, at[n]) for n in sorted(at))
    return out + b"xref\n" + table + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(out)


PAGES = (rb"BT 13 TL 50 700 Td (one \(1\) na\357ve) Tj T* [(ker) -20 (ned ) <776f7264>] TJ ET",
         b"BT ET", b"BT 1 0 0 1 50 600 Tm (below) Tj 1 0 0 1 50 700 Tm (above  it) Tj ET")


def test_pages_in_tree_order_and_lines_from_the_top():
    assert pdf_pages(made_up_pdf(*PAGES)) == ["one (1) naïve\nkerned word", "", "above  it\nbelow"]


def test_pdf_job_takes_the_latest_readable_file_and_rejects_the_rest(spark, tmp_path):
    whole, day = made_up_pdf(*PAGES), dt.date(2026, 1, 1)
    files = [("k1", "a", whole), ("k2", "a", whole[:-40]), ("k3", "b", b"<html>"), ("k4", "c", made_up_pdf(b"")), ("k5", "d", b"")]
    rows = [(k, p, day, dt.datetime(2026, 1, i + 1), bytearray(c)) for i, (k, p, c) in enumerate(files)]
    spark.createDataFrame(rows, "storage_path string, paper_id string, ingestion_date date, modified timestamp, content binary"
                          ).write.parquet(f"{tmp_path}/pdf_documents.parquet")
    got = pdf_papers.pdf_extract_job(spark, str(tmp_path), target_dir=f"{tmp_path}/out").collect()
    assert [(r.paper_id, r.storage_path, r.full_text, r.pages) for r in got] == [
        ("a", "k1", "one (1) naïve kerned word\nabove it below", 3)]
    rejects = spark.read.parquet(f"{tmp_path}/out/extract_rejects.parquet").collect()
    assert {r.storage_path for r in rejects} == {"k2", "k3", "k5"} and all(r.error for r in rejects)


def feed(*ids: str) -> str:
    entries = "".join(f"<entry><id>http://papers.example.org/abs/{i}v1</id><title>t</title></entry>" for i in ids)
    return f'<feed xmlns="http://www.w3.org/2005/Atom">{entries}</feed>'


def write_lake(spark, root):
    at = dt.datetime(2026, 1, 1)
    replies = [("Two  Words", 503, None), ("two words", 200, feed("p1", "p9", "p1", "p2")), ("two words", 200, feed("p2")),
               ("down", 500, None), ("down", 200, "<html>"), ("  ", 200, feed("p3")), (None, 200, feed("p3")), ("none", 200, feed()),
               *[("late", 503, None)] * 4, ("late", 200, feed("p3"))]
    rows = [(i, k, None, at + dt.timedelta(hours=i), s, b) for i, (k, s, b) in enumerate(replies)]
    spark.createDataFrame(rows, "response_id long, keyword string, max_results int, fetched_at timestamp, http_status int, "
                                "body string").write.parquet(f"{root}/feed_responses.parquet")
    docs = [(f"s/{p}", p, at.date(), bytearray(b"text"), at) for p in ("p1", "p2", "p3")]
    spark.createDataFrame(docs, "storage_path string, paper_id string, ingestion_date date, content binary, modified timestamp"
                          ).write.parquet(f"{root}/raw_documents.parquet")


def test_watchlist_from_stored_replies(spark, tmp_path):
    write_lake(spark, tmp_path)

    def run():
        return {r.norm_keyword: (r.attempts, r.found, r.papers, [p.split("/")[-1] for p in r.landed]) for r in
                watchlist.keyword_watchlist_ingest(spark, str(tmp_path), target_dir=f"{tmp_path}/out").collect()}

    want = {"two words": (2, True, ["p1", "p9", "p1"], ["p1.pdf", "p1.pdf"]), "down": (2, False, [], []),
            "none": (1, True, [], []), "late": (4, False, [], [])}
    assert run() == want
    assert run() == want
    landed = spark.read.parquet(f"{tmp_path}/out/raw_documents.parquet")
    assert [r.paper_id for r in landed.collect()] == ["p1"]
    audit = spark.read.parquet(f"{tmp_path}/out/audit_events.parquet").collect()
    assert sorted({(r.paper_id, r.status[:8]) for r in audit}) == [("p1", "INGESTED"), ("p9", "FAILED: ")] and len(audit) == 4
    rejects = spark.read.parquet(f"{tmp_path}/out/search_rejects.parquet").collect()
    assert {r.norm_keyword for r in rejects} == {"down", "late"}


class FakeService:
    """Made-up service: every search finds p1 and p2, and p2 cannot be downloaded."""

    def get(self, url):
        if "search_query" in url:
            return (500, None) if "down" in url else (200, feed("p1", "p2").encode())
        return (200, b"bytes") if url.endswith("p1.pdf") else (404, None)


def test_watchlist_through_a_transport(spark, tmp_path):
    write_lake(spark, tmp_path)
    out = watchlist.keyword_watchlist_ingest(spark, str(tmp_path), target_dir=f"{tmp_path}/out", make_transport=FakeService, retries=3)
    got = {r.norm_keyword: (r.attempts, r.found, r.papers, len(r.landed)) for r in out.collect()}
    assert got.pop("down") == (4, False, [], 0)
    assert got == {k: (1, True, ["p1", "p2"], 1) for k in ("two words", "none", "late")}
