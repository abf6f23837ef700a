"""Operators on pages and vectors against brute force and round trips."""

import base64
import hashlib
import zlib

import numpy as np
import pytest

from relpairs.llm.archives import MAGIC, archived_pages, gzip_member, read_archives, warc_record
from relpairs.llm.main_text import extract_main_text, main_text
from relpairs.llm.vector_search import top_k, whole_vectors

PAGES = [(1, "http://a.org/1", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://a.org/3", None), (4, "u v", ""),
         (None, "http://a.org/5", "é"), (6, "http://a.org/6", "é" * 5000)]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    found = {r.page_id: r[1:] for r in archived_pages(pages, str(tmp_path / "warc")).collect()}
    last = {"<p>x</p>": 2, "": 4}
    for page_id, _, page in PAGES:
        data = (page or "").encode()
        full = last.get(page or "", page_id)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None) if full == page_id else ("revisit", full)
        assert found[page_id] == (len(data), digest, *kind)


@pytest.mark.parametrize("name", ["a.warc.gz-members", "a.warc.gz"])
def test_reader_finds_records_across_ranges(spark, tmp_path, name):
    # Stored without compression, so the first bytes of a member also stand inside members.
    bodies = [bytes([i]) * 500 + MAGIC * (i % 3) + b"end" for i in range(60)]
    data = b""
    for i, body in enumerate(bodies):
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)
        data += packer.compress(warc_record(i, "u", body, "x", None, "d")) + packer.flush()
    (tmp_path / name).write_bytes(data)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3700")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        rows = read_archives(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.record_id, bytes(r.payload)) for r in rows) == sorted(
        (f"<urn:page:{i}>", body) for i, body in enumerate(bodies))


def test_reader_marks_damaged_records_and_reads_on(spark, tmp_path):
    # Records damaged on purpose, each between whole ones.
    whole = warc_record(1, "u", b"whole", "x", None, "d")
    length = next(line for line in whole.split(b"\r\n") if line.startswith(b"Content-Length"))
    noise = np.random.default_rng(5).bytes(3000)
    cut = gzip_member(warc_record(8, "u", noise, "x", None, "d"))[:-1500]
    torn = bytearray(gzip_member(warc_record(9, "u", noise, "x", None, "d")))
    torn[-6] ^= 255  # in the checksum
    http = b"HTTP/1.1 200 OK\r\nContent-Length: \r\n\r\n"
    revisit = (b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Type: application/http\r\n"
               b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http))
    members = [
        gzip_member(whole),
        gzip_member(whole.replace(b"WARC-Type: response\r\n", b"").replace(b"page:1", b"page:2")),
        gzip_member(whole.replace(length, b"Content-Length: many", 1).replace(b"page:1", b"page:3")),
        gzip_member(whole.replace(length, b"Content-Length: 9999", 1).replace(b"page:1", b"page:4")),
        gzip_member(revisit), cut, gzip_member(whole.replace(b"page:1", b"page:5")), bytes(torn),
        gzip_member(whole.replace(b"page:1", b"page:6")), cut]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    found = sorted((int(r.record_id[10:-1]), r.problem, r.payload if r.payload is None else bytes(r.payload))
                   for r in read_archives(spark, str(tmp_path)).collect())
    assert found == [
        (1, None, b"whole"), (2, "no type", b"whole"), (3, "no valid length", b"whole"), (4, "shorter than its length", b"whole\r\n\r\n"),
        (5, None, b"whole"), (6, None, b"whole"), (7, None, b""), (8, "incomplete", None), (8, "incomplete", None), (9, "incomplete", None)]


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    def page(i, body):
        return (i, f"http://site{i // 10}.org/{i}", "<html><head><title>t</title></head><body><nav><a>Menu</a></nav>"
                f"<div class='cookie-notice'>Accept</div>{body}<script>x<1</script><footer>Foot</footer>")
    article = "<article><h1>Title</h1><p><b>One &amp;  two\n three<br><p>Four<aside>Ad</aside></article>"
    comments = "<div id=comments><p>First!</p></div>"
    rows = [page(1, article + comments), (2, None, None), (3, "x", ""), (4, "http://b.org/", "plain <b>text")]
    rows += [page(i, f"<div>Same line</div><div>Own {i}</div>") for i in range(10, 15)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert found[1].text == "Title\nOne & two three\nFour"
    assert (found[2].text, found[3].text, found[4].text) == ("", "", "plain text")
    assert found[10].text == "Own 10" and found[10].n_chars == 6


def test_main_text_of_articles_in_wrappers_with_telling_names():
    article = "<article><p>Own text</p><div class='ad'>Buy</div></article>"
    for wrapper in ("div class='has-sidebar'", "div class='header-fixed'", "div class='header'", "form", "div id=widget"):
        assert main_text(f"<nav>Menu</nav><{wrapper}>{article}</{wrapper.split()[0]}><p>Imprint") == "Own text"
    assert main_text("<div class='has-sidebar'><p>Own text</p></div>") == "Own text"
    assert main_text("<div class='site-footer x'>Foot</div><p>Own text</p>") == "Own text"
    assert main_text(f"{article}<div id=comments><article>First, and longer than the text</article></div>") == "Own text"


def test_main_text_leaves_out_what_a_host_repeats_inside_its_articles(spark):
    def article(i):
        # "Share it" and "Or print it" have no fixed place among the rest, so they are no template.
        moving = "<p>Share it</p><p>Or print it</p>"
        return (f"<article><p>Read our terms</p>{moving * (i % 2)}<p>Own {i} text</p><b>All rights reserved</b>"
                f"{moving * (1 - i % 2)}</article>")
    frame = spark.createDataFrame([(i, "http://a.org/", article(i)) for i in range(8)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n") for r in extract_main_text(frame).collect()}
    for i, lines in found.items():
        assert f"Own {i} text" in lines and "Read our terms" not in lines
        assert not any("rights" in line for line in lines) and "Share it" in lines


def test_main_text_keeps_headings_that_articles_share(spark):
    def page(i):
        return (f"<header>Site</header><article><header><h1>Own {i}</h1></header><h2>Summary</h2><p>First {i}</p><h2>Details</h2>"
                f"<p>Second {i}</p><p>Share this page</p><h2><a name=r>References</a></h2><p>Third {i}</p></article><h2>More</h2>")
    frame = spark.createDataFrame([(i, "http://a.org/", page(i)) for i in range(8)], "page_id long, url string, html string")
    for row in extract_main_text(frame).collect():
        i = row.page_id
        assert row.text.split("\n") == [f"Own {i}", "Summary", f"First {i}", "Details", f"Second {i}", "References", f"Third {i}"]


def test_main_text_keeps_articles_that_a_host_has_in_many_copies(spark):
    copied = "<div>First copied line</div><div>Second copied line</div>"
    rows = [(i, "http://a.org/", copied) for i in range(6)]
    rows += [(i, "http://a.org/", f"<div>Own {i}</div><div>and more {i}</div>") for i in range(6, 10)]
    # Copies that differ in a trifle.
    rows += [(i, None, f"{copied}<div>{i}</div>") for i in range(10, 15)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(("First copied line\nSecond copied line" in r.text) == (not 6 <= r.page_id < 10) for r in found)


def test_search_equals_brute_force(spark):
    values = np.random.default_rng(3).normal(size=(700, 8)).round(2)
    values[100:400] = values[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, [1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = np.floor(values * 256).astype(int)
    want = []
    for q in range(0, 700, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = top_k(vectors.where("vec_id % 50 = 0 and vec_id < 1000"), vectors, 5)
    assert sorted(map(tuple, found.collect())) == want
