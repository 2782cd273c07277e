"""Web page operators: archives, URL verdicts and main text."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from corvina.llm import warc
from corvina.llm.block_classifier import PRIOR
from corvina.llm.main_text import extract_main_text, main_text, train_classifier
from corvina.llm.min_cut import content_side
from corvina.llm.url_rules import judge_urls
from corvina.llm.warc import archived_payloads, read_archives, read_records, write_pages

PAGES = "page_id long, url string, html string"
LABELS = "doc_id long, quality int, toxic int"


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>é long enough to be shared</p>" * 9
    rows = [(4, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, long), (5, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", ""), (9, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 5), (10, "u", "x\r\n\r\n")]
    write_pages(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    got = {r.page_id: tuple(r)[1:] for r in archived_payloads(read_archives(spark, str(tmp_path / "a"))).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 2) if i in (3, 4) else ("response", None)
        assert got.pop(i) == (len(data), hashlib.sha256(data).hexdigest(), *kind)
    assert not got
    write_pages(spark.createDataFrame([], PAGES), str(tmp_path / "b"))
    assert archived_payloads(read_archives(spark, str(tmp_path / "b"))).collect() == []


def test_records_have_the_headers_that_the_format_asks_for(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000 * warc.FILE_RECORDS)
    rows = [(i, "u", "x" * n) for i, n in enumerate([150, 150, 5000, 10, 3_000_000, 3_000_001])]
    write_pages(spark.createDataFrame(rows, PAGES).coalesce(1), str(tmp_path / "w"))
    found = [[h for *_, h, _ in read_records(f.read_bytes())] for f in (tmp_path / "w").glob("part-*")]
    assert sorted(len(f) for f in found if f) == [1, 1, 1, 3]
    for h in sum(found, []):
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["warc-date"])
        assert h["warc-record-id"] and (h["warc-type"] == "revisit") == ("warc-profile" in h)


def record(i, payload):
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_behind_damage_are_read(pack, spark, tmp_path):
    # The damage is made up: one record loses bytes, another is overwritten, and the last is cut off.
    parts = [pack(record(i, bytes([65 + i]) * 5000)) for i in range(6)]
    parts[1] = parts[1][:-20]
    parts[3] = parts[3][:30] + b"\0" * 9 + parts[3][39:]
    parts[5] = parts[5][:-1]
    found = list(read_records(b"".join(parts)))
    ends = [0, *itertools.accumulate(map(len, parts))]
    assert [(a, b, h is None) for a, b, h, _ in found] == [(ends[i], ends[i + 1], i in (1, 3, 5)) for i in range(6)]
    assert [x[3] for x in found if x[2]] == [bytes([65 + i]) * 5000 for i in (0, 2, 4)]
    (tmp_path / "x.warc").write_bytes(b"".join(parts))
    assert [r.record_type for r in read_archives(spark, str(tmp_path)).orderBy("start").collect()] == ["response", "gap"] * 3
    assert list(read_records(b"nothing here")) == [(0, 12, None, b"")]


def test_url_rules_and_learned_verdicts(spark):
    rows = [("https://A.Example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
            ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
            ("http://badexample.org/en/12#t", "badexample.org", "/en/12", "org/", "allow"),
            ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"), ("http://w.com/dex", "w.com", "/dex", None, "allow"),
            ("http://w.com?a=://b/c", "w.com", "", None, "allow"), ("no scheme.org/", "", "", None, "allow"),
            (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("://É.org/", "É.org", "/", "org/", "allow"),
            ("http://y.net/de/shop/1", "y.net", "/de/shop/1", None, "block")]
    learned = [(100 + i, f"http://h{i}.com/de/shop/{i}") for i in range(30)] + [(200 + i, f"http://k{i}.com/fr/{50 + i}") for i in range(40)]
    pages = spark.createDataFrame([*((i, r[0]) for i, r in enumerate(rows)), *learned], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 50), 0) for i in range(90)], LABELS)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, labels).collect()}
    assert len(got) == len(rows) + 70
    for i, row in enumerate(rows):
        assert got[i] == row[1:], row
    assert judge_urls(pages.limit(0), labels).collect() == []
    alone = judge_urls(pages.where(F.col("page_id") == 4).union(pages.where(F.col("page_id") == 4)), labels).collect()
    assert [r.verdict for r in alone] == ["allow", "allow"]


def test_long_common_paths_are_mined_as_one(spark):
    path = "/".join(f"part{i}" for i in range(40))
    urls = [f"http://a.com/{path}/{i}" for i in range(60)] + [f"http://b.net/x/{i}" for i in range(60, 90)] + ["http://c.net/part7/z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 60), 0) for i in range(90)], LABELS)
    got = {r.page_id: r.verdict for r in judge_urls(pages, labels, rules=[("example.org", "/", "allow")]).collect()}
    assert [got[i] for i in range(91)] == ["block"] * 60 + ["allow"] * 30 + ["block"]


def test_labels_and_not_host_rules_teach_url_verdicts(spark):
    # All Spanish pages that a rule decides are blocked, but most labelled Spanish documents are good.
    urls = [f"http://example.org/es/{i}" for i in range(20)] + [f"http://a.net/es/{i}.html" for i in range(20, 60)] \
        + [f"http://b.net/it/{i}/?page=7" for i in range(60, 90)] + ["http://c.net/es/900", "http://c.net/it/901"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = [(i, 1, 0) for i in range(60)] + [(i, 1, 1) for i in range(60, 75)] + [(i, 0, None) for i in range(75, 90)]
    got = {r.page_id: r.verdict for r in judge_urls(
        pages, spark.createDataFrame([*labels, (61, 1, 0), (7, None, None)], LABELS)).collect()}
    assert [got[i] for i in range(92)] == ["block"] * 20 + ["allow"] * 40 + ["block"] * 30 + ["allow", "block"]


def test_cut_costs_least():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(1, 8)
        scores = [rng.randint(-5, 5) for _ in range(n)]
        ties = [(*rng.sample(range(n), 2), rng.randint(0, 4)) for _ in range(2 * n if n > 1 else 0)]

        def cost(sides):
            return sum(abs(s) for s, side in zip(scores, sides) if s and (s > 0) != side) \
                + sum(w for a, b, w in ties if sides[a] != sides[b])

        assert cost(content_side(scores, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<div class="main-menu"><a href=a>Home</a> <a href=b>News</a></div><div id=cookie-notice>We use cookies on this site.</div>
<article><h1>A  title</h1><p>First &amp; foremost,<br>a paragraph <b>with<p>an unclosed one. <!-- <p>no --><p>Short.</p>
<div class="ad">Buy this!</div><ul><li>one<li>two</ul></article><section class="comments"><p>Nice to read, thank you all.</p>
</section><form>Mail</form><footer>&copy; us</footer>"""


def test_main_text(spark):
    want = "A title\n\nFirst & foremost, a paragraph with\n\nan unclosed one.\n\nShort.\n\none\n\ntwo"
    assert main_text(PAGE) == want
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<" * 9999), (5, "u", "<p x='" * 9999)]
    got = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert [tuple(r) for r in got[:4]] == [(1, "u", want, len(want))] * 2 + [(2, None, "", 0), (3, "u", "", 0)]
    assert all(r.n_chars == len(r.text) for r in got)


TEXT = "A paragraph of some length that tells the reader about the matter, as articles do. " * 2


@pytest.mark.parametrize("start, end", [
    ("<form id=aspnetForm><div>", "</div></form>"), ("<form><article>", "</article></form>"),
    ("<div class='page has-sidebar'>", "</div>"), ("<div class='no-sidebar'><main>", "</main></div>"),
    ("<article class='post nav-open'>", "</article>"), ("<article class='post category-social-media'>", "</article>"),
    ("<article class='post tag-comments tag-banner'>", "</article>"), ("<article class='widget share'>", "</article>"), ("<div class='widget'><article>", "</article></div>"),
    ("<div class='comments'><main>", "</main></div>")])
def test_wrappers_do_not_hide_the_text(start, end):
    page = f"<body><nav><a>Home</a></nav>{start}<h1>Title</h1><p>{TEXT}</p><p>{TEXT}</p><footer>{TEXT}</footer>{end}</body>"
    assert main_text(page) == f"Title\n\n{TEXT.strip()}\n\n{TEXT.strip()}"


@pytest.mark.parametrize("other", [
    f"<form><div class=content><p>{TEXT}</p></div></form>", f"<div class=comments><article><p>{TEXT}</p></article></div>",
    f"<div class=sidebar><p>{TEXT}</p></div>", f"<aside><article><p>{TEXT}</p></article></aside>",
    f"<article class='comment depth-1'><p>{TEXT}</p></article>"])
def test_forms_and_comments_beside_the_text_go(other):
    assert main_text(f"<article><p>{TEXT}</p><p>{TEXT}</p></article>{other}") == f"{TEXT.strip()}\n\n{TEXT.strip()}"


def test_main_text_without_article_markup():
    text = "A paragraph of some length that tells the reader about the matter, as articles do. " * 2
    page = f"<div><a>x</a> <a>y</a></div><div><h2>Title</h2><p>{text}</p><p>So.</p><p>{text}</p></div><div><a>next</a></div>"
    assert main_text(page) == f"Title\n\n{text.strip()}\n\nSo.\n\n{text.strip()}"


def test_classifier_learns_from_declared_blocks(spark):
    # Made-up pages: here lines in links are articles and plain sentences are menus, against the prior.
    link, plain = "<a href=x>Some words that lead on</a>", "Some words that end with a full stop."
    odd = "".join(f"<article><p>{link}</p></article><nav><p>{plain}</p></nav>" for _ in range(300))
    pages = spark.createDataFrame([(i, "u", odd + f"<!-- {i} -->") for i in range(9)] + [(9, "u", None)], PAGES)
    weights = train_classifier(pages)
    unmarked = f"<div><div><p>{plain}</p><p>{plain}</p></div><hr><div><p>{link}</p><p>{link}</p></div></div>"
    assert main_text(unmarked, weights) == "\n\n".join(["Some words that lead on"] * 2)
    assert train_classifier(pages.repartition(7)) == weights
    assert train_classifier(pages.limit(0)) == tuple(PRIOR.values())
