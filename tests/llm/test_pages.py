"""Web-page operators, on pages made up for the tests."""

import base64
import hashlib
import io

import numpy as np
import pytest

from veilflow.llm import html_text, warc
from veilflow.session import new_run_dir

SCHEMA = "page_id long, url string, html string, payload string"
PROSE = "Some long paragraph of real prose, with several clauses and enough words to look like an article. " * 3


def page(i):
    return (f"<html><body><nav><ul><li><a href=/a>Home {i}</a></li><li><a href=/b>About</a></li></ul></nav>"
            f"<div class='ad'>Buy {i} now</div><article><h1>Title {i}</h1><p>{PROSE}{i} &amp; more</p><p>{PROSE}</p>"
            f"</article><footer>&copy; site {i}</footer></body></html>")


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://example.org/{i}", page(i), "kept") for i in range(200)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("split_bytes", [50, 1000, 32 << 20])
def test_archives_give_back_every_page(spark, split_bytes):
    htmls = {5: "same", 3: "same", 9: None, 7: "", 2: "é" * 70_000, 4: "\x1f\x8b\x08 not a member",
             6: np.random.default_rng(0).bytes(90_000).decode("latin-1")}
    rows = spark.createDataFrame([(k, "http://e.org/a b\r\n" if k % 2 else None, v, "x") for k, v in htmls.items()], SCHEMA)
    files = warc.write_warc(warc.mark_revisits(rows.coalesce(1)), new_run_dir(spark, "warc"))
    found = {r.page_id: r for r in warc.read_warc(files, split_bytes).collect()}
    assert sorted(found) == sorted(htmls)
    for k, html in htmls.items():
        body, row = (html or "").encode(), found[k]
        first = min(i for i, other in htmls.items() if (other or "") == (html or ""))
        assert (row.record_type, row.refers_to) == (("response", None) if first == k else ("revisit", first))
        assert row.payload_bytes == len(body) and (row.payload is None or bytes(row.payload) == body)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert warc.read_warc(files.limit(0)).count() == 0


def test_false_and_broken_members_are_skipped():
    good = [warc.encode_record(i, None, b"abc" * i, "00" * 20, None, "d") for i in range(3)]
    data = b"\x1f\x8b\x08junk" + good[0] + good[1][:-9] + good[2]
    found = [warc.parse_record(record)["page_id"] for _, record in warc.members(io.BytesIO(data), 0, len(data))]
    assert found == [0, 2]


@pytest.mark.parametrize("tag, rest", [
    ("<svg/>", "a b"), ("<svg class='x>y' />", "a b"), ("<math />", "a b"), ("<svg><path/>no</svg>", "a b"),
    ("<button-group>", "a b"), ("<video-player src=x></video-player>", "a b"), ("<button>no</button>", "a b"),
    ("<script/>", "a"), ("<SVG\n>", "a")])
def test_only_silent_elements_are_skipped(tag, rest):
    assert " ".join(n.text for n in html_text.parse(f"<p>a</p>{tag}<p>b</p>") if n.text) == rest


def test_long_pages_tell_the_place_of_each_paragraph():
    long = html_text.features(html_text.parse("<p>some words</p>" * 500))
    short = html_text.features(html_text.parse("<p>some words</p>" * 150))
    column = next(k for k in range(len(short[0])) if [row[k] for row in short[1::2]] == [*range(150)])
    assert [row[column] for row in long[1::2]] == [*range(500)]


def test_copies_of_a_page_are_not_chosen_all_together(spark, monkeypatch):
    nodes = []
    monkeypatch.setattr(html_text.BoostedTrees, "fit", lambda self, rows, labels: nodes.append(len(rows)))
    for k in range(4):
        copies = spark.createDataFrame([(i, "", page(k), "") for i in range(1000)], SCHEMA)
        html_text.fit_extractor(copies, max_pages=100)
    one = len(html_text.parse(page(0)))
    assert all(50 * one < n < 200 * one for n in nodes)


def test_main_text(spark, pages):
    model = html_text.fit_extractor(pages)
    for row in html_text.extract_text(pages, model).collect():
        i = row.page_id
        assert row.text == " ".join(f"Title {i} {PROSE}{i} & more {PROSE}".split())
    odd = [(1, None, None, ""), (2, None, "", ""), (3, None, "<p", ""), (4, None, page(1).replace("</article>", (
        f'<section class="comments"><p>First!</p><p>{PROSE[:90]}</p></section></article>')), "")]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert texts[1] == texts[2] == "" and "First!" not in texts[4] and texts[4].startswith("Title 1")
    assert html_text.extract_text(pages.limit(0), html_text.fit_extractor(pages.limit(0))).count() == 0
