"""Visible text of web pages, and pages in archives, over small pages made up here."""

import gzip
import hashlib

import pytest

from obsflow.llm import html_text, warc


@pytest.mark.parametrize("html, text", [
    ("<form>Name <input value=Ann><input type=hidden value=no><textarea>two\nlines</textarea></form>", "Name Ann\n\ntwo\nlines"),
    ("<select><option>red<option>blue</select>", "red\nblue"),
    ("<head><title>t</title>shown<p>more", "shown\n\nmore"),
    ("<p>a <svg width=1 /> b", "a b"),
    ("<p>a <svg><path d=x /><g/></svg> b", "a b"),
    ("<div/>in a block", "in a block"),
])
def test_all_visible_text(html, text):
    assert html_text.page_text(html)[1] == text


@pytest.mark.parametrize("rows, lines", [
    ("<tr><td colspan=2>both<td>c<tr><td>a<td>b<td>d", ["both  c", "a  b  d"]),
    ("<tr><td colspan=2>a long heading<td>c<tr><td>a<td>b<td>d", ["a long heading  c", "a  b            d"]),
    ("<tr><td rowspan=2>tall<td>x<tr><td>y<tr><td>z", ["tall  x", "      y", "z"]),
    ("<tr><td>k<td>v<tr><td>" + "w" * 50 + "<td>u<tr><td>key<td>t", ["k    v", "w" * 50, "     u", "key  t"]),
    ("<tr><td colspan=x>a<td rowspan=0>b<tr><td colspan=99999>c", ["a  b", "c"]),
])
def test_table_columns(rows, lines):
    assert html_text.page_text(f"<table>{rows}</table>")[1].split("\n") == lines


def test_archived_payloads_are_read_back(spark, scratch_dir):
    big = "é <b>text</b>\r\n\r\n" * 100
    rows = [(1, "http://a", big), (2, "http://b", big), (None, "http://c", big), (None, None, "small"), (4, "u", None),
            (5, "u", "long text " * 2_000_000)]
    path = f"{scratch_dir}/pages"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2), path, "2024-01-01T00:00:00Z")
    got = warc.read_archives(spark, path, with_payload=True).collect()
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in got) == sorted((i or 0, (t or "").encode()) for i, _, t in rows)
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(1, 2), (None, 2)}
    assert all(r.payload_digest == hashlib.sha1(r.payload).hexdigest() for r in got)
    # Any gzip reader sees the records one after the other.
    files = spark.read.format("binaryFile").load(path).collect()
    assert sum(gzip.decompress(f.content).count(b"WARC/1.1\r\n") for f in files) == len(rows)


def test_changed_payload_has_another_digest():
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <r>\r\nWARC-Target-URI: u\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    block = b"HTTP/1.1 200 OK\r\n\r\ndamaged"
    record = head % (hashlib.sha1(b"as it was").hexdigest().encode(), len(block)) + block + b"\r\n\r\n"
    member = warc.compress(record)[len(warc.GZIP) :]
    assert warc.parse(member)[4:6] == (hashlib.sha1(b"damaged").hexdigest(), 7)
    assert warc.parse(b"\xff" * 40) is None
