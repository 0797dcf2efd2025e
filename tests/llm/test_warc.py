"""Archives read back record by record and page by page."""

from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard

from splitstat.llm import warc


@pytest.mark.parametrize("frame", [1 << 20, 700])
def test_pages_come_back(spark, monkeypatch, frame):
    monkeypatch.setattr(warc, "FRAME_BYTES", frame)
    pages = [(i, f"http://a.example/é {i}%20x?q=a%2Fb", f"<p>{i % 7}</p>\r\n\r\nWARC/1.1" * (i % 5), "x") for i in range(100)]
    pages += [(200, None, None, "x"), (201, "http://b.example", "y" * 5000, "x"), (None, "u", "only here", "x"), (None, "u", "y" * 5000, "x")]
    bundles = warc.write_bundles(spark.createDataFrame(pages[::-1], "page_id long, url string, html string, digest string"))
    found = warc.read_bundles(bundles).collect()
    first = {}
    for i, _, html, _ in pages:
        first.setdefault(html or "", i)
    expected = []
    for i, url, html, _ in pages:
        text = (html or "").encode()
        original = None if first[html or ""] == i else first[html or ""]
        expected.append((str(i), url, None if original is not None else html or "", len(text), b32encode(sha1(text).digest()).decode(),
                         "response" if original is None else "revisit", original))
    assert sorted(((str(r[0]), *r[1:]) for r in found), key=str) == sorted(expected, key=str)
    for b in bundles.collect():
        whole = b"".join(warc.unpack(b.data, f) for f in warc.seek_table(b.data))
        assert zstandard.ZstdDecompressor().stream_reader(b.data, read_across_frames=True).read() == whole
        for r in b.records:
            if r.page_id is not None and first[dict((p[0], p[2]) for p in pages)[r.page_id] or ""] == r.page_id:
                assert warc.read_page(b.data, r.frame, r.offset).decode() == (dict((p[0], p[2]) for p in pages)[r.page_id] or "")


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "a", "same"), (2, "b", "same"), (3, "c", "same, longer"), (4, "d", "same, longer")], "page_id int, url string, html string")
    found = {r.page_id: r.refers_to for r in warc.read_bundles(warc.write_bundles(pages, least_bytes=8)).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}
    assert warc.read_bundles(warc.write_bundles(pages.limit(0))).count() == 0
