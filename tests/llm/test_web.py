"""Main text of invented pages, and archives written and read back."""

import base64
import hashlib

import zstandard

from riskweave.llm.main_text import main_text, read_page
from riskweave.llm.warc import DICTIONARY_FRAME, frames, read_archives, read_records, record, write_archives
from riskweave.session import scratch_path

SCHEMA = "page_id bigint, url string, html string, text int"


def test_structure_is_cut():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Cookies</div>
      <article><header><h1>Big &amp; bold</h1></header><p>One <b>two</b>
         three<br>four<p>Unclosed &lt;p&gt; &eacute;<script>var t = "</p>";</script>
        <div id="ad-7">Buy</div><form><input value="x>y">Send</form><ul><li>a<li>b</ul>
        <section class="comments"><p>Nice!</p></section></article>
      <aside>More</aside><footer>&copy;</footer></body></html>"""
    assert read_page(page).text() == "Big & bold\nOne two three four\nUnclosed <p> é\na\nb"


def test_site_templates_go_and_shared_passages_stay(table, prose):
    shared = prose(12)
    bodies = [[prose(30), *([shared] if i % 3 == 0 else []), prose(20)] for i in range(12)]
    page = lambda body: ("<body><div class='x1'><span>Home</span></div>" + "".join(f"<p>{p}</p>" for p in body)
                         + "<div class='x2'><p>All about us</p></div></body>")
    rows = [(i, f"https://User@A.example:8080/{i}", page(b), 0) for i, b in enumerate(bodies)]
    copies = [(100 + i, f"http://b.example/{i}", page(bodies[0]), 0) for i in range(9)]
    odd = [(200, None, None, 0), (201, "x", "", 0), (202, "http://a.example", "no markup &amp", 0), (203, "", "<p>a<p>" * 5000, 0)]
    got = {r.page_id: r.text for r in main_text(table(rows + copies + odd, SCHEMA)).collect()}
    assert all(got[i] == "\n".join(b) for i, b in enumerate(bodies))
    # One article in nine copies tells nothing about the site's template.
    assert all(got[100 + i] == "\n".join(["Home", *bodies[0], "All about us"]) for i in range(9))
    assert (got[200], got[201], got[202], got[203]) == ("", "", "no markup &", "\n".join("a" * 5000))
    assert main_text(table([], SCHEMA)).count() == 0


def test_archives_round_trip(spark, table, prose):
    html = [f"<p>{prose(30)}</p>" for _ in range(60)] + [None, "", "é" * 200_000, "line\r\n\r\nbreak\x00"]
    html += [html[0]] * 20
    rows = [(i, f"http://a.example/ {i}\r\nX: y", h, 0) for i, h in enumerate(html)]
    path = scratch_path(spark, "archives")
    write_archives(table(rows, SCHEMA), path, least_revisited=1)
    got = {int(r.record_id): r for r in read_archives(spark, path).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        payload, first = (text or "").encode(), html.index(text)
        r, revisit = got[i], i != first and bool(text)
        assert (r.record_type, r.refers_to) == (("revisit", str(first)) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload) and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.target_uri == f"http://a.example/%20{i}%0D%0AX:%20y"
    empty = scratch_path(spark, "archives")
    write_archives(table([], SCHEMA), empty)
    assert read_archives(spark, empty).count() == 0


def test_each_record_opens_by_itself(prose):
    records = [record(str(i), None, prose(200).encode(), None, "2030-01-01T00:00:00Z") for i in range(200)]
    first, *rest = frames(iter(records))
    assert first[:4] == DICTIONARY_FRAME
    words = zstandard.ZstdCompressionDict(first[8:])
    assert zstandard.ZstdDecompressor(dict_data=words).decompress(rest[150]) == records[150]
    assert sum(map(len, rest)) < sum(len(zstandard.ZstdCompressor().compress(r)) for r in records)
    assert len(list(read_records(first + b"".join(rest)))) == 200
