"""Round trip of pages through bundles; the pages are made up here."""

import hashlib

from sward.llm.warc_bundles import fetch_payloads, read_bundles, write_bundles


def test_round_trip(spark, scratch):
    long = "<p>é long page</p>" * 100
    pages = [(1, "http://a/ b\n", long, 1), (2, None, long, 1), (3, "http://c", "short", 1), (4, "http://d", "short", 1),
             (5, "http://e", None, 1), (6, "http://f", "", 1), (7, "http://g", "\r\n\r\nWARC/1.1\r\n" * 90_000, 1)]
    bundles = write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string, size long"),
                            f"{scratch}/bundles")
    found = {r.page_id: tuple(r)[1:5] for r in read_bundles(bundles).collect()}
    size = {i: len((html or "").encode()) for i, _, html, _ in pages}
    digest = {i: hashlib.sha1((html or "").encode()).hexdigest() for i, _, html, _ in pages}
    assert found == {i: (size[i], digest[i], "revisit" if i == 1 else "response", 2 if i == 1 else None) for i in size}
    wanted = spark.createDataFrame([(2,), (7,), (99,)], "page_id long")
    assert {r.page_id: len(r.payload) for r in fetch_payloads(bundles, wanted).collect()} == {2: size[2], 7: size[7]}
