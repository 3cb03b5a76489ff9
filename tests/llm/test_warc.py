from __future__ import annotations

import hashlib

from strata.llm.files import scratch_folder
from strata.llm.warc import Bundle, fetch, read_bundles, write_bundles


def test_round_trip_and_seek(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/1", long), (5, None, long), (3, "http://a /\n3", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", ""),
             (8, "u", "\r\n\r\nWARC/1.1\r\n" * 100), (None, "u", long), (9, "u", "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = write_bundles(table, scratch_folder(spark, "test"))
    got = {r.page_id: r for r in read_bundles(index).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        body, r = (html or "").encode(), got[None if i is None else str(i)]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        refers = "5" if html == long and i != 5 else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
    place = index.where("page_id = 8").first()
    assert fetch(place.path, place.frame, place.offset)["payload"].decode() == pages[7][2]
    bundle = Bundle(place.path)
    whole = b"".join(bundle.frame(i) for i in range(len(bundle.spans)))
    assert whole.count(b"WARC-Record-ID") == index.where(index.path == place.path).count()


def test_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_bundles(write_bundles(table, scratch_folder(spark, "test"))).count() == 0
