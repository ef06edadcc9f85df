import base64
import hashlib

from leadlens.llm import warc


def test_round_trip_and_revisits(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/ x\r\ny", "<p>é</p>"), (3, None, None), (4, "http://c/", "")]
    pages += [(5, "http://d/", "line\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://e/", "x" * 3_000_000)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(table.repartition(2), f"file://{scratch}/streams", min_bytes=1)
    archives = warc.split_members(spark, f"file://{scratch}/streams", f"file://{scratch}/archives")
    rows = {r.fields["WARC-Record-ID"]: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == len(pages)
    for key, _, html in pages:
        body = (html or "").encode()
        row = rows[f"<urn:page:{key}>"]
        assert row.fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.fields["WARC-Type"] == ("revisit" if key == 2 else "response")
        assert bytes(row.payload) == (b"" if key == 2 else body)
    assert rows["<urn:page:2>"].fields["WARC-Refers-To"] == "<urn:page:1>"
    assert rows["<urn:page:2>"].fields["WARC-Target-URI"] == "http://b/%20x%0A%0Ay"


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(none, f"file://{scratch}/streams")
    assert warc.read_archives(warc.split_members(spark, f"file://{scratch}/streams", f"file://{scratch}/archives")).count() == 0
