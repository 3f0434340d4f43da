"""Archives: round trip, revisits, and reading single records through the seek table."""

import hashlib

import pyarrow.fs
import zstandard

from placelens.llm import warc

PAGE = "<p>" + "é same content " * 20


def rows():
    plain = [(i, f"http://a.example/{i}", f"<p>page {i} " + "x" * (i * 37)) for i in range(300)]
    return [*plain, (900, "http://a.example/\r\nb", PAGE), (800, None, PAGE), (901, "u", PAGE), (902, "u", None),
            (903, "u", ""), (904, "u", "short"), (905, "u", "short"), (906, "u", "\r\n\r\n" + "y" * 3_000_000)]


def test_round_trip(spark, tmp_path):
    folder = str(tmp_path / "archive")
    pages = spark.createDataFrame([(*r, 1) for r in rows()], "page_id long, url string, html string, digest int")
    warc.write_archive(pages, folder)
    got = {r["page_id"]: r for r in warc.read_archive(spark, folder).collect()}
    assert len(got) == len(rows())
    for page_id, url, html in rows():
        payload, row = (html or "").encode(), got[page_id]
        revisit = html == PAGE and page_id != 800
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == (800 if revisit else None)
        assert row["payload"] == (None if revisit else payload)
        assert row["url"] == (url.replace("\r\n", "%0D%0A") if url else None)
    some = warc.read_archive(spark, folder, [7, 906]).collect()
    assert {r["page_id"] for r in some} == {7, 906}

    # A bundle is also an ordinary Zstandard file of WARC records.
    fs = pyarrow.fs.LocalFileSystem()
    bundles = fs.get_file_info(pyarrow.fs.FileSelector(f"{folder}/bundles"))
    records = 0
    for info in bundles:
        with fs.open_input_stream(info.path, compression=None) as f:
            with zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True) as r:
                records += r.read().count(b"WARC/1.1\r\n")
    assert records == len(rows())


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archive(spark, folder).collect() == []
