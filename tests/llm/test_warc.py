import base64
import hashlib

import zstandard

from storehouse.llm.warc import parse_records, read_archives, record_index, write_archives

SCHEMA = "page_id long, url string, html string, path string"


def test_round_trip_revisits_and_index(spark, tmp_path):
    same = "<p>same é</p>"
    rows = [(1, "http://a/x y\r\nz", same), (2, None, same), (5, "http://b", same), (3, "http://c", "x\r\n\r\n" * 9000),
            (4, "u", None), (6, "u", ""), (None, "u", same), (None, "u", "alone"), (3, "http://c", "x\r\n\r\n" * 9000)]
    pages = spark.createDataFrame([(*r, "p") for r in rows], SCHEMA)
    for least, name in ((0, "all"), (5, "long")):
        folder = str(tmp_path / name)
        write_archives(pages, folder, least, frame_bytes=10_000, bundle_bytes=300)
        want = []
        for i, _, html in rows:
            data = (html or "").encode()
            top = max([p for p, _, h in rows if p is not None and (h or "").encode() == data], default=None)
            refers = top if len(data) >= least and top != i else None
            want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if refers is None else "revisit", refers, None if refers is not None else data))
        got = [(r.record_id and int(r.record_id), r.payload_bytes, r.payload_digest, r.record_type,
                r.refers_to and int(r.refers_to), r.payload and bytes(r.payload) or (b"" if r.record_type == "response" else None))
               for r in read_archives(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        index = record_index(spark, folder).collect()
        assert len(index) == len(rows)
        for place in index:
            with open(place.path.removeprefix("file:"), "rb") as file:
                file.seek(place.frame_start)
                frame = zstandard.decompress(file.read(place.frame_bytes))
            (head, _, _), = parse_records(frame[place.offset:place.offset + place.length])
            assert head["WARC-Record-ID"] == f"<urn:x-page:{place.record_id}>"
        for path in {place.path for place in index}:  # any Zstandard tool reads the whole file
            with open(path.removeprefix("file:"), "rb") as file, zstandard.ZstdDecompressor().stream_reader(
                    file, read_across_frames=True) as plain:
                assert plain.read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
