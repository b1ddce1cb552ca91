"""Archives that other programs wrote; the records are made up for the test."""

from gridspark.llm import warc


def _record(kind: str, block: bytes, **headers: str) -> bytes:
    head = [f"WARC-Type: {kind}", f"Content-Length: {len(block)}", *(f"{k.replace('_', '-')}: {v}" for k, v in headers.items())]
    return b"WARC/1.0\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_records_without_ids_digests_or_lengths(spark, tmp_path):
    page = "http://example.org/a"
    info, request = b"software: crawler\r\n", b"GET /a HTTP/1.1\r\nHost: example.org\r\n\r\n"
    http = dict(Content_Type="application/http; msgtype=response", WARC_Target_URI=page, WARC_Record_ID="<urn:uuid:0-1>")
    (tmp_path / "other.warc").write_bytes(
        _record("warcinfo", info, Content_Type="application/warc-fields", WARC_Record_ID="<urn:uuid:0-0>")
        + _record("request", request, **http | {"Content_Type": "application/http; msgtype=request"})
        + _record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n<p>caf\xc3\xa9</p>", **http)
        + _record("response", b"", **http)
        + _record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", WARC_Payload_Digest="sha1:ABC", **http))
    listed = str(tmp_path / "list")
    spark.createDataFrame([(str(tmp_path / "other.warc"),)], "path string").write.parquet(listed)
    rows = [tuple(r) for r in warc.read_archives(spark, listed).collect()]
    assert rows == [("warcinfo", None, None, None, len(info), None, info),
                    ("request", None, page, None, 0, None, b""),
                    ("response", None, page, None, 12, None, "<p>café</p>".encode()),
                    ("response", None, page, None, 0, None, b""),
                    ("revisit", None, page, "ABC", None, None, None)]
    found = warc.read_archives(spark, listed, payload=False).where("record_type = 'response'").collect()
    assert [(r.payload_bytes, r.payload) for r in found] == [(12, None), (0, None)]
