import hashlib

import pytest

from textwatch.llm import warc


@pytest.mark.parametrize("file_bytes", [200, 10**6])
def test_pages_round_trip_the_same_each_time(spark, tmp_path, monkeypatch, file_bytes):
    monkeypatch.setattr(warc, "FILE_BYTES", file_bytes)
    monkeypatch.setattr(warc, "RANGE_BYTES", 300)
    html = {k: f"<p>page {k % 7}</p>" * (k % 5 + 1) for k in range(1, 60)} | {60: "", 61: None, 62: "é\r\n\r\nWARC/1.1"}
    pages = spark.createDataFrame([(k, f"http://x/{k}", h) for k, h in html.items()], "page_id long, url string, html string")
    manifests = [warc.write_archives(p, str(tmp_path / name)) for name, p in (("a", pages), ("b", pages.repartition(5)))]
    files = [sorted((r["file"], r["n_records"], r["sha256"]) for r in m.collect()) for m in manifests]
    assert files[0] == files[1] and len(files[0]) > 1 and not list((tmp_path / "a").glob(".*gz*"))
    rows = {r["page_id"]: r for r in warc.read_archives(manifests[0]).collect()}
    assert set(rows) == set(html)
    last = {h or "": k for k, h in sorted(html.items())}
    for k, h in html.items():
        row, first = rows[k], last[h or ""]
        assert row["payload_bytes"] == len((h or "").encode()) and row["payload_digest"] == warc.payload_digest((h or "").encode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == k else ("revisit", first))


def test_payloads_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "<p>é</p>"), (1, "u", "<p>é</p>"), (1, "u", "other")], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, str(tmp_path / "c"))
    assert sorted(r["record_type"] for r in warc.read_archives(manifest).collect()) == ["response", "response", "revisit"]
    with open(tmp_path / "c" / manifest.first()["file"], "rb") as file:
        blocks = [b for h, b in warc.read_records(file) if h["warc-type"] == "response"]
    assert {hashlib.sha1(b.split(b"\r\n\r\n", 1)[1]).hexdigest() for b in blocks} == {hashlib.sha1(x.encode()).hexdigest() for x in ("<p>é</p>", "other")}
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "d"))).count() == 0
