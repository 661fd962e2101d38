import gzip
import io
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import PythonException

from gridledger import files
from gridledger.llm import queries
from gridledger.llm.warc import read_warc, write_warc
from gridledger.llm.warc_records import parse_records, serialize_record
from tests.llm.corpora import assert_matches_sql, prose, table

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_SIZE_LIMITS = {"shard_bytes": 100_000, "file_bytes": 15_000}


def make_site_pages(count: int = 300) -> list[tuple]:
    """Build synthetic pages, a third of which share the same payload."""
    return [
        (n * n, f"https://site.test/{n}", prose(n if n % 3 else 0, 150))
        for n in range(count)
    ]


def read_archive_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def written(tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "odd name #1"
    return folder, sorted(
        write_warc(
            table(PAGE_SCHEMA, make_site_pages()), folder, **SMALL_SIZE_LIMITS
        ).collect()
    )


def test_serialized_record_follows_warc_format():
    member = serialize_record(
        7, "http://a.test/", "é".encode(), "2020-01-02T03:04:05Z", None, 0
    )
    header, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest.removesuffix(b"\r\n\r\n")
    assert version == "WARC/1.1" and fields["WARC-Date"] == "2020-01-02T03:04:05Z"
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\né".encode()
    )
    assert int(fields["Content-Length"]) == len(block) == len(rest) - 4
    for field, data in {
        "WARC-Block-Digest": block,
        "WARC-Payload-Digest": "é".encode(),
    }.items():
        assert fields[field] == "sha1:" + b32encode(sha1(data).digest()).decode()


def test_pages_round_trip_through_response_and_revisit_records(spark, written):
    records = read_warc(spark, written[0]).collect()
    payloads = {row.record_id: row.payload for row in records}
    restored = [
        (r.page_id, r.url, payloads[r.refers_to or r.record_id].decode())
        for r in records
    ]
    assert sorted(restored) == make_site_pages()
    assert sum(row.record_type == "revisit" for row in records) == 99


def test_files_are_in_id_order_rolled_by_size_and_listed_in_the_manifest(written):
    folder, manifest = written
    contents, all_ids = read_archive_bytes(folder), []
    assert {path.name for path in folder.iterdir()} == {
        "manifest",
        *(row.file for row in manifest),
    }
    last_by_shard = {row.file[:5]: row.file for row in manifest}
    assert 3 < len(last_by_shard) < len(manifest)
    for row in manifest:
        data = contents[row.file]
        ids = [record[2] for record in parse_records(io.BytesIO(gzip.decompress(data)))]
        assert row[1:] == (
            len(ids),
            len(data),
            sha256(data).hexdigest(),
            ids[0],
            ids[-1],
        )
        assert len(data) < 16_500 and (
            len(data) >= 15_000 or row.file in last_by_shard.values()
        )
        all_ids += ids
    assert all_ids == [page[0] for page in make_site_pages()]


def test_failed_commit_leaves_no_manifest_and_rerun_is_byte_identical(
    spark, written, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail)
        write_warc(
            table(PAGE_SCHEMA, make_site_pages()).repartition(7),
            tmp_path,
            **SMALL_SIZE_LIMITS,
        )
    assert not (tmp_path / "manifest").exists()
    manifest = write_warc(
        table(PAGE_SCHEMA, make_site_pages()[::-1]).repartition(3),
        tmp_path,
        **SMALL_SIZE_LIMITS,
    )
    assert sorted(manifest.collect()) == written[1] and read_archive_bytes(
        tmp_path
    ) == read_archive_bytes(written[0])
    with pytest.raises(FileExistsError):
        write_warc(table(PAGE_SCHEMA, []), tmp_path)


def test_handles_nulls_duplicates_large_payloads_and_conflicting_columns(
    spark, tmp_path
):
    # The second page's synthetic payload mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    large_payload = "é" * 3_000_000
    rows = [
        (None, None, None),
        (1, "http://a.test/é b\r\nX: y", fake_boundary),
        (2, "", large_payload),
    ]
    rows += [(3, "http://c.test/", large_payload)] * 2
    pages = table(
        f"{PAGE_SCHEMA}, id string, payload int", [(*row, "x", 1) for row in rows]
    )
    write_warc(pages, tmp_path)
    records = read_warc(spark, tmp_path).collect()
    assert [(row.page_id, row.url, row.payload) for row in records] == [
        (None, "about:blank", b""),
        (1, "http://a.test/%C3%A9%20b%0D%0AX:%20y", fake_boundary.encode()),
        (2, "about:blank", None),
        *[(3, "http://c.test/", large_payload.encode())] * 2,
    ]
    assert records[2].refers_to == records[3].record_id != records[4].record_id


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(table(PAGE_SCHEMA, []), tmp_path).isEmpty()
    assert read_warc(spark, tmp_path).isEmpty()


def test_detects_corrupt_and_missing_records(spark, tmp_path):
    write_warc(table(PAGE_SCHEMA, [(1, None, "original")]), tmp_path)
    [path] = tmp_path.glob("*.warc.gz")
    # The archive is corrupted on purpose.
    corrupted = gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
    for data, message in (corrupted, "damaged"), (b"", "manifest lists 1"):
        path.write_bytes(gzip.compress(data))
        with pytest.raises(PythonException, match=message):
            read_warc(spark, tmp_path).collect()


def test_archived_pages_matches_reference_sql(data_root, tmp_path):
    payloads = [None, "", "a" * 999, "a" * 1000, "é" * 500, "é" * 499] * 3
    pages = table(PAGE_SCHEMA, [(-i, None, html) for i, html in enumerate(payloads)])
    pyarrow.parquet.write_table(pages.toArrow(), tmp_path / "pages.parquet")
    for folder in tmp_path, data_root / "sf0.01":
        assert_matches_sql(queries.archived_pages, folder, "pages")


def test_files_roll_over_at_default_size_limits(spark, tmp_path):
    noise = "array_join(transform(sequence(1, 1000), n -> sha2(string(id * 1000 + n), 512)), '')"
    pages = spark.range(160).selectExpr(
        "id AS page_id", "'' AS url", f"{noise} AS html"
    )
    names = sorted(
        row.file[:11] for row in write_warc(pages, tmp_path / "archive").collect()
    )
    assert names == ["00000-00000", "00000-00001"]


def test_resolves_every_revisit_of_a_heavily_duplicated_payload(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", "x" * 1000 + str(n % 4 == 0 and n))
        for n in range(1200)
    ]
    table("page_id long, url string, html string", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = (
        queries.archived_pages(spark, str(tmp_path))
        .select("page_id", "refers_to")
        .collect()
    )
    assert sorted(actual) == [
        (n, 1199 if n % 4 and n < 1199 else None) for n in range(1200)
    ]
