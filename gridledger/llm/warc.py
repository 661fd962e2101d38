"""Read and write sharded WARC archives, with byte-for-byte reproducible output.

Pages are range-partitioned by id into shards of roughly equal byte size and sorted within each
shard; this is the only shuffle of the payloads. A task writes each file under a temporary name, then
renames it by shard, part and content hash once complete, so task retries are idempotent. The
manifest is committed last with a single rename, and readers use only the files it lists.

Executors access the folder through PyArrow, which supports shared mounts, HDFS and object stores.
"""

import gzip
import io
import math
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import files
from gridledger.llm.frames import compute_range_bounds, range_partition_id
from gridledger.llm.tasks import map_rows
from gridledger.llm.warc_records import RECORD_SCHEMA, parse_records, serialize_record
from gridledger.operators.groups import join_group_values
from gridledger.scratch import materialize, scratch_scope

MANIFEST_FOLDER = "manifest"
MANIFEST_SCHEMA = (
    "file string, records long, bytes long, sha256 string, first_id long, last_id long"
)
HEADER_BYTES = 500


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    shard_bytes: int = 48 << 20,
    file_bytes: int = 8 << 20,
) -> DataFrame:
    """Archive ``pages (page_id, url, html)``, captured at ``date``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the rest become revisit records. Each shard holds about
    ``shard_bytes`` of records and rolls over to a new file at ``file_bytes`` of compressed output.
    Each shard is one task, so raise both sizes for multi-terabyte inputs. A folder that already has
    a manifest raises ``FileExistsError``; a partial archive left by a failed run is completed.

    Null HTML becomes an empty payload, and long payloads are not truncated. Null or empty URLs
    become ``about:blank``, and whitespace and non-ASCII characters in URLs are percent-encoded.
    Null ids sort first. Duplicate rows each get a unique record id, and are all responses if they
    have the largest page id. Empty input yields an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, str(folder))
    if files.exists(spark, f"{folder}/{MANIFEST_FOLDER}"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload_expr = "coalesce(binary(html), X'')"
    rows = pages.selectExpr(
        "bigint(page_id) AS id",
        f"xxhash64({payload_expr}) AS variant",
        "url",
        f"{payload_expr} AS payload",
    )
    temp_path = f"{folder}/_{MANIFEST_FOLDER}-{uuid4().hex}"
    with scratch_scope(spark):
        metadata = materialize(
            rows.selectExpr(
                "id", "variant", "length(payload) size", "sha2(payload, 256) digest"
            )
        )
        bounds = _compute_shard_bounds(metadata, shard_bytes)
        sharded = _partition_into_shards(
            rows, _find_revisits(metadata, min_revisit_bytes), bounds
        )
        manifest = map_rows(
            sharded, partial(_write_shards, folder, date, file_bytes), MANIFEST_SCHEMA
        )
        manifest.write.json(temp_path)
    files.move(spark, temp_path, f"{folder}/{MANIFEST_FOLDER}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a completed archive. File names sort in page id order."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST_FOLDER}")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream an archive's records with one task per file. Corrupt or missing data fails the job."""
    listed = read_manifest(spark, folder).select("file", "records")
    read_partition = partial(_read_files, files.qualify_path(spark, str(folder)))
    return map_rows(
        listed.repartition(max(listed.count(), 1)), read_partition, RECORD_SCHEMA
    )


def _compute_shard_bounds(metadata: DataFrame, shard_bytes: int) -> list[int]:
    record_bytes = F.col("size") + HEADER_BYTES
    total_bytes = metadata.agg(F.sum(record_bytes)).first()[0] or 1
    return compute_range_bounds(
        metadata, "id", record_bytes / total_bytes, math.ceil(total_bytes / shard_bytes)
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    candidates = metadata.filter(F.col("size") >= min_bytes)
    digest_stats = candidates.groupBy("digest").agg(
        F.max("id").alias("original"), F.count("*").alias("n")
    )
    duplicates = join_group_values(candidates, digest_stats.filter("n > 1"), ["digest"])
    return duplicates.filter("NOT id <=> original").select("id", "variant", "original")


def _partition_into_shards(
    rows: DataFrame, revisits: DataFrame, bounds: list[int]
) -> DataFrame:
    """Partition pages into sorted shards. Revisit markers are unioned in to avoid a join."""
    return (
        rows.unionByName(revisits, allowMissingColumns=True)
        .withColumn("shard", range_partition_id("id", bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .withColumn(
            "original", F.expr("max(original) OVER (PARTITION BY shard, id, variant)")
        )
        .filter("payload IS NOT NULL")
        .sortWithinPartitions("shard", "id", "variant", "url")
        .select("shard", "id", "variant", "url", "payload", "original")
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://"), safe="/:@"))


def _write_shards(
    folder: str, date: str, file_bytes: int, rows: Iterator
) -> Iterator[tuple]:
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    for shard, pages in groupby(rows, itemgetter(0)):
        records = (
            (
                page_id,
                serialize_record(page_id, url, payload, date, original_id, copy_index),
            )
            for (page_id, _), duplicates in groupby(pages, itemgetter(1, 2))
            for copy_index, (*_, url, payload, original_id) in enumerate(duplicates)
        )
        for part, first_record in enumerate(records):
            stem = f"{shard:05d}-{part:05d}"
            yield _write_file(
                fs, root, stem, chain([first_record], records), file_bytes
            )


def _write_file(
    fs: FileSystem, root: str, stem: str, records: Iterator, target_bytes: int
) -> tuple:
    """Write records until the file reaches ``target_bytes``, and return its manifest row."""
    temp_path = f"{root}/_{stem}-{uuid4().hex}.open"
    digest, count, size = sha256(), 0, 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for last_id, member in records:
            if not count:
                first_id = last_id
            stream.write(member)
            digest.update(member)
            count, size = count + 1, size + len(member)
            if size >= target_bytes:
                break
    name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{root}/{name}")
    return name, count, size, digest.hexdigest(), first_id, last_id


def _read_files(folder: str, listed: Iterator) -> Iterator[tuple]:
    fs, root = _resolve_filesystem(folder)
    for name, expected_count in listed:
        with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
            count = 0
            for record in parse_records(
                gzip.GzipFile(fileobj=io.BufferedReader(stream))
            ):
                count += 1
                yield record
        if count != expected_count:
            raise ValueError(
                f"{name} has {count} records, but the manifest lists {expected_count}"
            )
