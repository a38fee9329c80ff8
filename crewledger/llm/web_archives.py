"""Write and read deduplicated WARC archives, and resolve their revisit records.

Among captures with the same payload, one is stored as a response and the rest as revisits that
refer to it. Only headers are shuffled by payload digest, with hot keys salted. Payloads are
shuffled once, by capture key, so duplicate payloads do not skew a single task.
"""

import datetime
import io
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger import filesystem
from crewledger.llm import corpus, files, warc_format
from crewledger.operators.skew import find_hot_keys, salted_join
from crewledger.workspace import materialize_and_count, release, scratch_folder

TARGET_FILE_BYTES = 1 << 30

RECORD_COLUMNS = """
    record_id string, record_type string, refers_to_id string, page_id long, url string,
    payload_digest string, payload_bytes long, payload binary
"""

_PAGE_ID_HEADER = "Page-ID"
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_HEADER = 512


def _plan_records(pages_df: DataFrame, min_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return each distinct ``capture`` with its ``copies`` count and ``payload`` or ``original``.

    Also return the materialised headers, which can be released once the records are written.
    """
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    page_id = col("page_id").cast("long").alias("page_id")
    capture = struct(page_id, "url", unhex(sha1(payload)).alias("sha1")).alias(
        "capture"
    )
    captures_df = pages_df.select(capture, payload.alias("payload"))

    headers_df, header_count = materialize_and_count(
        captures_df.where(octet_length("payload") >= min_bytes).select("capture"),
        "warc-headers",
    )
    digests_df = headers_df.select("capture", "capture.sha1")
    originals_df = digests_df.groupBy("sha1").agg(F.max("capture").alias("original"))
    hot_digests = find_hot_keys(digests_df, "sha1", row_count=header_count)
    revisits_df = (
        salted_join(digests_df.distinct(), originals_df, "sha1", hot=hot_digests)
        .where(col("capture") != col("original"))
        .drop("sha1")
    )
    deduplicated_df = captures_df.groupBy("capture").agg(
        count("*").alias("copies"), first("payload").alias("payload")
    )
    planned_df = deduplicated_df.join(revisits_df, "capture", "left").select(
        "capture",
        "copies",
        "original",
        octet_length("payload").alias("size"),
        when(col("original").isNull(), col("payload")).alias("payload"),
    )
    return planned_df, headers_df


def _serialize_capture(
    row: dict, archive_id: uuid.UUID, date: str, min_bytes: int
) -> Iterator[bytes]:
    def make_record_id(capture: dict, copy_index: int) -> str:
        return f"<{uuid.uuid5(archive_id, repr([*capture.values(), copy_index])).urn}>"

    capture = row["capture"]
    original = row["original"] or row["capture"]
    http_header = warc_format.build_http_header(row["size"])
    for copy_index in range(row["copies"]):
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": make_record_id(capture, copy_index),
            "WARC-Date": date,
            "WARC-Target-URI": warc_format.sanitize_target_uri(capture["url"]),
            "WARC-Payload-Digest": warc_format.format_digest(capture["sha1"]),
            _PAGE_ID_HEADER: capture["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if row["original"] or (copy_index and row["size"] >= min_bytes):
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": warc_format.REVISIT_PROFILE,
                "WARC-Truncated": "length",
                "WARC-Refers-To": make_record_id(original, 0),
                "WARC-Refers-To-Target-URI": warc_format.sanitize_target_uri(
                    original["url"]
                ),
                "WARC-Refers-To-Date": date,
            }
            yield warc_format.serialize_record(headers | revisit_headers, http_header)
        else:
            yield warc_format.serialize_record(headers, http_header + row["payload"])


def _serialize_warcinfo(filename: str, archive_id: uuid.UUID, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(archive_id, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fields = b"software: crewledger\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.serialize_record(headers, fields)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``payload``) row to a new ``folder``.

    Payloads of at least ``min_bytes`` are deduplicated: the row with the highest ``page_id``, then
    URL, becomes the response, and the rest become revisits, including duplicates of that row.
    Smaller payloads are always responses. Null payloads are treated as empty, null ids sort lowest,
    and other columns are ignored. Every record gets a new id and date. The Parquet ``_manifest``
    lists the files and is written last; an empty input produces only the manifest.
    """
    folder = filesystem.create_folder(pages_df.sparkSession, folder)
    archive_id = uuid.uuid4()
    date = f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (
            rec
            for row in rows
            for rec in _serialize_capture(row, archive_id, date, min_bytes)
        )
        for file_index, first_record in enumerate(records):
            filename = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            with files.creating(f"{folder}/{filename}") as stream:
                stream.write(_serialize_warcinfo(filename, archive_id, date))
                for record_count, record in enumerate(
                    itertools.chain([first_record], records), 1
                ):
                    stream.write(record)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [filename], "n_records": [record_count]})

    planned_df, headers_df = _plan_records(pages_df, min_bytes)
    manifest_df = planned_df.mapInArrow(write_files, "file string, n_records long")
    manifest_df.write.parquet(f"{folder}/_manifest")
    release(headers_df)


def _describe(headers: dict[str, str], block: bytes, with_payloads: bool) -> dict:
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    digest = headers.get("warc-payload-digest")
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "refers_to_id": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
    }
    if headers["warc-type"] == "response":
        payload = warc_format.extract_payload(headers, block)
        digest = warc_format.compute_digest(payload)
        record |= {
            "payload_bytes": len(payload),
            "payload": payload if with_payloads else None,
        }
    return record | {"payload_digest": digest and digest.removeprefix("sha1:")}


def _read_warc_records(path: str, with_payloads: bool) -> Iterator[dict]:
    with files.open_input_file(path) as file:
        stream = (
            pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file
        )
        try:
            for headers, block in warc_format.parse_records(
                io.BufferedReader(stream, 1 << 20)
            ):
                if headers.get("warc-type") in ("response", "revisit"):
                    yield _describe(headers, block, with_payloads)
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read the archive {path}: {error}") from error


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read responses and revisits from all ``.warc`` and ``.warc.gz`` files as ``RECORD_COLUMNS``.

    Files are streamed. A response's digest and size are computed from its payload; a revisit has
    only the digest from its header. A corrupt file fails the job with its path in the error.
    """
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for path in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for record in _read_warc_records(path, with_payloads):
                buffer.append(record)
                buffer_bytes += _BYTES_PER_HEADER + len(record.get("payload") or b"")
                if buffer_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.repartition_by_file(files_df.select("path")).mapInArrow(
        read_files, schema
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to its original to get the payload, size and page id (as ``refers_to``).

    The join key is the referenced record id, or the payload digest if there is no reference.
    Unmatched revisits are kept with nulls in these columns.
    """
    records_df, record_count = materialize_and_count(records_df, "warc-records")
    is_revisit = col("record_type") == "revisit"
    responses_df = records_df.where(~is_revisit)
    revisits_df = records_df.where(is_revisit).drop("payload_bytes", "payload")
    revisits_df = revisits_df.withColumn(
        "key", coalesce("refers_to_id", "payload_digest")
    )
    original = struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    originals_df = (
        responses_df.withColumn("key", explode(array("record_id", "payload_digest")))
        .join(revisits_df.select("key").distinct(), "key", "left_semi")
        .groupBy("key")
        .agg(F.max(original).alias("original"))
        .select("key", "original.*")
    )
    hot_keys = find_hot_keys(revisits_df, "key", row_count=record_count)
    resolved_df = salted_join(revisits_df, originals_df, "key", "left", hot_keys).drop(
        "key"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read back the record metadata."""
    folder = scratch_folder(spark, "archives")
    pages_df = corpus.load(spark, data_dir, "pages")
    write_archives(
        pages_df.select("page_id", "url", col("html").alias("payload")), folder
    )
    return resolve_revisits(read_archives(spark, folder, with_payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# Every five hex digits of a digest map to four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digits, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""
