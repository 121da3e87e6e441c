"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files into DataFrames.

The first pass lists records with their digests. Spark groups them by digest to select the original of each
payload, then routes the resulting revisits to the task that converts their file. Payloads are never shuffled.
"""

from __future__ import annotations

import gzip
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tablewright.llm import archive_formats as formats
from tablewright.llm.corpus import temp_column_name
from tablewright.llm.task_files import (
    repartition_by_file,
    create_file,
    create_folder,
    open_file,
)
from tablewright.llm.tasks import (
    BATCH_BYTES,
    Columns,
    as_columns,
    iter_rows,
    batch_by_size,
    map_partitions,
)
from tablewright.operators.joins import lookup_join
from tablewright.sources.files import ParquetFolder
from tablewright.sources.scratch import ScratchSpace

# WARC profile URI for a revisit record that omits a payload identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps `read_warc` output columns to the WARC header fields they are copied from.
WARC_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

# Estimated size of a row for batching, excluding its HTTP headers and payload.
ROW_BYTES = 400


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file` URI of each file in a folder or matching a glob, without reading its content."""
    return spark.read.format("binaryFile").load(path).select(col("path").alias("file"))


def convert_arc_files(
    files_df: DataFrame,
    folder: str,
    min_revisit_bytes: int | None = 0,
    precedence: Column | None = None,
    gzip_level: int = 4,
    tolerate_damage: bool = False,
) -> DataFrame:
    """Convert each distinct, non-null ARC `file` (plain or gzipped) to a WARC file in the new `folder`.

    Version blocks become warcinfo records, HTTP exchanges become responses, and all others become resources.
    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated (None disables this):
    one is kept as the original and the rest become revisits. The original has the lowest `precedence`, an
    optional expression over `url`, `date` and `http_head`. Ties are broken by date, file and position, ascending.

    Returns `file`, `warc_file`, `records`, `revisits`, `skipped` and `damage` for each file. A record with an
    invalid header field is skipped using its declared length; if the length is unreliable, reading of that file
    stops. `damage` reports the first error of each kind. Unless `tolerate_damage` is set, any corruption raises
    `CorruptArchiveError` after all readable records have been converted and the report has been written.

    Empty payloads get no special handling, long payloads and URLs are not truncated, other input columns
    are ignored, and empty input produces an empty report.
    """
    spark = files_df.sparkSession
    folder = create_folder(spark, folder)
    with ScratchSpace(spark) as scratch:
        files_df = scratch.keep(files_df.select("file").dropna().distinct())
        file_count = files_df.count()
        work_df = files_df.withColumn("number", lit(-1).cast("long"))
        if min_revisit_bytes is not None:
            responses_df = _list_responses(
                repartition_by_file(files_df, file_count)
            ).filter(col("payload_bytes") >= min_revisit_bytes)
            ranked_df = responses_df.withColumn(
                "precedence", lit(0) if precedence is None else precedence
            )
            work_df = work_df.unionByName(
                _find_revisits(scratch.keep(ranked_df.drop("http_head"))),
                allowMissingColumns=True,
            )

        def convert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for file, rows in groupby(iter_rows(batches), itemgetter("file")):
                yield as_columns(
                    [
                        _convert_to_warc(
                            file,
                            (row for row in rows if row["number"] >= 0),
                            folder,
                            gzip_level,
                        )
                    ]
                )

        schema = "file string, warc_file string, records long, revisits long, skipped long, damage string"
        report_df = map_partitions(
            repartition_by_file(work_df, file_count).sortWithinPartitions(
                "file", "number"
            ),
            convert_partition,
            schema,
        )
        report_df = ParquetFolder.write(report_df, f"{folder}/report").read(spark)
    if not tolerate_damage and (
        corrupt_row := report_df.filter("damage IS NOT NULL").first()
    ):
        raise formats.CorruptArchiveError(
            f"{corrupt_row.file}: {corrupt_row.damage}; {folder}/report lists all damaged files"
        )
    return report_df


def read_warc(files_df: DataFrame) -> DataFrame:
    """Read each `file` as one row per record, with `WARC_COLUMNS`, `http_head` and `payload`. Fails on corruption."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            with open_file(row["file"]) as file:
                for fields, block in formats.read_warc(formats.open_decompressed(file)):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    http_head, payload = (
                        formats.split_http(block) if is_http else (b"", block)
                    )
                    header_values = {
                        column: fields.get(name)
                        for column, name in WARC_COLUMNS.items()
                    }
                    yield {
                        **row,
                        **header_values,
                        "http_head": http_head.decode("latin-1"),
                        "payload": payload,
                    }

    files_df = files_df.select("file").dropna()
    string_schema = ", ".join(
        f"{name} string" for name in ["file", *WARC_COLUMNS, "http_head"]
    )
    partitioned_df = repartition_by_file(files_df, files_df.count())
    return map_partitions(
        partitioned_df,
        lambda batches: _to_column_batches(iter_records(batches)),
        f"{string_schema}, payload binary",
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record that stores each record's payload.

    `records_df` needs `record_id`, `record_type` and `refers_to` from `read_warc`, and is scanned twice.
    Non-revisit records resolve to themselves. A revisit resolves to null if no record matches, or to the
    minimum struct if several do. All rows are preserved, and an existing `original` column is overwritten.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    record_struct = struct(*columns)
    join_key = temp_column_name()
    original_col = temp_column_name()
    originals_df = (
        records_df.filter(~is_revisit)
        .groupBy(col("record_id").alias(join_key))
        .agg(F.min(record_struct).alias(original_col))
    )
    # Join non-revisit records on their own IDs to avoid skew on a null join key.
    resolved_df = lookup_join(
        records_df.withColumn(join_key, coalesce("refers_to", "record_id")),
        originals_df,
        join_key,
    )
    return resolved_df.withColumn(
        "original", when(is_revisit, col(original_col)).otherwise(record_struct)
    ).drop(join_key, original_col)


class _ArcFileReader:
    """Enumerate an ARC file's readable records, generate their IDs, and collect read errors in `faults`."""

    def __init__(self, file_uri: str):
        self.address = file_uri
        self.identity = uuid.uuid5(uuid.NAMESPACE_URL, file_uri)
        self.skipped = 0
        self.faults: list[str] = []

    def __iter__(self) -> Iterator[tuple[int, formats.ArcRecord]]:
        with open_file(self.address) as file:
            try:
                yield from enumerate(
                    formats.read_arc(formats.open_decompressed(file), self._skip)
                )
            except (
                formats.CorruptArchiveError,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as error:
                self.faults.append(str(error))

    def _skip(self, error_message: str) -> None:
        self.skipped += 1
        self.faults = self.faults or [error_message]

    def record_id(self, record_index: int) -> str:
        """Derive an ID from the file URI and record index, so it is stable across both passes and task retries."""
        return f"<{uuid.uuid5(self.identity, str(record_index)).urn}>"


def _to_column_batches(rows: Iterator[dict]) -> Iterator[Columns]:
    def estimate_row_bytes(row: dict) -> int:
        return ROW_BYTES + len(row["http_head"]) + len(row.get("payload", b""))

    return map(as_columns, batch_by_size(rows, estimate_row_bytes, BATCH_BYTES))


def _list_responses(files_df: DataFrame) -> DataFrame:
    def iter_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            for record_index, record in _ArcFileReader(row["file"]):
                http_head, payload = formats.split_http(record.block)
                if http_head:
                    yield {
                        **row,
                        "number": record_index,
                        "url": record.url,
                        "date": record.date,
                        "http_head": http_head.decode("latin-1"),
                        "payload_bytes": len(payload),
                        # SHA-1 collisions exist on the web, so duplicates must also match on a second hash.
                        "content": formats.digest(payload)
                        + xxhash.xxh3_64_hexdigest(payload),
                    }

    schema = "file string, number long, url string, date string, http_head string, payload_bytes long, content string"
    return map_partitions(
        files_df, lambda batches: _to_column_batches(iter_responses(batches)), schema
    )


def _find_revisits(responses_df: DataFrame) -> DataFrame:
    """Return the `file` and `number` of each response with a duplicate payload, along with its `original`."""
    originals_df = (
        responses_df.groupBy("content")
        .agg(
            F.min(struct("precedence", "date", "file", "number", "url")).alias(
                "original"
            ),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .select("content", col("original").dropFields("precedence").alias("original"))
    )
    duplicates_df = lookup_join(
        responses_df.select("content", "file", "number"),
        originals_df,
        "content",
        "inner",
    )
    return duplicates_df.filter(
        "file != original.file OR number != original.number"
    ).drop("content")


def _convert_to_warc(
    file_uri: str, revisits: Iterator[dict], folder: str, gzip_level: int
) -> dict:
    """Stream an ARC file to WARC with one gzip member per record. `revisits` must be in record order."""
    reader = _ArcFileReader(file_uri)
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(file_uri))
    filename = f"{stem}-{reader.identity.hex[:16]}.warc.gz"
    report = {
        "file": file_uri,
        "warc_file": f"{folder}/{filename}",
        "records": 0,
        "revisits": 0,
    }
    revisit, warcinfo_id = next(revisits, None), None
    with create_file(report["warc_file"]) as output_file:
        for record_index, record in reader:
            original = None
            if revisit and revisit["number"] == record_index:
                original, revisit = revisit["original"], next(revisits, None)
            common_fields = {
                "WARC-Record-ID": reader.record_id(record_index),
                "WARC-Date": record.date,
            }
            if record.describes_file:
                warcinfo_id = common_fields["WARC-Record-ID"]
                fields, block = _build_file_header_record(record, filename)
            else:
                common_fields["WARC-Warcinfo-ID"] = warcinfo_id
                fields, block = _build_capture_record(record, original)
            output_file.write(
                gzip.compress(
                    formats.build_warc_record(common_fields | fields, block),
                    gzip_level,
                    mtime=0,
                )
            )
            report["records"] += 1
            report["revisits"] += original is not None
    return {
        **report,
        "skipped": reader.skipped,
        "damage": "; ".join(reader.faults) or None,
    }


def _build_file_header_record(
    record: formats.ArcRecord, filename: str
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": formats.escape(filename.encode()),
        "Content-Type": "text/plain",
    }
    return fields, record.block


def _build_capture_record(
    record: formats.ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    http_head, payload = formats.split_http(record.block)
    declared_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": (
            None if record.ip_address in ("-", "0", "0.0.0.0") else record.ip_address
        ),
        "WARC-Payload-Digest": formats.digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if http_head else declared_type
        ),
    }
    if not original:
        return fields, record.block
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _ArcFileReader(original["file"]).record_id(
            original["number"]
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return fields | revisit_fields, http_head
