"""Write web pages as WARC archives, and read archives back even if they are corrupt."""

import io
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from poolgauge.llm.expressions import text_or_empty
from poolgauge.llm.steps import with_join_hint, step
from poolgauge.llm.task_files import open_file, write_files
from poolgauge.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    serialize_record,
    format_sha1_digest,
    recover_records,
)
from poolgauge.llm.workers import map_batches
from poolgauge.operators.skew import force_shuffle

log = logging.getLogger(__name__)

# Deduplicating smaller payloads saves little, since a revisit record is about as large.
MIN_REVISIT_BYTES = 1000

# The standard WARC profile for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Characters that would end a header field early, or make its end look like the start of a record.
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]|(?<=WARC)/(?=1\.[01]$)")

_BATCH_BYTES = 8 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is written as a response and the others as revisits of it. Only digests are shuffled to find
    duplicates. Each record is a separate gzip member and stores its id in the `Page-ID` field.
    Returns each `file` with its `n_records`.

    Null html becomes an empty payload, a null or empty url becomes `about:blank`, and control
    characters in a url are percent-encoded. A null id ranks lowest. Duplicate rows each get a
    record, and all rows tied for the highest id are responses. Empty input produces a folder with
    no archives.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha1("payload"))
    originals = step(
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    records = pages.join(
        with_join_hint(originals.rows, originals.count), "digest", "left"
    )
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(_write_archive, date=date, compress=compress)
    return write_files(
        records, folder, ".warc.gz" if compress else ".warc", write_fn, ["n_records"]
    )


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path`, streaming each through one task.

    Each row has a `file`, an `offset` and a `length`. A valid record has its `fields`, keyed by
    lowercase name, and its `payload` as stored. Bytes that fail validation are quarantined: they
    are logged and returned as a row with a `problem`. Later records are still recovered. Empty
    files produce no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_fn = partial(_read_archives, max_record_bytes=max_record_bytes)
    schema = from_arrow_schema(_ENTRY_SCHEMA).simpleString()
    return map_batches(reader.load(path).select("path"), read_fn, schema)


def index_pages(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit in `entries`, describing its full payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (SHA-1 in hex), `record_type`,
    `refers_to` and `url`. A revisit inherits the payload size and digest from the response it
    refers to; they are null if that response is missing.
    """
    fields = col("fields")
    records = step(
        entries.where(fields["warc-type"].isin("response", "revisit")).select(
            fields["page-id"].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            lit(None).cast("long").alias("refers_to"),
            fields["warc-target-uri"].alias("url"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
        )
    ).rows
    responses = records.where("record_type = 'response'")
    inherited_columns = ["payload_bytes", "payload_digest", "refers_to"]
    originals = responses.withColumn("refers_to", col("page_id"))
    originals = originals.select("response_id", *inherited_columns).dropDuplicates(
        ["response_id"]
    )
    revisits = records.where("record_type = 'revisit'").drop(*inherited_columns)
    revisits = revisits.join(force_shuffle(originals), "response_id", "left")
    return responses.unionByName(revisits).drop("response_id")


def _write_archive(
    batches: Iterator[pa.RecordBatch], file: pa.NativeFile, date: str, compress: bool
) -> tuple[int]:
    n_records = 0
    for batch in batches:
        for page in batch.to_pylist():
            file.write(serialize_record(*_build_page_record(page, date), compress))
        n_records += len(batch)
    return (n_records,)


def _build_page_record(
    page: dict[str, Any], date: str
) -> tuple[dict[str, object], bytes]:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            _percent_encode, page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["digest"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(page["payload"])
    )
    if page["original_id"] in (None, page["page_id"]):
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(page["original_id"]),
        "WARC-Truncated": "length",
    }
    return fields | revisit_fields, http_header


def _percent_encode(character: re.Match) -> str:
    return quote(character[0], safe="")


def _read_archives(
    listing: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in listing for uri in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(quote(uri, safe="/:@")), 1 << 20) as file:
            for entry in recover_records(file, max_record_bytes):
                row = {"file": uri, "offset": entry.offset, "length": entry.length}
                if isinstance(entry, Gap):
                    log.warning(
                        "%s: quarantined from offset %d, %d bytes: %s", uri, *entry
                    )
                    rows.append(row | {"problem": entry.problem})
                else:
                    rows.append(
                        row | {"fields": entry.fields, "payload": entry.payload}
                    )
                    buffered_bytes += len(entry.block) + sum(
                        map(len, entry.fields.values())
                    )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
