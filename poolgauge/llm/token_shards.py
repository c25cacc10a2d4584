"""Store a corpus as compressed token ids, with random access to individual documents.

A shard holds a range of documents in ascending `doc_id` order, each as one zstd frame of
little-endian ids (see `seekable_frames`). Its metadata holds the byte width of a token id and the
document ids. Decompressing all shards in file name order with any zstd tool yields the flat token
stream used for training.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract,
    xxhash64,
)

from poolgauge.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    iter_row_ranges,
    ragged_arange,
)
from poolgauge.llm.library_encoder import library_encoder
from poolgauge.llm.seekable_frames import FrameReader, FrameWriter
from poolgauge.llm.steps import MAX_BROADCAST_ROWS, estimate_num_partitions
from poolgauge.llm.task_files import (
    resolve_folder_uri,
    open_file,
    read_manifest,
    write_files,
)
from poolgauge.llm.workers import map_batches, map_column, broadcast_vocabulary

SHARD_TEXT_BYTES = 128 << 20

# Cap the shard count so the manifest can always be broadcast. Past the cap, shards grow in size.
MAX_SHARDS = MAX_BROADCAST_ROWS

_BATCH_BYTES = 4 << 20
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_bytes binary"


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    level: int = 1,
) -> DataFrame:
    """Encode each full text with a `tokenizers` file, append `end_id`, and write to a new `folder`.

    No special tokens are added. Returns the manifest: each `file` with its `first_id`, `last_id`,
    `n_documents` and `n_tokens`. A null or empty text is encoded as just `end_id`. Null ids sort
    last, rows sharing an id are ordered by a hash of their text, and duplicate rows are all
    written. Empty input produces a folder with no shards.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    num_shards = min(estimate_num_partitions(texts, shard_text_bytes), MAX_SHARDS)
    sorted_df = texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    definition = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    write_fn = partial(_write_shard, definition=definition, end_id=end_id, level=level)
    stat_columns = ["first_id", "last_id", "n_documents", "n_tokens"]
    return write_files(sorted_df, folder, ".tokens.zst", write_fn, stat_columns)


def read_token_shards(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose `doc_id` is in `requested_ids`.

    Returns `doc_id`, `start` (the total token count of all preceding documents), `n_tokens`, and
    `token_bytes` (the token ids as little-endian unsigned 32-bit integers). Only the frames of the
    requested documents are fetched and decompressed. Unknown and null ids in `requested_ids` match
    nothing, and duplicate ids count once. A frame checksum mismatch fails the job.
    """
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shards = read_manifest(spark, folder).withColumn(
        "start", F.sum("n_tokens").over(preceding_window)
    )
    shards = shards.fillna(0, "start")
    if requested_ids is None:
        requests = shards.select(
            "file", "start", lit(None).cast("long").alias("doc_id")
        )
    else:
        requests = _route_ids_to_shards(
            requested_ids, shards.filter("first_id IS NOT NULL")
        )
    num_partitions = max(shards.count(), 1)
    by_shard = requests.repartitionById(
        num_partitions, regexp_extract("file", r"\d+", 0).cast("int")
    )
    read_fn = partial(_read_shards, uri=resolve_folder_uri(spark, folder))
    return map_batches(
        by_shard.sortWithinPartitions("file", "doc_id"), read_fn, _DOCUMENTS_SCHEMA
    )


def _route_ids_to_shards(requested_ids: DataFrame, shards: DataFrame) -> DataFrame:
    """Match each requested id to every shard whose id range contains it, using binary search."""
    manifest = (
        shards.orderBy("file").select("file", "start", "first_id", "last_id").toArrow()
    )
    spark = shards.sparkSession
    id_ranges = spark.sparkContext.broadcast(
        [manifest[x].to_numpy() for x in ("first_id", "last_id")]
    )

    def find_shards(ids: pa.Array) -> Iterator[pa.Array]:
        first_ids, last_ids = id_ranges.value
        first_shard = last_ids.searchsorted(ids.to_numpy())
        yield ragged_arange(
            first_shard, first_ids.searchsorted(ids.to_numpy(), "right") - first_shard
        ).to_lists()

    indexed_shards = spark.createDataFrame(
        manifest.append_column("shard", [np.arange(len(manifest))])
    )
    ids = requested_ids.select(col("doc_id").cast("long")).dropna().distinct()
    routed_ids = ids.withColumn(
        "shard", explode(map_column("doc_id", find_shards, "array<long>"))
    )
    return routed_ids.join(broadcast(indexed_shards), "shard").select(
        "file", "start", "doc_id"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    file: pa.NativeFile,
    definition: Broadcast,
    end_id: int,
    level: int,
) -> tuple[int | None, int | None, int, int]:
    encoder = library_encoder(definition.value)
    writer = FrameWriter(file, level)
    token_dtype = np.dtype(
        "<u2" if max(encoder.greatest_id, end_id) < 1 << 16 else "<u4"
    )
    end_bytes = np.array([end_id], token_dtype).tobytes()
    doc_ids, n_documents, n_tokens = [], 0, 0
    for batch in batches:
        doc_ids.append(batch["doc_id"].drop_null().to_numpy())
        for encoded in encoder.encode(batch["text"]):
            for token_ids in Ragged(
                encoded.values.astype(token_dtype), encoded.offsets
            ):
                writer.append(token_ids.tobytes() + end_bytes)
            n_documents += len(encoded)
            n_tokens += len(encoded.values) + len(encoded)
    non_null_ids = np.concatenate(doc_ids)
    writer.finish(np.append(token_dtype.itemsize, non_null_ids).astype("<i8").tobytes())
    first_id, last_id = (
        non_null_ids[[0, -1]].tolist() if len(non_null_ids) else (None, None)
    )
    return first_id, last_id, n_documents, n_tokens


def _read_shards(
    requests: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Read the requested documents from each shard. A null `doc_id` requests the whole shard."""
    for batch in requests:
        by_shard = (
            pa.table(batch).group_by(["file", "start"]).aggregate([("doc_id", "list")])
        )
        for shard in by_shard.to_pylist():
            requested_ids = (
                None if shard["doc_id_list"] == [None] else shard["doc_id_list"]
            )
            with open_file(f"{uri}/{shard['file']}") as file:
                yield from _read_documents(
                    FrameReader(file), shard["start"], requested_ids
                )


def _read_documents(
    reader: FrameReader, shard_start: int, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    [token_width], non_null_ids = np.split(np.frombuffer(reader.note(), "<i8"), [1])
    starts = reader.plain_offsets[:-1] // token_width
    lengths = np.diff(starts)
    doc_ids = pa.concat_arrays(
        [pa.array(non_null_ids), pa.nulls(len(lengths) - len(non_null_ids), pa.int64())]
    )
    frame_indices = (
        np.arange(len(lengths))
        if requested_ids is None
        else np.flatnonzero(np.isin(non_null_ids, requested_ids))
    )
    frames = reader.read(frame_indices)
    for start, stop in iter_row_ranges(
        lengths_to_offsets(lengths[frame_indices] * 4), _BATCH_BYTES
    ):
        batch_indices = frame_indices[start:stop]
        token_ids = np.frombuffer(
            b"".join(islice(frames, len(batch_indices))), f"<u{token_width}"
        )
        token_bytes = Ragged(
            token_ids.astype("<u4"), lengths_to_offsets(lengths[batch_indices])
        ).to_binary()
        columns = [
            doc_ids.take(batch_indices),
            shard_start + starts[batch_indices],
            lengths[batch_indices],
            token_bytes,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_bytes"])
