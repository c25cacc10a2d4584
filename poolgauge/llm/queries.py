"""Named corpus queries. Each takes a SparkSession and a data directory and scans its tables fully.

The adjacent `.sql` files are DuckDB reference queries for the results that SQL can express.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from poolgauge.llm.byte_bpe import ByteBpe
from poolgauge.llm.corpus import (
    read_documents,
    read_labels,
    read_pages,
    get_tokenizer_path,
)
from poolgauge.llm.expressions import text_or_empty
from poolgauge.llm.jaccard_join import cluster_near_duplicates
from poolgauge.llm.line_dedup import drop_repeated_lines
from poolgauge.llm.mixing import Source, mix_sources
from poolgauge.llm.quality import evaluate_quality
from poolgauge.llm.token_counts import TokenCounter
from poolgauge.llm.token_shards import read_token_shards, write_token_shards
from poolgauge.llm.toxicity import train_toxicity
from poolgauge.llm.warc import index_pages, read_warc, write_warc
from poolgauge.sources.scratch import create_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048

# The mix targets 1.5x the corpus word count, with at most two copies of any document.
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2
MIX_WEIGHTS = (5, 2, 1)

# Number of hash folds. One fold is held out from training.
FOLDS = 5


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster (Jaccard >= 75%)."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are at least 75% similar to an earlier line in the corpus."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    bpe = ByteBpe(spark, get_tokenizer_path(RANK_FILE))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", bpe.round_trip("text").alias("trip")
    )
    token_ids = col("trip.token_ids")
    return encoded.select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives with revisit records, then read back and index them."""
    warc_dir = create_scratch_folder(spark, "warc")
    write_warc(read_pages(spark, data_dir), warc_dir)
    return index_pages(read_warc(spark, warc_dir)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    mixed = standard_mix(read_documents(spark, data_dir))
    output_cols = ["size", "source_size", "target", "taken", "source", "rate", "copies"]
    return mixed.select("doc_id", *output_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language/source rules."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the 2048-token context window."""
    counter = TokenCounter(spark, get_tokenizer_path("word_bpe_49k.json"))
    counts = read_documents(spark, data_dir).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    documents = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = train_toxicity(documents, read_labels(spark, data_dir).filter(~is_held_out))
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", is_held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ID shards, then read them back and summarize each document."""
    shard_dir = create_scratch_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    write_token_shards(
        read_documents(spark, data_dir), shard_dir, tokenizer_path, end_id=0
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_bytes").alias("ids_crc32")
    )


def standard_mix(documents: DataFrame) -> DataFrame:
    """Mix the sources, assigning the weights 5, 2, 1 round-robin in source name order."""

    def assign_weights(sources: list[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(MIX_WEIGHTS)))

    return mix_sources(documents, assign_weights, MIX_BUDGET, MIX_MAX_COPIES)
