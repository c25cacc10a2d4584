"""Training data pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the table directory.
Every stage except the last preserves the schema of the `documents` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from poolgauge.llm.byte_bpe import ByteBpe
from poolgauge.llm.corpus import read_documents, get_tokenizer_path
from poolgauge.llm.expressions import text_or_empty
from poolgauge.llm.jaccard_join import drop_near_duplicates
from poolgauge.llm.line_dedup import drop_repeated_lines
from poolgauge.llm.mixing import explode_copies
from poolgauge.llm.quality import filter_by_quality
from poolgauge.llm.queries import RANK_FILE, standard_mix
from poolgauge.llm.steps import step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    text = col("text")
    unchanged = size("removed_lines") == 0
    deduped_df = drop_repeated_lines(_with_original(docs)).filter(
        unchanged | text.rlike(r"\S")
    )
    n_chars = when(unchanged, col("original.n_chars")).otherwise(length(text))
    cleaned = col("original").withField("text", text).withField("n_chars", n_chars)
    return deduped_df.select(cleaned.alias("cleaned")).select("cleaned.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original ID."""
    return explode_copies(standard_mix(_with_original(docs))).select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode to the original text."""
    tokenizer = ByteBpe(spark, get_tokenizer_path(RANK_FILE))
    return docs.withColumn("trip", tokenizer.round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        "trip.token_ids",
        size("trip.token_ids").cast("long").alias("n_tokens"),
        (col("trip.decoded") == text_or_empty().cast("binary")).alias(
            "round_trip_exact"
        ),
    )


def _with_original(docs: DataFrame) -> DataFrame:
    """Copy each row into an `original` struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", "source", struct("*").alias("original"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs, staged = read_documents(spark, sf_dir), None
    for _, stage in STAGES:
        previous = staged
        staged = step(stage(spark, docs, sf_dir))
        if previous:
            previous.release()
        docs = staged.rows
    return docs
