"""Readers for corpus tables with explicit schemas, and path resolution for tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
LABELS = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents with their language and source."""
    return spark.read.schema(DOCUMENTS).parquet(f"{corpus_dir}/documents.parquet")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return spark.read.schema(PAGES).parquet(f"{corpus_dir}/pages.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS).parquet(f"{corpus_dir}/labels.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir` (default: the local `$TOKENIZER_DIR`)."""
    tokenizer_dir = (
        tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return f"{tokenizer_dir}/{name}"
