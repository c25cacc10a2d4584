"""Small synthetic test corpora and pure Python reference implementations."""

import random
import re
import string
from collections.abc import Iterable
from importlib import resources
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from poolgauge.llm.corpus import DOCUMENTS, get_tokenizer_path
from tests.rows import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\0",
    "It's 'S ''s a'll 're' İstanbul ΣΑΣ STRAẞE",
    "é é 日本語のテキスト 😀😀 ½ 12345 ٣",
    "a  b   c\n\n\nd \n e  f  　g\x1c\x85 h  ",
    "before<|endoftext|>after <|startoftext|>  <|ENDOFTEXT|> <|endoftext|≯ </w>",
    "﻿bom\r\nand\rreturns",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "size",
        "rate",
        "tokens",
        "line",
        "key",
        "rule",
        "count",
        "value",
        "group",
        "digest",
    ),
    *(
        "set_id",
        "text_key",
        "n_words",
        "kept",
        "component_id",
        "label",
        "payload",
        "draw",
    ),
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark: SparkSession, texts: Iterable, **columns: str) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, or from texts with IDs assigned from 0."""
    pairs = (
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    )
    return frame(
        spark, DOCUMENTS, [dict(doc_id=i, text=text, **columns) for i, text in pairs]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random synthetic words, each four to seven letters long."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    digits_to_letters = str.maketrans(string.digits, "aeioulmnrs")
    return " ".join(
        f"w{word_id:03}{'x' * (word_id % 3)}".translate(digits_to_letters)
        for word_id in word_ids
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with random words substituted, deleted or replaced by its first two words."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(99)}"], [], tokens[:2]]
        )
        tokens = tokens or ["none"]
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER_ASCII))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def is_jaccard_similar(left: set, right: set, percent: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def links(
    texts: list[str | None], percent: int = 75, width: int = 5
) -> set[tuple[int, int]]:
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(shingle_sets)), 2)
    return {
        (i, j)
        for i, j in pairs
        if is_jaccard_similar(shingle_sets[i], shingle_sets[j], percent)
    }


def components(n_nodes: int, edges: set[tuple[int, int]]) -> dict[int, int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return dict(enumerate(labels))


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a shuffled corpus for near-duplicate detection.

    It contains clusters near the similarity threshold, a chain of overlapping texts, one large
    cluster, texts with a shared passage, and edge cases.
    """
    borderline_clusters = [
        apply_random_edits(generate_text(n % 12, 12 + 15 * (n % 12)), n % 5, n)
        for n in range(120)
    ]
    chain = [
        " ".join(generate_text(100, 400).split()[start : start + 80])
        for start in range(0, 300, 10)
    ]
    large_cluster = [
        apply_random_edits(generate_text(101, 90), n % 4, n) for n in range(200)
    ]
    shared_passage_texts = [
        f"{generate_text(102, 60)} {generate_text(200 + n, 5 + n % 20)}"
        for n in range(60)
    ]
    texts = [
        *borderline_clusters,
        *chain,
        *large_cluster,
        *shared_passage_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
    ]
    random.Random(0).shuffle(texts)
    return texts


def local_tokenizer_path(name: str) -> str:
    return get_tokenizer_path(name).removeprefix("file:")


def read_library_sql(name: str) -> str:
    return (resources.files("poolgauge.llm") / f"{name}.sql").read_text()
