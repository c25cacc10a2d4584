"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random

import pytest
from pyspark.sql import DataFrameWriter

from poolgauge.llm import line_filters, steps
from poolgauge.llm.line_dedup import drop_repeated_lines
from tests.llm import corpus
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.rows import collect_multiset, collect_rows


def brute_force_line_dedup(
    texts: list[str | None], percent: int, min_words: int
) -> list[tuple]:
    seen_word_sets, results = [], []
    for text in texts:
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            if len(word_set := set(corpus.words(line.lower()))) >= min_words:
                if any(
                    corpus.is_jaccard_similar(word_set, seen, percent)
                    for seen in seen_word_sets
                ):
                    removed_indices.append(index)
                seen_word_sets.append(word_set)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((text and deduped_text, len(lines), removed_indices))
    return results


@pytest.mark.parametrize(
    ("percent", "min_words", "slots", "broadcasts", "hot_lines"),
    [(75, 1, 4096, 10**6, 128), (50, 3, 1, -1, 10**6), (90, 1, 16, 10**6, 1)],
)
def test_matches_brute_force(
    spark, monkeypatch, percent, min_words, slots, broadcasts, hot_lines
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", broadcasts)
    monkeypatch.setattr(line_filters, "HOT_WORD_LINES", hot_lines)
    rng = random.Random(percent)
    lengths = [1, 2, 3, 4, 5, 7, 8, 12, 20, 30, 300]
    base_lines = [
        generate_text(seed, rng.choice(lengths), 20 + 30 * seed) for seed in range(40)
    ] * 30
    lines = [
        apply_random_edits(base, rng.randrange(2 + len(base) // 20), n)
        for n, base in enumerate(base_lines)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    # Pairs at exactly 75% similarity whose rarest words are not shared, so they only match on
    # the last token of the prefix.
    for size in (4, 8, 40):
        for order in (1, -1):
            words = [f"w{size}_{order}_{index}" for index in range(size)]
            texts += [" ".join(words), " ".join(words[: size * 3 // 4])][::order]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        f"\n{lines[0].upper()}\n\n",
    ]

    deduped_df = drop_repeated_lines(
        make_documents(spark, texts), percent, min_words, slots
    )
    results = collect_rows(
        deduped_df.orderBy("doc_id"), "text", "n_lines", "removed_lines"
    )
    assert results == brute_force_line_dedup(texts, percent, min_words)


def test_handles_threshold_ties_chained_matches_long_texts_and_edge_case_ids(spark):
    long_text = generate_text(1, 100_000, 10**6)
    rows = [
        (None, "a b c"),
        (1, "a b c\nc b a d\na b c d e\nx b c"),
        *[(2, "twice the same row")] * 2,
        (3, long_text),
        (4, apply_random_edits(long_text, 100, 0) + "\nand this" * 30_000),
    ]
    deduped_df = drop_repeated_lines(
        corpus.with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_multiset(deduped_df, "doc_id", "text", "line") == {
        (None, "", "mine"): 1,
        (1, "a b c\nx b c", "mine"): 1,
        (2, "twice the same row", "mine"): 2,
        (3, long_text, "mine"): 1,
        (4, "and this", "mine"): 1,
    }


def test_shared_line_is_kept_once_across_rows_with_duplicate_id(spark):
    docs_df = make_documents(spark, [(1, "shared\none"), (1, "shared\ntwo")])
    removed_lines = collect_rows(
        drop_repeated_lines(docs_df, rarity_slots=16), "removed_lines"
    )
    assert sorted(removed_lines) == [([],), ([0],)]


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_repeated_lines(make_documents(spark, []), rarity_slots=16).collect() == []
    )


def test_word_rarity_table_is_not_inlined_in_plans_or_rows(spark, monkeypatch, capsys):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    deduped_df = drop_repeated_lines(make_documents(spark, ["a b c\nc b a d"]))
    assert collect_rows(deduped_df, "text") == [("a b c",)]
    assert max(map(len, plans)) < 100_000
    assert not any(" AS levels" in plan for plan in plans)


@pytest.fixture
def final_plans(monkeypatch, capsys, settings) -> list[str]:
    """Capture the final physical plan of each step, with automatic broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, original_stage = [], steps.stage

    def explain_and_stage(df, *args, **metrics):
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out.split("== Initial Plan ==")[0])
        return original_stage(df, *args, **metrics)

    monkeypatch.setattr(steps, "stage", explain_and_stage)
    return plans


def test_few_similar_lines_need_one_candidate_join_and_one_verification_pass(
    spark, final_plans
):
    texts = ["a b c d e f g h", "a b c d e f g x", "a b c d e f"]
    deduped_df = drop_repeated_lines(make_documents(spark, texts), rarity_slots=16)
    assert collect_rows(deduped_df.orderBy("doc_id"), "text") == [
        (texts[0],),
        ("",),
        ("",),
    ]
    candidate_plan = next(plan for plan in final_plans if "bit_count" in plan)
    assert (
        candidate_plan.count("SortMergeJoin"),
        candidate_plan.count("- Exchange"),
    ) == (1, 1)
    assert sum("array_intersect" in plan for plan in final_plans) == 1


def test_groups_above_and_below_size_limit_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(group_size, 24), index % 5, index)
        for group_size in (2, 8, 9, 40)
        for index in range(group_size)
    ]
    deduped_df = drop_repeated_lines(make_documents(spark, texts), rarity_slots=4096)
    results = collect_rows(
        deduped_df.orderBy("doc_id"), "text", "n_lines", "removed_lines"
    )
    assert results == brute_force_line_dedup(texts, 75, 1)
