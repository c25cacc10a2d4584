"""End-to-end tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from poolgauge.llm.corpus import read_documents
from poolgauge.sources.scratch import stage
from tests.llm import corpus
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.rows import collect_multiset, collect_rows

CLEAN_TEXTS = [generate_text(seed, 120) for seed in range(60)]


def test_each_stage_takes_effect_and_keeps_clean_documents(spark):
    low_quality_id, duplicate_id, repeated_line_id, reflowed_id = range(100, 104)
    dirty_rows = [
        (low_quality_id, generate_text(99, 120).replace(" ", "### ")),
        (duplicate_id, CLEAN_TEXTS[0]),
        (
            repeated_line_id,
            f"{generate_text(98, 50)}\n{apply_random_edits(CLEAN_TEXTS[1], 2, 0)}",
        ),
        (reflowed_id, CLEAN_TEXTS[2].replace("xx ", "xx\n")),
        *enumerate(corpus.EDGE_CASE_TEXTS, 200),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, CLEAN_TEXTS + dirty_rows, source="web")
    )
    input_columns, outputs = docs_df.columns, {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        outputs[stage_name] = docs_df = stage(transform(spark, docs_df, "")).rows

    def diff_from_clean_ids(stage_name: str) -> set[int]:
        ids = {doc_id for (doc_id,) in collect_rows(outputs[stage_name], "doc_id")}
        return ids.symmetric_difference(range(len(CLEAN_TEXTS)))

    assert diff_from_clean_ids("quality_rules") == {
        duplicate_id,
        repeated_line_id,
        reflowed_id,
    }
    assert diff_from_clean_ids("line_dedup") == {repeated_line_id, reflowed_id}
    assert (
        diff_from_clean_ids("ngram_jaccard_join")
        == diff_from_clean_ids("source_mixing")
        == {repeated_line_id}
    )
    deduped_df = outputs["line_dedup"].filter(f"doc_id = {repeated_line_id}")
    assert collect_rows(deduped_df, "text", "n_chars") == [
        (generate_text(98, 50), len(generate_text(98, 50)))
    ]
    assert outputs["source_mixing"].count() == pytest.approx(1.5 * 61, abs=1)
    assert set(collect_multiset(outputs["source_mixing"], "size", "rate")) == {
        ("mine", "mine")
    }
    assert collect_multiset(
        docs_df.filter("round_trip_exact"), "doc_id"
    ) == collect_multiset(outputs["source_mixing"], "doc_id")


def test_sample_run_encodes_each_text_at_most_twice(spark, sample_corpus):
    encoded_df = corpus_pipeline.run(spark, sample_corpus)
    assert encoded_df.count() > read_documents(spark, sample_corpus).count()
    assert set(collect_multiset(encoded_df.groupBy("token_ids").count(), "count")) == {
        (1,),
        (2,),
    }
    assert encoded_df.filter("NOT round_trip_exact OR n_tokens = 0").isEmpty()


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
