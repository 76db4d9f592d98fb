"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from marketgrain.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text


def make_pipeline_rows():
    """Return clean documents (IDs below 200), followed by unknown-language texts and exact and near duplicates."""
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 60, lang), lang, "hot" if n % 10 else "small")
        for n, lang in enumerate(["ka", "lo"] * 100)
    ]
    clean_rows[0] = (0, generate_text(rng, 9_000), "ka", "hot")
    dirty_rows = [
        (200, None, "ka"),
        (201, "404 !!!", None),
        (202, generate_text(rng, 60, "cy"), None),
        (203, clean_rows[1][1], "lo"),
        (204, clean_rows[0][1] + " kaki", "ka"),
    ]
    return clean_rows + [(*row, "hot") for row in dirty_rows]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = corpora.write_corpus(tmp_path, make_pipeline_rows())
    documents_df = corpus(spark, make_pipeline_rows())
    results = []
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        results.append(documents_df)
    assert all(df.columns == corpora.SCHEMA.names for df in results[:-1])
    after_lang_id, after_exact_dedup, after_near_dedup, after_mixing = (
        Counter(row.doc_id for row in df.collect()) for df in results[:-1]
    )
    assert after_lang_id == Counter([*range(200), 203, 204])
    assert after_exact_dedup == Counter([*range(200), 204])
    assert after_near_dedup == Counter(range(200))
    assert (
        set(after_mixing) < set(after_near_dedup)
        and results[3].where("source = 'small'").count() > 19
    )
    for packed_df in (results[-1], corpus_pipeline.run(spark, data_dir)):
        assert (
            Counter(row.doc_id for row in packed_df.where("start = 0").collect())
            == after_mixing
        )


def test_pipeline_resumes_after_failure_and_reruns_when_input_changes(
    spark, tmp_path, monkeypatch, capsys
):
    executed_stages = []

    def make_stage(name, condition):
        def apply(spark, docs, sf_dir):
            executed_stages.append(name)
            return docs.where(condition)

        return name, apply

    def run_with_filter(condition):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id > 0"), make_stage("second", condition)],
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_pipeline(
                spark, data_dir, output_dir
            ).collect()
        )

    data_dir = corpora.write_corpus(tmp_path, enumerate("abcd"))
    output_dir = str(tmp_path / "stages")
    with pytest.raises(Exception, match="stopped"):
        run_with_filter("doc_id < 3 OR raise_error('stopped')")
    assert run_with_filter("doc_id != 2") == [1, 3]
    corpus_pipeline.main([data_dir, output_dir])
    assert [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "3"],
        ["second", "2"],
    ]
    assert executed_stages == ["first", "second", "second"]
    corpora.write_corpus(tmp_path, enumerate("abcde"))
    assert run_with_filter("doc_id != 2") == [1, 3, 4] and executed_stages[3:] == [
        "first",
        "second",
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpora.write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_clashing_columns_and_empty_input(
    spark, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (20, "kaki " * 300_000, "ka"),
        *make_pipeline_rows()[30:50] * 2,
    ]
    documents_df = corpora.with_clashing_columns(corpus(spark, rows)).selectExpr(
        "*", "1 score", "2 copy", "3 rejected"
    )
    result_df = stage(spark, documents_df, "")
    assert result_df.count() > 0
    if name != "packing":
        assert result_df.columns == documents_df.columns and set(
            result_df.collect()
        ) <= set(documents_df.collect())
    assert stage(spark, corpus(spark), "").collect() == []
