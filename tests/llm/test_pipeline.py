"""Tests that each stage processes the previous stage's full output and the pipeline is resumable."""

import pytest

import corpus_pipeline
from blotter.llm import recipe, stages
from blotter.llm.tables import read_corpus_table
from blotter.llm.toxicity import TOXICITY_THRESHOLD, with_toxicity
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    read_rows,
    text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_near_duplicates import reference_near_duplicates

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def finished(spark, corpus, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, corpus, str(output_dir))
    return output_dir


def test_each_stage_outputs_expected_documents(spark, corpus, finished):
    stage_dfs = (
        spark.read.parquet(str(finished / name)).orderBy("doc_id")
        for name in STAGE_NAMES
    )
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        {row.doc_id: row.text for row in stage_df.collect()} for stage_df in stage_dfs
    )
    docs_df = read_corpus_table(spark, corpus, "documents").orderBy("doc_id")
    scored_rows = with_toxicity(
        docs_df, stages.train_toxicity_model(spark, docs_df, corpus)
    ).collect()
    assert non_toxic == {
        row.doc_id: row.text for row in scored_rows if row.score < TOXICITY_THRESHOLD
    }
    assert len(non_toxic) < len(scored_rows)

    groups = zip(non_toxic, reference_near_duplicates(list(non_toxic.values())))
    assert (
        list(deduplicated)
        == [doc_id for doc_id, (*_, is_kept) in groups if is_kept]
        != list(non_toxic)
    )

    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_rows(corpus, "benchmark")
    ]
    overlaps = reference_contamination(deduplicated.items(), benchmark_items)
    assert (
        list(decontaminated)
        == [doc_id for doc_id, *_, is_contaminated in overlaps if not is_contaminated]
        != list(deduplicated)
    )

    words_before, words_after = (
        sum(len(doc_text.split()) for doc_text in texts_by_id.values())
        for texts_by_id in (decontaminated, mixed)
    )
    assert mixed.items() <= decontaminated.items()
    assert words_after / words_before == pytest.approx(recipe.MIXTURE_SHARE, abs=0.03)
    assert sharded == mixed


def test_toxicity_stage_removes_toxic_and_keeps_non_toxic_documents(
    spark, large_corpus
):
    docs_df = read_corpus_table(spark, large_corpus, "documents")
    retained_ids = {
        row.doc_id
        for row in stages.remove_toxic(spark, docs_df, large_corpus).collect()
    }
    labels = read_rows(large_corpus, "labels")
    toxic_ids, non_toxic_ids = (
        {r["doc_id"] for r in labels if r["toxic"] == label} for label in (1, 0)
    )
    assert len(toxic_ids & retained_ids) <= 0.1 * len(toxic_ids)
    assert len(non_toxic_ids & retained_ids) >= 0.99 * len(non_toxic_ids)


def test_rerun_skips_completed_stages(spark, corpus, finished, monkeypatch):
    def failing_stage(*_):
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, failing_stage) for name in STAGE_NAMES]
    )
    resumed_df = corpus_pipeline.run(spark, corpus, str(finished))
    assert_rows_equal(
        resumed_df, spark.read.parquet(str(finished / STAGE_NAMES[-1])).collect()
    )


def test_cli_writes_shards_and_is_idempotent(spark, corpus, finished, monkeypatch):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", corpus, str(finished)])
    corpus_pipeline.main()
    corpus_pipeline.main()
    final_stage_df = spark.read.parquet(str(finished / STAGE_NAMES[-1]))
    assert_rows_equal(
        spark.read.parquet(str(finished / "shards")).select(final_stage_df.columns),
        final_stage_df.collect(),
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_empty_or_edge_case_input_with_conflicting_columns(
    spark, small_corpus, tmp_path, copies
):
    rows = [
        (doc_id, doc_text, None, None, None)
        for doc_id, doc_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, text(1, 30), "en", "src1", -5),
        (20, text(2, 200_000), "", "new", 0),
    ]
    schema = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"
    docs_df = spark.createDataFrame(rows * copies, schema)
    docs_df = add_conflicting_columns(
        docs_df, "score", "toxic", "kept", "epoch", "domain", "shard"
    )
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, small_corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    output_rows = check_and_drop_conflicting_columns(docs_df)
    assert_rows_equal(
        [(row["text"],) for row in output_rows],
        [row[1:2] for row in rows[3:] if copies],
    )
    assert all(
        row["epoch"] == "epoch" and 0 <= row["shard"] < recipe.SHARDS
        for row in output_rows
    )
