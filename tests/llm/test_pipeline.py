"""End-to-end pipeline tests on a sample corpus."""

import pytest

import corpus_pipeline
from kerbwatt.llm.bpe import BytePairCodec, with_decoded_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, stored


def test_each_stage_filters_expected_documents(spark, corpus, ranks, tmp_path):
    encoded_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    documents = stored(corpus, "documents")
    labels = stored(corpus, "labels")
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_outputs = [
        corpus_pipeline.load_completed_stage(spark, str(tmp_path), name).toPandas()
        for name in stage_names
    ]
    for before, after in zip([documents, *stage_outputs], stage_outputs):
        assert list(after.columns) == list(documents.columns)
        assert set(after.doc_id) <= set(before.doc_id)
    language_filtered, quality_filtered, deduplicated, decontaminated = stage_outputs

    assert len(language_filtered) >= 0.99 * len(documents)
    retention_rate = (
        labels.doc_id.isin(quality_filtered.doc_id).groupby(labels.quality).mean()
    )
    assert retention_rate[0] <= 0.1 and retention_rate[1] >= 0.98
    assert (
        deduplicated.text.is_unique
        and len(deduplicated) >= 0.95 * quality_filtered.text.nunique()
    )
    items = stored(corpus, "benchmark").text
    is_contaminated = deduplicated.text.map(
        lambda text: any(item in text for item in items)
    )
    assert is_contaminated.any() and set(decontaminated.doc_id) == set(
        deduplicated.doc_id[~is_contaminated]
    )
    decoded_df = with_decoded_text(encoded_df, BytePairCodec(ranks)).select(
        "doc_id", "decoded"
    )
    assert dict(decoded_df.collect()) == dict(
        zip(decontaminated.doc_id, decontaminated.text)
    )


def test_pipeline_handles_edge_cases_and_empty_input(spark, corpus, tmp_path):
    edge_case_df = make_edge_case_documents(
        spark, "lang", "quality", "kept", "n_tokens"
    )
    for scenario, df in {"odd": edge_case_df, "none": edge_case_df.limit(0)}.items():
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, df, corpus).write.parquet(f"{tmp_path}/{scenario}/{name}")
            df = spark.read.parquet(f"{tmp_path}/{scenario}/{name}")
        token_counts = [row.n_tokens for row in df.where("doc_id <= 5").collect()]
        assert token_counts == ([4] if scenario == "odd" else [])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language", [4, 4, 5]),
        ("quality", [4, 4, 5]),
        ("near_duplicates", [0, 1, 2, 3, 4]),
        ("decontamination", [0, 1, 2, 3, 4, 4, 5]),
        ("byte_pair_encoding", [0, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, corpus, name, kept):
    edge_case_df = make_edge_case_documents(spark, "kept", "token_ids").selectExpr(
        "*", "string(NULL) AS lang"
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, edge_case_df, corpus).collect()
    assert sorted(row.doc_id for row in actual if row.doc_id in range(6)) == kept


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    executed_stages = []

    def make_stage(name, condition):
        return name, lambda _spark, df, _data_dir: executed_stages.append(
            name
        ) or df.where(condition)

    first_stage = make_stage("first", "doc_id < 5")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "1 / (doc_id - 3) > 0")],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id > 3")]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus, str(tmp_path)), "doc_id"
    ) == [(4,)]
    assert executed_stages == ["first", "second", "second"]
