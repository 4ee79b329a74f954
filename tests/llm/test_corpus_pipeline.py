import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

import corpus_pipeline
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    make_df,
)
from tests.support.tables import values

CLEAN, JUNK = range(120), range(200, 240)
QUESTION = generate_text(777, 20)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a corpus of clean and garbled text, two duplicates, a benchmark leak and edge cases."""
    rows = [(n, generate_text(100 + n, 1_500 if n == 1 else 80)) for n in CLEAN]
    rows += [(n, generate_text(n, 80).replace(" ", "$$$ ")) for n in JUNK]
    rows += [
        (300, rows[0][1]),
        (301, f"{rows[1][1]} again"),
        (302, f"{generate_text(302)} {QUESTION}"),
    ]
    rows = [
        (n, text, [None, "web", "web", "web"][(n or 0) % 4])
        for n, text in rows + make_edge_case_documents()
    ]
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN[:80], *JUNK[:30]]]
    tables = {
        "documents": make_documents_df(spark, rows, ", source string"),
        "labels": make_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": make_df(spark, [(1, QUESTION)], "item_id bigint, text string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus, monkeypatch):
    inputs = []

    def capture_input(stage):
        return lambda session, df, data_dir: inputs.append(df) or stage(
            session, df, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded_df = corpus_pipeline.run(spark, corpus)

    assert all(df.columns == inputs[0].columns for df in inputs)
    raw, filtered, deduped, decontaminated, mixed = (
        Counter(values(df, "doc_id")) for df in inputs
    )
    assert raw - filtered == Counter([*JUNK, 9001, 9002, 9003, 9004, 9005, None])
    assert filtered - deduped == Counter([300, 301, 9008])
    assert deduped - decontaminated == Counter([302])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 2
    assert Counter(values(sharded_df, "doc_id")) == mixed
    assert len(set(values(sharded_df, "shard", "slot"))) == mixed.total()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, stage):
    assert (
        stage(spark, make_documents_df(spark, [], ", source string"), corpus).count()
        == 0
    )


def test_resume_reruns_only_failed_stage(spark, corpus, tmp_path, monkeypatch):
    calls = []

    def filter_by_id(session, df, data_dir):
        calls.append("thin")
        return df.filter("doc_id BETWEEN 0 AND 9")

    def fail_once(session, df, data_dir):
        calls.append("fail_once")
        is_retry = lit(calls.count("fail_once") > 1)
        return df.filter(
            when(is_retry, col("doc_id") < 3).otherwise(raise_error("lost"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("thin", filter_by_id), ("fail_once", fail_once)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_checkpoints(spark, corpus, str(tmp_path))
    assert values(
        corpus_pipeline.run_with_checkpoints(spark, corpus, str(tmp_path)), "doc_id"
    ) == [0, 1, 2]
    assert calls == ["thin", "fail_once", "fail_once"]
    assert json.loads((tmp_path / "thin.json").read_text())["rows"] == 10


def test_checkpoint_dir_rejects_different_corpus(
    spark, corpus, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda session, df, data_dir: df)]
    )
    corpus_pipeline.run_with_checkpoints(spark, corpus, str(tmp_path))
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(spark, sample, str(tmp_path))
