import pytest

import corpus_pipeline
from blocklens.sources.filesystem import Location
from blocklens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    # Synthetic corpus with one test case for each stage.
    footer = "Copyright 2019 by the Example Company and its friends."
    first, second, third = (generate_prose(n, 240) for n in range(3))
    rows = [
        (1, f"{first}\n{footer}", "books"),
        (2, f"{second}\n{footer.replace('19', '20')}", "books"),
        (3, third, "books"),
        (4, third, "books"),
        (5, third.replace("\n", " ").upper(), "books"),
        (6, "buy now " * 200, "books"),
        (7, None, None),
        *((n, generate_prose(n, 240), "web") for n in range(10, 40)),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    books = sorted((row.doc_id, row.text) for row in result if row.doc_id < 10)
    assert books == sorted([(1, rows[0][1]), (2, second), (3, third)] * 2)
    web_ids = [row.doc_id for row in result if row.doc_id >= 10]
    assert set(web_ids) == set(range(10, 40)) and len(web_ids) == pytest.approx(
        43.5, abs=1
    )
    for row in result:
        assert row.ids == tokenizer.encode(row.text).ids and row.n_tokens == len(
            row.ids
        )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, name):
    clean_text = generate_prose(1, 100)
    rows = (
        [(None, text, None) for text in EDGE_CASE_TEXTS]
        + [(1, clean_text)] * 2
        + [(2, f"{clean_text}\nnew")]
    )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result_df = materialize(STAGES[name](spark, docs_df, ""))
    assert result_df.count() > 0
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes
        extra_columns_df = result_df.select("kept", "repeated_lines", "other_columns")
        assert collect_tuples(extra_columns_df.distinct()) == [("extra",) * 3]
        assert result_df.filter("n_chars != length(text)").isEmpty()


def test_pipeline_deletes_intermediate_results(spark, tmp_path, monkeypatch):
    input_files = []

    def record_input_file(spark, docs_df, sf_dir):
        input_files.append(Location(spark, docs_df.inputFiles()[0]))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("noted", record_input_file)] * 3)
    make_documents(spark, ["one", "two"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path)).select("text")) == [
        ("one",),
        ("two",),
    ]
    assert [file.exists() for file in input_files] == [True, False, False]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
