"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from laketrail.llm import pieces
from laketrail.sources.scratch import materialize
from tests.comparing import records, run_concurrently
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    document_rows,
    generate_lines,
    generate_text,
    write_table,
)

BENCHMARK_ITEM = generate_text(99, 30)
SHARED_LINES = generate_lines(50, 30)
TEXTS = {
    1: "\n".join([*generate_lines(1, 6), *SHARED_LINES]),
    2: "\n".join([*SHARED_LINES, *generate_lines(2, 6)]),
    3: "\n".join([*generate_lines(1, 6), *SHARED_LINES]),
    4: " | ".join(generate_text(4, 80).split()),
    5: generate_text(5, 5000),
    6: generate_text(5, 5000).title() + " End.",
    7: f"{generate_text(7, 40)} {BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[9], 'changed')} {generate_text(8, 40)}",
    8: generate_text(9, 60),
    9: None,
}


@pytest.fixture
def folder(tmp_path) -> str:
    benchmark_schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    write_table(
        tmp_path / "benchmark.parquet",
        [{"item_id": 1, "text": BENCHMARK_ITEM}],
        benchmark_schema,
    )
    write_table(
        tmp_path / "documents.parquet", document_rows(TEXTS.items()), DOCUMENTS_SCHEMA
    )
    return str(tmp_path)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_stage_drops_expected_documents(
    spark, documents, folder, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    docs, ids_per_stage = documents(TEXTS.items()), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        docs, rows = output_df, records(output_df)
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
        ids_per_stage.append(sorted(row["doc_id"] for row in rows))
    assert ids_per_stage == [
        [1, 2, 3, 5, 6, 7, 8],
        [1, 2, 5, 6, 7, 8],
        [1, 2, 5, 7, 8],
        [1, 2, 5, 8],
    ]


def test_end_to_end_run_tokenizes_retained_documents(spark, folder):
    tokenizer = SentencePieceProcessor(model_proto=pieces.load_model().proto)
    corpus_pipeline.main([folder, f"{folder}/tokens"])
    rows = records(spark.read.parquet(f"{folder}/tokens"))
    texts = {row["doc_id"]: tokenizer.decode(row["token_ids"]) for row in rows}
    deduplicated = texts.pop(2)
    assert (
        deduplicated.endswith("\n".join(generate_lines(2, 6)))
        and SHARED_LINES[10] not in deduplicated
    )
    assert texts == {doc_id: TEXTS[doc_id] for doc_id in (1, 5, 8)}


def test_each_stage_handles_edge_cases_and_empty_input(spark, stored, folder):
    rows = document_rows([*EDGE_CASE_TEXTS, generate_text(1, 300_000)])
    rows += [{}, {"text": generate_text(2, 60)}, {"text": generate_text(2, 60)}]
    edge_case_df = stored(rows, DOCUMENTS_SCHEMA)
    empty_df = stored([], DOCUMENTS_SCHEMA)

    def count_output_rows(stage):
        return tuple(
            len(records(stage(spark, docs, folder)))
            for docs in (edge_case_df, empty_df)
        )

    futures = run_concurrently(
        count_output_rows, [stage for _, stage in corpus_pipeline.STAGES]
    )
    n_rows, n_duplicates = len(rows), 5
    expected = [3, n_rows, n_rows - n_duplicates, n_rows, n_rows]
    assert [future.result() for future in futures.values()] == [
        (n, 0) for n in expected
    ]
