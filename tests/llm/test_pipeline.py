"""End-to-end pipeline tests on a corpus with injected test cases. All insults and secrets are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from closebell.llm.vocabulary import load_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    collect_multiset,
    generate_text,
    make_dataframe,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(15, 700)
TOXIC_DOCS = {n: f"{generate_text(50, n)} gruxa vorpe gruxa" for n in range(12)}
CLEAN_DOCS = {n: generate_text(50, n) for n in range(12, 60)}
INJECTED_DOCS = {
    100: f"{generate_text(50, 100)} GRUX4 v0rpe",
    101: generate_text(3000, 101),
    102: generate_text(3000, 101),
    103: generate_text(3000, 101) + " more",
    104: f"{generate_text(50, 104)} {PASSAGE}",
    105: f"{generate_text(50, 105)} password=made-up-value",
    106: None,
    107: "",
    108: generate_text(40_000, 108),
}
EXPECTED_DOCS = CLEAN_DOCS | {
    101: INJECTED_DOCS[101],
    105: f"{generate_text(50, 105)} [REDACTED]",
    106: None,
    108: INJECTED_DOCS[108],
}


def to_document_rows(texts: dict) -> list[tuple]:
    return [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]


def write_input_tables(spark, data_dir, rows) -> str:
    with_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in TOXIC_DOCS | CLEAN_DOCS]
    make_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rows = to_document_rows(TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS)
    return write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[0], rows[20]]
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*TOXIC_DOCS, 100}, {102, 103, 107}, {104}, set()]
    ):
        result_df = stage(spark, docs_df, planted).checkpoint()
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_multiset(docs_df, "doc_id")) - set(
            collect_multiset(result_df, "doc_id")
        ) == {(doc_id,) for doc_id in dropped_ids}
        docs_df = result_df
    assert collect_multiset(docs_df, *docs_df.columns[:5]) == Counter(
        to_document_rows(EXPECTED_DOCS)
    )


def test_pipeline_tokenizes_retained_documents(spark, planted):
    tokenizer = load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = Counter(
        (doc_id, tuple(tokenizer.encode(text or "").ids))
        for doc_id, text in EXPECTED_DOCS.items()
    )
    assert (
        collect_multiset(corpus_pipeline.run(spark, planted), "doc_id", "token_ids")
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [])
    ).collect()
