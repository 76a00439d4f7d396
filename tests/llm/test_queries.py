"""Tests for the predefined queries on the sample tables, checked against SQL, brute force or held-out labels."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from closebell.llm import queries
from closebell.llm.vocabulary import load_tokenizer, resolve_tokenizer_path
from tests.builders import LARGE_DATA_CONF, settings
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_multiset, make_dataframe


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return dict(read_rows(sample.folder, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["benchmark_overlap", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(
                f"{sample.folder}/{table_name}.parquet"
            ).create_view(table_name)
        assert_same_rows(
            query(spark, sample.folder), connection.sql(sql).to_arrow_table()
        )


def test_simhash_classes(spark, sample, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in sorted(texts.items())
    }
    roots = brute_force.find_component_roots(list(fingerprints.values()), 4)
    component_ids = {}
    expected = [
        (doc_id, f"{fp % 2**64:016x}", component_ids.setdefault(roots[fp], doc_id))
        for doc_id, fp in fingerprints.items()
    ]
    assert collect_multiset(
        queries.simhash_classes(spark, sample.folder), "*"
    ) == Counter(expected)


def test_token_counts_and_round_trip(spark, sample, texts):
    counting_tokenizer = load_tokenizer(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    counts = map(
        len,
        counting_tokenizer.encode_batch(list(texts.values()), add_special_tokens=False),
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert collect_multiset(queries.token_counts(spark, sample.folder), "*") == Counter(
        expected
    )

    encoding_tokenizer = load_tokenizer(
        resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    expected = [
        (
            doc_id,
            len(encoding),
            digest(np.array(encoding.ids, "<u4").tobytes()),
            digest(encoding_tokenizer.decode(encoding.ids, False)),
        )
        for doc_id, encoding in zip(
            texts,
            encoding_tokenizer.encode_batch(
                list(texts.values()), add_special_tokens=False
            ),
        )
    ]
    assert collect_multiset(
        queries.bpe_round_trip(spark, sample.folder), "*"
    ) == Counter(expected)


def test_secret_findings(spark, sample, texts):
    result_rows = queries.secret_findings(spark, sample.folder).collect()
    assert len(result_rows) == len(texts) and any(row.spans for row in result_rows)
    for row in result_rows:
        base_findings = brute_force.find_base_secrets(texts[row.doc_id])
        kind_counts = Counter(kind for kind, _, _ in base_findings)
        spans = [":".join(map(str, span)) for span in base_findings]
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(",".join(spans)),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_repeated_passages(spark, sample, texts):
    reference_rows = brute_force.remove_repeated_spans(list(texts.items()), 50)
    expected = [
        (doc_id, size, size - len(retained), len(spans), digest(retained))
        for doc_id, size, spans, retained in reference_rows
    ]
    assert collect_multiset(
        queries.repeated_passages(spark, sample.folder), "*"
    ) == Counter(expected)


def assert_chat_digests(result_df, rows: list[tuple]) -> None:
    turns_by_conv = defaultdict(list)
    responses = defaultdict(str)
    for conv_id, _, role, text in sorted(rows):
        turns_by_conv[conv_id].append(f"{role}\n{text}\n")
        responses[conv_id] += text * (role == "assistant")
    expected = [
        (c, len(turns), digest("".join(turns)), len(responses[c]), digest(responses[c]))
        for c, turns in turns_by_conv.items()
    ]
    assert collect_multiset(result_df, *result_df.columns[:5]) == Counter(expected)


def test_chat_digests_avoid_second_shuffle(spark, sample):
    result_df = queries.chat_digests(
        queries.read_table(spark, sample.folder, "conversations")
    )
    assert_chat_digests(
        result_df,
        read_rows(sample.folder, "conversations", "conv_id", "turn", "role", "text"),
    )
    plan = get_executed_plan(result_df)
    assert (
        plan.count("MapInArrow format_segments") == 1
        and "hashpartitioning(conv_id" not in plan
    )


def test_chat_digests_merge_conversation_split_across_partitions(spark):
    # Synthetic turns: one long conversation, one of mostly duplicate rows, and many short ones.
    lengths = {0: 3000, 1: 5, **dict.fromkeys(range(2, 200), 4)}
    roles = ("user", "assistant")
    rows = [
        (c, n, roles[n % 2], f"turn {n} of {c}")
        for c, length in lengths.items()
        for n in range(length)
    ]
    rows += [(1, 2, "assistant", "again")] * 2500
    result_df = queries.chat_digests(
        make_dataframe(spark, rows, "conv_id long, turn long, role string, text string")
    )
    assert_chat_digests(result_df, rows)
    assert get_executed_plan(result_df).count("MapInArrow format_segments") == 2


def test_warc_round_trip(spark, sample):
    pages = read_rows(sample.folder, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), sha1(html.encode()).hexdigest())
        for page_id, html in pages
    ]
    result_df = queries.warc_round_trip(spark, sample.folder)
    assert collect_multiset(
        result_df, "page_id", "payload_bytes", "payload_digest"
    ) == Counter(expected)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, sample):
    data_dir = sample.folder.removesuffix("sf0.01") + "sf0.1"
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in scores
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    # The recall threshold is lower because about 5% of documents labelled toxic are junk text with no offensive words.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


@pytest.mark.parametrize(
    ("query", "key", "reuses"),
    [(queries.repeated_passages, "block", 2), (queries.bpe_round_trip, "key", 1)],
)
def test_text_shuffle_exchange_is_reused(spark, sample, query, key, reuses):
    with settings(spark, LARGE_DATA_CONF):
        plan_lines = get_executed_plan(query(spark, sample.folder)).splitlines()
    reused_exchanges = [
        line for line in plan_lines if "ReusedExchange" in line and f"({key}#" in line
    ]
    assert sum("text#" in line for line in reused_exchanges) == reuses
