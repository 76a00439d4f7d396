"""Queries that run each operator with its production settings on a full table from a flat export.

Texts, token lists and files are reduced to counts and digests, so that two runs are cheap to compare.
"""

import datetime as dt
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from closebell.llm.bpe import ID_BYTES, encode_documents
from closebell.llm.chat import format_conversations
from closebell.llm.chat_template import parse_turns, unescape
from closebell.llm.columns import to_utf8_bytes
from closebell.llm.credentials import BASE_KINDS, with_secrets
from closebell.llm.decontamination import with_benchmark_hits
from closebell.llm.lexicon_learning import learn_lexicon
from closebell.llm.near_duplicates import near_duplicate_classes
from closebell.llm.repeats import remove_repeats
from closebell.llm.search import top_matches
from closebell.llm.token_counts import with_token_count
from closebell.llm.toxicity import THRESHOLD, Lexicon, with_toxicity
from closebell.llm.vocabulary import resolve_tokenizer_path
from closebell.llm.warc import read_records, write_archive
from closebell.operators.frames import ensure_min_parallelism
from closebell.workspace import new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
FOLDS = 5
QUERY_SPACING = 100
MATCHES = 10
# WARC records require a date, but the pages have no fetch timestamp.
UNKNOWN_CAPTURE_TIME = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
DIGESTS_PER_BATCH = 4096


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for documents in the holdout fold, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def training_lexicon(documents: DataFrame, folder: str) -> Lexicon:
    """Learn a lexicon from the labelled ``documents`` outside the holdout fold."""
    return learn_lexicon(
        documents,
        read_table(documents.sparkSession, folder, "labels").where(~is_held_out()),
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ``doc_id`` in its near-duplicate component."""
    clustered_df = near_duplicate_classes(_read_documents(spark, folder))
    return clustered_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    byte_counts_df = _read_documents(spark, folder).withColumn(
        "n_bytes", length(to_utf8_bytes("text")).cast("long")
    )
    counts_df = with_token_count(
        byte_counts_df, resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_secrets(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return with_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_secrets(filter_secrets(*BASE_KINDS)), 256).alias("base_sha256"),
        format_secrets(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words covered by benchmark passages and the matching benchmark items for each document."""
    hits_df = with_benchmark_hits(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    n_hit_words = aggregate(
        "hit_words", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        n_hit_words.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')))
            AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, with a digest of the remaining text."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids (32-bit little-endian) and decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_VOCABULARY)
    return encode_documents(
        _read_documents(spark, folder), tokenizer_path, as_bytes=True, decode=True
    ).select(
        "doc_id",
        floor(length("token_ids") / ID_BYTES).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and the text selected by its loss mask.

    Hashing requires ordered input. Most conversations are parsed in the task that formatted them. Only the
    windows of split conversations are shuffled, so that each conversation streams through one task in order.
    """
    windows = format_conversations(turns, resolve_tokenizer_path(COUNTING_VOCABULARY))
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType(
        [windows.schema["conv_id"], *StructType.fromDDL(f"{fields}, n_windows long")]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversation(conv_id: int, ordered_windows: Iterator[dict]) -> tuple:
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for window in ordered_windows:
            formatted = window["text"]
            new_turns = list(parse_turns(formatted))[window["repeated_turns"] :]
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]])
                for span in window["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(new_turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
            n_windows += 1
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            n_windows,
        )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for rows in batched(
            (hash_conversation(*conversation) for conversation in conversations),
            DIGESTS_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    sorted_split_windows = (
        windows.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        windows.where("NOT is_split")
        .union(sorted_split_windows)
        .mapInArrow(compute_digests, schema)
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a new WARC archive in the shared scratch directory and read their records back."""
    archive_path = new_scratch_path(spark, "warc")
    write_archive(
        read_table(spark, folder, "pages"), archive_path, UNKNOWN_CAPTURE_TIME
    )
    return read_records(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches across all embeddings for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(
        vectors.where(col("vec_id") % QUERY_SPACING == 0), vectors, MATCHES
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.weights, c.weights), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the holdout labels."""
    documents = _read_documents(spark, folder)
    return with_toxicity(documents, training_lexicon(documents, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
