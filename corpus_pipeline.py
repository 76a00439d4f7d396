"""Corpus pipeline: drop toxic, duplicate and contaminated documents, redact secrets, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages but the last preserve the input columns, regardless of their names. Null text is treated as
empty and remains null, texts are processed in full, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from closebell.llm.bpe import encode_documents
from closebell.llm.columns import unique_column_name
from closebell.llm.credentials import redact_secrets
from closebell.llm.decontamination import drop_contaminated
from closebell.llm.near_duplicates import drop_near_duplicates
from closebell.llm.queries import ENCODING_VOCABULARY, read_table, training_lexicon
from closebell.llm.toxicity import drop_toxic
from closebell.llm.vocabulary import resolve_tokenizer_path
from closebell.operators.frames import ensure_min_parallelism
from closebell.workspace import new_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels. Duplicate rows are kept or dropped together."""
    docs = ensure_min_parallelism(docs)
    return drop_toxic(docs, training_lexicon(docs, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        ensure_min_parallelism(docs), shingle_words=4, max_distance=4
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute ``n_chars`` where the text length changes."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_secrets(docs.withColumn(original_length_col, length("text")))
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_VOCABULARY)
    return encode_documents(docs, tokenizer_path, decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("bpe", bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
