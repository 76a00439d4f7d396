"""CLI for the text operators. Each command reads Parquet or an archive and writes to a path that must not exist."""

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closebell.llm import (
    bpe,
    chat,
    credentials,
    decontamination,
    lexicon_learning,
    near_duplicates,
    repeats,
    toxicity,
)
from closebell.llm.lexicon_files import read_lexicon, write_lexicon
from closebell.llm.search import top_matches
from closebell.llm.token_counts import with_token_count
from closebell.llm.warc import read_pages, write_archive
from closebell.operators.frames import ensure_min_parallelism
from closebell.subcommands import parser_for, run_command


def learn_lexicon(spark: SparkSession, source: str, labels: str, lexicon: str) -> None:
    """Learn a toxicity lexicon from labelled documents and write it as JSON."""
    write_lexicon(
        lexicon_learning.learn_lexicon(
            _read(spark, source), spark.read.parquet(labels)
        ),
        lexicon,
    )


def drop_toxic(spark: SparkSession, source: str, lexicon: str, out: str) -> None:
    """Drop documents that the lexicon flags as toxic."""
    toxicity.drop_toxic(_read(spark, source), read_lexicon(lexicon)).write.parquet(out)


def drop_near_duplicates(spark: SparkSession, source: str, out: str) -> None:
    """Keep one document from each cluster of near duplicates."""
    near_duplicates.drop_near_duplicates(_read(spark, source)).write.parquet(out)


def drop_contaminated(
    spark: SparkSession, source: str, benchmark: str, out: str
) -> None:
    """Drop documents that contain a benchmark passage."""
    decontamination.drop_contaminated(
        _read(spark, source), spark.read.parquet(benchmark)
    ).write.parquet(out)


def redact_secrets(spark: SparkSession, source: str, out: str) -> None:
    """Redact keys, passwords and other credential components."""
    credentials.redact_secrets(_read(spark, source)).write.parquet(out)


def remove_repeats(spark: SparkSession, source: str, out: str) -> None:
    """Remove passages duplicated from earlier documents, and write the removed spans and remaining bytes."""
    repeats.remove_repeats(spark.read.parquet(source)).write.parquet(out)


def count_tokens(spark: SparkSession, source: str, tokenizer: str, out: str) -> None:
    """Add a token count to each document."""
    with_token_count(_read(spark, source), tokenizer).write.parquet(out)


def encode(spark: SparkSession, source: str, tokenizer: str, out: str) -> None:
    """Encode documents as lists of token ids."""
    bpe.encode_documents(spark.read.parquet(source), tokenizer).write.parquet(out)


def decode(spark: SparkSession, source: str, tokenizer: str, out: str) -> None:
    """Add the decoded text for each list of token ids."""
    bpe.with_decoded_text(_read(spark, source), tokenizer).write.parquet(out)


def format_chats(spark: SparkSession, source: str, tokenizer: str, out: str) -> None:
    """Format conversations as training windows with a loss mask."""
    chat.format_conversations(spark.read.parquet(source), tokenizer).write.parquet(out)


def archive_pages(
    spark: SparkSession, source: str, captured_on: dt.date, out: str
) -> None:
    """Write web pages to a seekable WARC archive."""
    write_archive(
        spark.read.parquet(source),
        out,
        dt.datetime.combine(captured_on, dt.time(), dt.UTC),
    )


def restore_pages(spark: SparkSession, source: str, out: str) -> None:
    """Read all pages from a WARC archive, including revisit records."""
    read_pages(spark, source).write.parquet(out)


def search(
    spark: SparkSession, source: str, queries: str, matches: int, out: str
) -> None:
    """Find the embeddings with the highest inner products for each query."""
    top_matches(
        spark.read.parquet(queries), spark.read.parquet(source), matches
    ).write.parquet(out)


COMMANDS = (
    learn_lexicon,
    drop_toxic,
    drop_near_duplicates,
    drop_contaminated,
    redact_secrets,
    remove_repeats,
    count_tokens,
    encode,
    decode,
    format_chats,
    archive_pages,
    restore_pages,
    search,
)

OPTIONS = {
    "source": {"help": "table or archive to read"},
    "out": {"help": "new folder to write"},
    "labels": {"help": "table of doc_id and toxic"},
    "benchmark": {"help": "table of item_id and text"},
    "queries": {"help": "table of vec_id and embedding"},
    "lexicon": {"help": "JSON file of the toxicity lexicon, on this machine"},
    "tokenizer": {"help": "vocabulary file, on this machine"},
    "matches": {"help": "number of matches per query", "type": int},
    "captured_on": {
        "help": "date on which the pages were fetched, as YYYY-MM-DD",
        "type": dt.date.fromisoformat,
    },
}


def build_parser() -> argparse.ArgumentParser:
    return parser_for(
        "closebell.llm",
        "Jobs that prepare text for language-model training.",
        COMMANDS,
        OPTIONS,
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return ensure_min_parallelism(spark.read.parquet(path))
