"""End-to-end tests for the text processing CLI. All toxic terms, secrets, turns and pages are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from closebell.llm.cli import build_parser
from closebell.llm.lexicon_files import read_lexicon, write_lexicon
from closebell.llm.toxicity import Lexicon
from closebell.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import collect_multiset, generate_text, make_dataframe


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the last argument (the output path)."""

    def run_cli(command_line: str) -> str:
        argv = [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
        arguments = vars(build_parser().parse_args(argv))
        arguments.pop("command")(spark, **arguments)
        return argv[-1]

    return run_cli


@pytest.fixture
def store(spark, tmp_path):
    return lambda name, rows, ddl: make_dataframe(spark, rows, ddl).write.parquet(
        str(tmp_path / name)
    )


def test_chained_commands_clean_encode_and_decode_documents(spark, run, store):
    clean_docs = {n: generate_text(50, n) for n in range(12, 60)}
    toxic_docs = {n: f"{generate_text(50, n)} gruxa vorpe gruxa" for n in range(12)}
    dirty_docs = {
        100: clean_docs[12],
        101: generate_text(15, 700),
        102: "password=made-up-value",
    }
    store(
        "raw",
        (clean_docs | toxic_docs | dirty_docs).items(),
        "doc_id long, text string",
    )
    store(
        "labels",
        [(n, int(n in toxic_docs)) for n in range(60)],
        "doc_id long, toxic int",
    )
    store("items", [(1, dirty_docs[101])], "item_id long, text string")
    tokenizer_arg = f"--tokenizer {resolve_tokenizer_path('byte_bpe_50k.json')}"

    run("learn-lexicon --source ~/raw --labels ~/labels --lexicon ~/lexicon.json")
    run("drop-toxic --source ~/raw --lexicon ~/lexicon.json --out ~/civil")
    run("drop-near-duplicates --source ~/civil --out ~/single")
    run("drop-contaminated --source ~/single --benchmark ~/items --out ~/unseen")
    run("redact-secrets --source ~/unseen --out ~/safe")
    token_counts_df = spark.read.parquet(
        run(f"count-tokens --source ~/safe {tokenizer_arg} --out ~/counted")
    )
    run(f"encode --source ~/safe {tokenizer_arg} --out ~/tokens")
    decoded_df = spark.read.parquet(
        run(f"decode --source ~/tokens {tokenizer_arg} --out ~/decoded")
    )

    assert collect_multiset(decoded_df, "doc_id", "decoded") == Counter(
        (clean_docs | {102: "[REDACTED]"}).items()
    )
    expected_counts = Counter(
        (doc_id, len(ids))
        for doc_id, ids in collect_multiset(decoded_df, "doc_id", "token_ids")
    )
    assert collect_multiset(token_counts_df, "doc_id", "n_tokens") == expected_counts


def test_removes_repeated_spans_and_rejects_existing_output_path(spark, run, store):
    store(
        "raw",
        [(1, generate_text(30, 1)), (2, f"<{generate_text(30, 1)}>")],
        "doc_id long, text string",
    )
    deduplicated_df = spark.read.parquet(
        run("remove-repeats --source ~/raw --out ~/cut")
    )
    assert collect_multiset(deduplicated_df, "doc_id", "kept") == Counter(
        [(1, generate_text(30, 1).encode()), (2, b"<>")]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("redact-secrets --source ~/raw --out ~/cut")


def test_archived_pages_are_restored(spark, run, store):
    pages = [
        (n, f"https://www.example/{n}", generate_text(400, n // 2)) for n in range(3)
    ]
    store("pages", pages, "page_id long, url string, html string")
    run("archive-pages --source ~/pages --captured-on 2025-03-10 --out ~/archive")
    restored_df = spark.read.parquet(
        run("restore-pages --source ~/archive --out ~/restored")
    )
    assert collect_multiset(restored_df, "page_id", "url", "html") == Counter(pages)


def test_format_chats_limits_loss_spans_to_assistant_turns(spark, run, store):
    store(
        "turns",
        [(1, 0, "user", "hi"), (1, 1, "assistant", "ho")],
        "conv_id int, turn int, role string, text string",
    )
    path = run(
        f"format-chats --source ~/turns --tokenizer {resolve_tokenizer_path('byte_bpe_50k.json')} --out ~/windows"
    )
    [(text, [(start, end)])] = collect_multiset(
        spark.read.parquet(path), "text", "loss_spans"
    )
    assert text[start:end] == "ho"


def test_search_writes_nearest_neighbors(spark, run, store):
    store(
        "vectors",
        [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 1.0])],
        "vec_id long, embedding array<double>",
    )
    matches_df = spark.read.parquet(
        run("search --source ~/vectors --queries ~/vectors --matches 1 --out ~/found")
    )
    assert collect_multiset(matches_df, "query_id", "vec_id") == Counter(
        [(1, 3), (2, 3), (3, 1)]
    )


def test_lexicon_file_can_be_handwritten_and_is_never_overwritten(tmp_path):
    handwritten_path = tmp_path / "by_hand.json"
    lexicon = Lexicon({"grüxa*": 2.0, "vorpe": 5.5}, ["vorpe tea"], -3.0)
    handwritten_path.write_text('{"weights": {"gruxa": 6}}')
    with pytest.raises(FileExistsError):
        write_lexicon(lexicon, str(handwritten_path))
    write_lexicon(lexicon, str(tmp_path / "new.json"))
    assert read_lexicon(str(handwritten_path)) == Lexicon({"gruxa": 6})
    assert read_lexicon(str(tmp_path / "new.json")) == lexicon
