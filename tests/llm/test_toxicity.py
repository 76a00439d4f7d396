"""Tests for lexicon matching and learning. The insults and their obfuscations are synthetic test data."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from closebell.llm.lexicon_learning import learn_lexicon
from closebell.llm.toxicity import (
    EXCEPTIONS,
    Lexicon,
    Matcher,
    drop_toxic,
    with_toxicity,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_multiset,
    make_documents,
    generate_text,
    make_dataframe,
)

TERMS = ["idiot", "loser", "trash", "moron*", "shut up", "ass"]


def find_matched_terms(text: str) -> set[str]:
    return {TERMS[index] for index in Matcher(TERMS, EXCEPTIONS).densities(text)}


def make_labels(spark, rows):
    return make_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "term"),
    [
        ("You IDIOT!", "idiot"),
        ("an 1d10t", "idiot"),
        ("іdіοt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200bio\u0336t", "idiot"),
        ("@idiot", "idiot"),
        ("1o$3r", "loser"),
        ("tr@sh", "trash"),
        ("so moronic", "moron*"),
        ("shut,\n UP", "shut up"),
        ("the trash can holds you, trash", "trash"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert find_matched_terms(text) == {term}


@pytest.mark.parametrize(
    "text",
    ["closer", "idiotic", "oxymoron", "room 455", "a Trash-can", "take out the trash"],
)
def test_ignores_partial_words_numbers_and_exception_phrases(text):
    assert not find_matched_terms(text)


def test_scores_normalize_matches_by_document_length(spark):
    lexicon = Lexicon({"idiot": 2.0, "loser": 0.5}, bias=-1.0)
    rows = make_edge_case_rows(
        ["idiot loser idiot" + " word" * 97, "idiot" + " word" * 899]
    )
    weighted_densities = {-20: 4.5 / 2, -13: 2 / 10}
    scored_rows = (
        with_toxicity(make_documents(spark, rows), lexicon)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.score == pytest.approx(
            1 / (1 + math.exp(1 - weighted_densities.get(row.doc_id, 0)))
        )
    clean_df = drop_toxic(make_documents(spark, rows), lexicon)
    assert collect_multiset(clean_df, "doc_id", "text", "score") == Counter(
        (*row, "extra") for row in rows[1:]
    )


def test_learned_lexicon_matches_unseen_suffixes_without_overfitting_to_duplicates(
    spark,
):
    rng = random.Random(4)

    def generate_insults(suffixes: str) -> str:
        return "".join(
            f" {rng.choice(['grux', 'vorp'])}{rng.choice(suffixes)}" for _ in range(3)
        )

    duplicated_text = "quokka zebu marmot " + generate_text(40, 0)
    texts = [
        generate_text(60, n) + (generate_insults("aeu") if n % 8 == 0 else "")
        for n in range(240)
    ] + [duplicated_text + generate_insults("a")] * 40
    labels = [(n, int(n % 8 == 0 or n >= 240)) for n in range(280)] + [
        (None, 1),
        (1, None),
        (8, 0),
        (999, 1),
        (280, 0),
    ]
    lexicon = learn_lexicon(
        make_documents(spark, [*enumerate([*texts, None]), (0, texts[0])]),
        make_labels(spark, labels),
    )
    held_out_texts = [
        *(
            generate_text(60, 500 + n) + (generate_insults("kyz") if n % 2 else "")
            for n in range(40)
        ),
        duplicated_text,
    ]
    assert collect_multiset(
        drop_toxic(make_documents(spark, enumerate(held_out_texts)), lexicon), "doc_id"
    ) == Counter((n,) for n in range(0, 41, 2))


def test_learns_other_insults_despite_duplicates_of_long_toxic_text(spark):
    duplicated_text = (
        " ".join(
            "q" + "".join(letters) for letters in product("bcdfghjkmnpstw", repeat=3)
        )
        + " grux" * 60
    )
    assert len(set(duplicated_text.split())) > 2000
    duplicates = [duplicated_text] * 60 + [
        f"{duplicated_text} {generate_text(3, n)} {n}" for n in range(60)
    ]
    texts = [
        generate_text(60, n) + " vorp" * 3 * (n % 8 == 0) for n in range(240)
    ] + duplicates
    labels = [(n, int(n % 8 == 0 or n >= 240)) for n in range(360)]
    lexicon = learn_lexicon(
        make_documents(spark, enumerate(texts)), make_labels(spark, labels)
    )
    held_out_texts = [
        *(generate_text(60, 500 + n) + " vorp" * 3 * (n % 2) for n in range(40)),
        duplicated_text,
    ]
    clean_df = drop_toxic(make_documents(spark, enumerate(held_out_texts)), lexicon)
    assert collect_multiset(clean_df, "doc_id") == Counter(
        (n,) for n in range(0, 40, 2)
    )


def test_exact_duplicates_do_not_affect_sample_or_weights(spark):
    rows = [(n, generate_text(30, n) + " vorp" * (n % 4 == 0)) for n in range(60)]
    labels_df = make_labels(
        spark, [(n, int(n % 4 == 0 or n >= 60)) for n in range(300)]
    )
    duplicates = [(n, rows[0][1]) for n in range(60, 300)] + rows
    lexicon = learn_lexicon(make_documents(spark, rows), labels_df, max_examples=40)
    assert "vorp" in lexicon.weights
    assert (
        learn_lexicon(
            make_documents(spark, rows + duplicates), labels_df, max_examples=40
        )
        == lexicon
    )


def test_training_respects_max_examples(spark):
    rows = [(n, f"insult{'abcdefghjk'[n % 10]} {n}") for n in range(100)]
    labels_df = make_labels(spark, [(n, 1) for n in range(100)])
    assert learn_lexicon(make_documents(spark, rows), labels_df).weights
    assert not learn_lexicon(
        make_documents(spark, rows), labels_df, max_examples=1
    ).weights


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    lexicon = learn_lexicon(make_documents(spark, rows), make_labels(spark, []))
    assert collect_multiset(
        drop_toxic(make_documents(spark, rows), lexicon), "doc_id", "text"
    ) == Counter(rows)
