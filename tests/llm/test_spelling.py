"""Test spelling variant grouping against a brute-force pairwise comparison. All words and misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebell.llm.spelling import (
    MAX_UNHASHED_LENGTH,
    count_words,
    group_spellings,
    extract_words,
    build_permuterm_index,
    iter_rotations,
)
from duebell.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    sort_rows,
    generate_edge_case_rows,
)
from tests.support import NO_COALESCE_CONF, configured, to_sorted_tuples

WORD_COUNTS_SCHEMA = "word string, n bigint"


def tokenize(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]


def brute_force_corrections(counts, dominance=10):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def test_iter_rotations_yields_full_and_truncated_rotations():
    entries = [
        (prefix.replace(b"\xff", b"$").decode(), *flags)
        for prefix, *flags in iter_rotations("ébb")
    ]
    assert [prefix for prefix, is_full, _ in entries if is_full] == [
        "ébb$",
        "bb$é",
        "b$éb",
        "$ébb",
    ]
    assert [
        (prefix, is_doubled) for prefix, is_full, is_doubled in entries if not is_full
    ] == [
        ("bb$", False),
        ("b$é", False),
        ("$éb", True),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aé$", max_size=2), min_size=4, max_size=4),
    st.sampled_from([0, MAX_UNHASHED_LENGTH // 2 - 1]),
)
def test_rotations_match_once_at_edit_distance_one_and_never_beyond(parts, padding):
    head, tail, *middles = parts
    a, b = ("a" * padding + head + middle + tail + "é" * padding for middle in middles)
    match_count = sum(
        prefix == other_prefix
        and not (is_full and other_is_doubled or is_doubled and other_is_full)
        for prefix, is_full, is_doubled in iter_rotations(a)
        for other_prefix, other_is_full, other_is_doubled in iter_rotations(b)
    )
    assert a == b or match_count == is_one_edit_apart(a, b)


def test_permuterm_index_matches_rotations_for_short_and_long_words(spark):
    words = [
        "",
        "a",
        "ébb",
        "😀😀\0 ",
        *(
            ("aéé" * MAX_UNHASHED_LENGTH)[: MAX_UNHASHED_LENGTH + n]
            for n in (-1, 0, 1, 2)
        ),
    ]
    index = build_permuterm_index(
        create_small_dataframe(
            spark, list(enumerate(words)), "rank bigint, word string"
        )
    )
    assert to_sorted_tuples(index) == sorted(
        (*entry, rank)
        for rank, word in enumerate(words)
        for entry in iter_rotations(word)
    )


def test_corrections_ties_and_chains_match_hand_computed_results(spark):
    counts = {
        "letters": 2000,
        "leters": 200,
        "leterz": 20,
        "letrz": 2,
        "lettres": 3,
        "betters": 201,
        "fetters": 2000,
    }
    assert to_sorted_tuples(
        group_spellings(documents(spark, list(counts.items()), WORD_COUNTS_SCHEMA))
    ) == [
        ("betters", None, "betters", 201, 2, None),
        ("fetters", None, "fetters", 2000, 2, None),
        ("leters", "letters", "letters", 200, 2, 2000),
        ("leterz", "leters", "letters", 20, 2, 200),
        ("letrz", "leterz", "letters", 2, 1, 20),
        ("letters", None, "letters", 2000, 3, None),
        ("lettres", None, "lettres", 3, 0, None),
    ]


def test_dense_vocabulary_matches_brute_force(spark):
    rng = random.Random(3)
    words = {
        "".join(
            rng.choices("ab$\0é😀\uff5e", [9, 9, 1, 1, 1, 1, 1], k=rng.randint(0, 7))
        )
        for _ in range(2500)
    }
    counts = {word: 2 ** rng.randint(0, 12) for word in sorted(words)}
    with configured(spark, NO_COALESCE_CONF):
        grouped = group_spellings(
            documents(spark, list(counts.items()), WORD_COUNTS_SCHEMA), dominance=2
        )
        assert to_sorted_tuples(grouped) == brute_force_corrections(counts, 2)


def test_matches_long_words_across_hashing_threshold(spark):
    counts = {"a" * (MAX_UNHASHED_LENGTH + n): 10 ** (n + 6) for n in range(-6, 7)}
    for length in (
        MAX_UNHASHED_LENGTH - 1,
        MAX_UNHASHED_LENGTH,
        MAX_UNHASHED_LENGTH + 1,
        20_000,
    ):
        word = "".join(random.Random(length).choices("acgé", k=length))
        edits = [
            word[1:],
            word[:-1],
            word[:30] + word[31:],
            "x" + word,
            word[:9] + "x" + word[10:],
            "xx" + word[2:],
        ]
        counts |= {word: 50} | dict.fromkeys(edits, 5)
    assert to_sorted_tuples(
        group_spellings(documents(spark, list(counts.items()), WORD_COUNTS_SCHEMA))
    ) == brute_force_corrections(counts)


def test_sums_duplicate_word_counts_and_drops_invalid_rows(spark):
    rows = [
        ("word", 15),
        ("word", 15),
        ("ward", 3),
        ("ward", None),
        (None, 9),
        ("cord", 0),
        ("lord", None),
    ]
    expected = [("ward", "word", "word", 3, 1, 30), ("word", None, "word", 30, 1, None)]
    assert (
        to_sorted_tuples(group_spellings(documents(spark, rows, WORD_COUNTS_SCHEMA)))
        == expected
    )


def test_edge_case_documents_match_brute_force_with_task_retries(spark):
    rows = [
        *generate_edge_case_rows(6000),
        (
            30,
            "ÉCOLIERS Écoliers écoliers, ÉCOLIER1écolier ÿÿÿÿÿÿÿĀÿÿÿÿÿÿÿ écoliers "
            + "Y" * 5000,
        ),
    ]
    counts = Counter(token for _, text in rows for token in tokenize(text))
    grouped = group_spellings(
        count_words(extract_words(fail_first_task_attempt(documents(spark, rows))))
    )
    assert to_sorted_tuples(grouped) == brute_force_corrections(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )


def test_invalid_utf8_bytes_delimit_words(spark):
    docs = documents(spark, [(1, b"One\xc3two\xffTHREE")], "doc_id bigint, text binary")
    assert to_sorted_tuples(extract_words(docs)) == [
        (1, "one"),
        (1, "three"),
        (1, "two"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "too short")]])
def test_returns_no_rows_without_eligible_words(spark, rows):
    assert (
        to_sorted_tuples(
            group_spellings(count_words(extract_words(documents(spark, rows))))
        )
        == []
    )


def test_rejects_dominance_that_allows_correction_cycles(spark):
    with pytest.raises(ValueError, match="twice"):
        group_spellings(documents(spark, [], WORD_COUNTS_SCHEMA), dominance=1)
