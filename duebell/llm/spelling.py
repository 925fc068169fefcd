"""Group spelling variants under a canonical form using a permuterm index (Garfield, 1976).

Each word is suffixed with a terminator ``$`` and rotated. Rotating ``head x tail $`` until ``x`` comes last gives
``tail $ head x``. Words that substitute or delete ``x`` therefore all have a rotation that begins with
``tail $ head``, so each single-character edit maps to one prefix range that skips the edited character.

Spark sorts the rotations of all words by that prefix and scans the ranges. A range contains at most one word per letter
of the alphabet plus one shorter word, so common stems and endings do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
)

from duebell.llm.blocks import Batches, map_batches
from duebell.llm.corpus import doc_id, valid_text
from duebell.operators.joins import lookup_join
from duebell.session import materialize

LETTERS = r"A-Za-z\u00C0-\u00FF"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10

# This byte never occurs in valid UTF-8.
TERMINATOR = b"\xff"
# Longer prefixes are hashed so that the index size per word stays linear in the word's length.
MAX_UNHASHED_LENGTH = 64
DIGEST_BYTES = 16
ROTATION_SCHEMA = "prefix binary, whole boolean, doubled boolean, rank bigint"
ROTATIONS_PER_BATCH = 1 << 14


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null texts produce no words, invalid UTF-8 bytes end a word, null ids are preserved, and rows are not deduplicated.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    matches = regexp_extract_all(
        valid_text(), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    ).otherwise(word)
    return docs.select(doc_id(), explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``(word, n)`` for words that are long and frequent enough for reliable variant detection."""
    counts = (
        words.where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


def _compute_prefix_digests(chars: Iterable[bytes]) -> bytes:
    """Return the concatenated digests of every prefix of ``chars``, starting with the empty prefix."""
    hasher = xxhash.xxh3_128()
    digests = bytearray(hasher.digest())
    for char in chars:
        hasher.update(char)
        digests += hasher.digest()
    return bytes(digests)


def iter_rotations(word: str) -> Iterator[tuple[bytes, bool, bool]]:
    """Yield ``(prefix, whole, doubled)`` for every rotation of a word, with and without its last letter.

    Full rotations match insertions, and truncated rotations match substitutions and deletions.
    ``doubled`` is true if the skipped letter repeats the previous one, so deleting either gives the same word.
    """
    chars = [char.encode() for char in word]
    rotation_buffer = TERMINATOR.join([word.encode()] * 2)
    offsets = [0, *accumulate(map(len, chars))]
    if len(word) > MAX_UNHASHED_LENGTH:
        head_digests = _compute_prefix_digests(chars)
        tail_digests = _compute_prefix_digests(reversed(chars))

    def build_prefix(head_end: int, tail_start: int) -> bytes:
        if head_end + len(word) - tail_start <= MAX_UNHASHED_LENGTH:
            return rotation_buffer[
                offsets[tail_start] : offsets[-1] + 1 + offsets[head_end]
            ]
        tail = DIGEST_BYTES * (len(word) - tail_start)
        head = DIGEST_BYTES * head_end
        return (
            tail_digests[tail : tail + DIGEST_BYTES]
            + TERMINATOR * 2
            + head_digests[head : head + DIGEST_BYTES]
        )

    for pos in range(len(word)):
        yield build_prefix(pos, pos), True, False
        yield build_prefix(pos, pos + 1), False, pos > 0 and word[pos] == word[pos - 1]
    yield build_prefix(len(word), len(word)), True, False


def _generate_rotation_batches(batches: Batches) -> Batches:
    field_types = pa.binary(), pa.bool_(), pa.bool_(), pa.int64()
    entry_type = pa.struct(zip(("prefix", "whole", "doubled", "rank"), field_types))
    words = (
        pair
        for batch in batches
        for pair in zip(batch["word"].to_pylist(), batch["rank"].to_pylist())
    )
    entries = (
        (*rotation, rank) for word, rank in words for rotation in iter_rotations(word)
    )
    for chunk in batched(entries, ROTATIONS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))


def build_permuterm_index(words: DataFrame) -> DataFrame:
    """Return ``(prefix, whole, doubled, rank)`` for the rotations of each ``(word, rank)``, as in ``iter_rotations``.

    Rotations are generated with built-in expressions. Only the rare words that need hashed prefixes go through Python.
    """
    words = words.select("word", "rank")
    is_short = length("word") <= MAX_UNHASHED_LENGTH
    steps = words.where(is_short).selectExpr(
        "*", "explode(sequence(0, 2 * length(word))) AS step"
    )
    short_rotations = steps.selectExpr(
        "*", "int(step DIV 2) AS cut", "step % 2 AS skipped"
    ).selectExpr(
        f"binary(substr(word, cut + skipped + 1)) || X'{TERMINATOR.hex()}' || binary(substr(word, 1, cut)) AS prefix",
        "skipped = 0 AS whole",
        "skipped = 1 AND cut > 0 AND substr(word, cut, 1) = substr(word, cut + 1, 1) AS doubled",
        "rank",
    )
    return short_rotations.union(
        map_batches(words.where(~is_short), _generate_rotation_batches, ROTATION_SCHEMA)
    )


def find_edit_neighbours(words: DataFrame) -> DataFrame:
    """Find the neighbours at edit distance 1 of each distinct ``(word, rank)``, as ``(rank, near)`` per index prefix.

    Words are identified by rank. Each neighbour appears in exactly one of a word's rows.
    """
    index = build_permuterm_index(words).repartitionByRange("prefix")
    candidates = index.withColumn(
        "words", count("*").over(Window.partitionBy("prefix"))
    ).where("words > 1")
    groups = candidates.groupBy("prefix").agg(
        collect_list(struct("rank", "whole", "doubled")).alias("members")
    )
    is_neighbour = "other.rank != rank AND NOT (other.whole AND doubled OR other.doubled AND whole)"
    return groups.selectExpr("members", "inline(members)").selectExpr(
        "rank", f"filter(members, other -> {is_neighbour}).rank AS near"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve ``(word, form)`` edges to ``(word, root)`` by pointer jumping, doubling the hop count on each pass."""
    roots = forms.selectExpr("word", "form AS root")
    while True:
        metrics = Observation()
        joined = lookup_join(roots, roots.toDF("root", "next"), "root").observe(
            metrics, count("next").alias("words")
        )
        roots = materialize(
            joined.selectExpr("word", "coalesce(next, root) AS root"), "spelling-roots"
        )
        if not metrics.get["words"]:
            return roots


def group_spellings(counts: DataFrame, dominance: int = DOMINANCE_RATIO) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for every word in ``counts (word, n)``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    most frequent neighbour (ties broken by code-point order), provided it is at least ``dominance`` times as frequent;
    otherwise ``form`` and ``form_n`` are null. ``root`` is the canonical spelling at the end of the ``form`` chain.

    Counts of duplicate words are summed. Null words and words without a positive count are dropped. Words may have any
    length, other columns are ignored, and empty input returns no rows.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    totals = (
        counts.groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .where("word IS NOT NULL AND n > 0")
    )
    # Ranks follow this sort order, so a word's only candidate form is the neighbour with the minimum rank.
    ranked = totals.orderBy(desc("n"), "word").withColumn(
        "rank", monotonically_increasing_id()
    )
    words = materialize(ranked, "ranked-words")

    neighbours = find_edit_neighbours(words).groupBy("rank")
    neighbours = neighbours.agg(
        F.sum(size("near")).alias("n_near"), F.min(array_min("near")).alias("best")
    )
    candidates = lookup_join(
        words.join(neighbours, "rank", "left"),
        words.toDF("form", "form_n", "best"),
        "best",
    )
    form_exprs = (
        f"if(form_n DIV {dominance:d} >= n, {name}, NULL) AS {name}"
        for name in ("form", "form_n")
    )
    forms = materialize(
        candidates.selectExpr(
            "word", "n", "coalesce(n_near, 0) AS n_near", *form_exprs
        ),
        "spelling-forms",
    )

    with_roots = forms.join(
        _resolve_roots(forms.where("form IS NOT NULL")), "word", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
