"""Text statistics used as signals by the quality rules. All are computed per row, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flockwise.functions.columns import column
from flockwise.llm.expressions import let, with_struct_fields, split_on_whitespace

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Matches a line ending in a single terminal punctuation mark, optionally followed by quotes or brackets.
SENTENCE_END_PATTERN = r"""[^.!?\s]\s?[.!?。]["'”’»)]*\s*$"""
# The most common function words (stop words) in English, French, German and Spanish.
FUNCTION_WORDS = """
    the be to of and that have with in is it for
    le la les de des et un une est que qui dans
    der die das und ist nicht von zu den mit ein auf
    el los las y en del por con una para se no
""".split()


def measure_texts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the following count columns to every row. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words).
    - ``n_letters``, ``n_capitals`` and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_mark_runs``: runs of two or more characters from ``!``, ``?`` and ``SYMBOLS``.
    - ``n_letterless_words`` and ``n_function_words`` (distinct ``FUNCTION_WORDS`` present).
    - ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_sentence_lines``.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.

    All counts are 0 for null or empty text. Long texts are not truncated and take ``O(n log n)`` time.
    Existing columns with these names are overwritten.
    """
    text = coalesce(column(text_col), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Text is mostly lowercase letters and whitespace. Collapsing them leaves a short string that is cheap to rescan.
    rest = regexp_replace(text, r"[\p{Ll}\s]+", " ")
    return with_struct_fields(
        documents,
        let([text, split_on_whitespace(text), lines, rest], _compute_signal_counts),
    )


def _compute_signal_counts(
    text: Column, words: Column, lines: Column, rest: Column
) -> Column:
    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(rest, pattern, ""))

    def build_counts_struct(word_hashes: Column, word_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(word_hashes)),
            "word_chars": word_chars,
            "n_letters": word_chars - count_chars_excluding(r"[\p{L}\p{M} ]+"),
            "n_capitals": count_chars_excluding(r"\P{Lu}+"),
            "n_symbols": count_chars_excluding(f"[^{SYMBOLS}]+"),
            "n_mark_runs": regexp_count(rest, lit(f"[!?{SYMBOLS}]{{2,}}")),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\p{L}\s]++(?!\S)")
            ),
            "n_function_words": size(
                array_intersect(word_hashes, _hash_words(lit(FUNCTION_WORDS)))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_sentence_lines": size(
                F.filter(
                    lines, lambda line: right(line, lit(8)).rlike(SENTENCE_END_PATTERN)
                )
            ),
            "n_repeat_words": let(_hash_windows(word_hashes), _count_repeat_words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let([_hash_words(words), length(array_join(words, ""))], build_counts_struct)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_windows(word_hashes: Column) -> Column:
    """Return a 64-bit hash for each sliding window of ``REPEAT_WINDOW`` words."""
    first_hashes = F.slice(
        word_hashes, 1, greatest(size(word_hashes) - REPEAT_WINDOW + 1, lit(0))
    )
    return transform(
        first_hashes,
        lambda first_hash, pos: xxhash64(
            first_hash,
            *[word_hashes[pos + offset] for offset in range(1, REPEAT_WINDOW)],
        ),
    )


def _count_repeat_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting. Most texts have none and skip the sort."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, index - 1)["hash"],
                get(sorted_windows, index + 1)["hash"],
            )

        starts = F.filter(sorted_windows, is_duplicate)["place"]
        positions = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    indexed_windows = transform(
        windows, lambda window, pos: struct(window.alias("hash"), pos.alias("place"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates, let(sort_array(indexed_windows), count_covered_words)
    ).otherwise(0)
