"""Text quality signals computed with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpanel.llm.columns import WORD_PATTERN, let

WINDOW_WORDS = 8
_MAX_SHORT_WORD_LENGTH = 3
# Sentence-ending punctuation, plus closing quotes and brackets.
_TERMINAL_PUNCTUATION = ".!?…。！？\"'”’»)"


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals computed over the full text, which must not be null.

    Word counts: ``n_words``, ``n_distinct_words``, ``n_short_words`` (up to three characters),
    ``n_letterless_words`` and ``n_repeat_words`` (words in repeated 8-grams, including the first occurrence).
    Character counts: ``word_chars`` and its subsets ``n_letters``, ``n_capitals``, ``n_symbols`` and
    ``n_exclamations``.
    Line counts: ``n_lines`` (lines containing a word) and its subsets ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_finished_lines`` (lines ending in terminal punctuation).
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def compute_signals(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_short_words": F.size(
                F.filter(words, lambda word: F.length(word) <= _MAX_SHORT_WORD_LENGTH)
            ),
            "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_repeat_words": _count_repeated_words(words),
            "word_chars": word_chars,
            "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: compute_signals(words, lines)),
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.lit(_TERMINAL_PUNCTUATION).contains(
        F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have none, so a cheap hash check runs before sorting the windows."""
    num_windows = F.size(words) - (WINDOW_WORDS - 1)

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return F.struct(window_text.alias("words"), start.alias("start"))

    sorted_windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), num_windows - 1), build_window)
    )
    all_distinct = F.size(F.array_distinct(_window_hashes(words))) == num_windows
    return (
        F.when(num_windows < 2, 0)
        .when(all_distinct, 0)
        .otherwise(
            let(let(sorted_windows, _repeated_window_starts), _count_covered_words)
        )
    )


def _window_hashes(words: Column) -> Column:
    """Hash each eight-word window by combining half-window hashes, doubling from two to four to eight words."""

    def double_window_size(hashes: Column, half_size: int) -> Column:
        def combine_halves(half_hashes: Column) -> Column:
            count = F.size(half_hashes) - half_size
            return F.zip_with(
                F.slice(half_hashes, 1, count),
                F.slice(half_hashes, half_size + 1, count),
                lambda a, b: F.xxhash64(a, b),
            )

        return let(hashes, combine_halves)

    hashes = words
    for power in range(WINDOW_WORDS.bit_length() - 1):
        hashes = double_window_size(hashes, 1 << power)
    return hashes


def _repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window.words.isin(
            F.get(ordered, index - 1).words, F.get(ordered, index + 1).words
        )

    return F.sort_array(
        F.transform(F.filter(ordered, is_duplicate), lambda window: window.start)
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, counting overlaps only once."""
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.lit(WINDOW_WORDS), start - F.get(starts, index - 1)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
