"""Document-level text statistics, implemented as built-in Spark expressions.

Words are delimited by ASCII whitespace. No shuffle is required, and a text of n words takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

MetricsBuilder = Callable[[Column, Column], Mapping[str, Column]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = r"[#*$%&|<>]+"
NGRAM_SIZE = 3
_POSITION_BITS = 31


def compute_text_metrics(text: Column, build_metrics: MetricsBuilder) -> Column:
    """Return a generator expression that yields one row with the columns of ``build_metrics(text, words)``.

    The text is split once, and downstream filters and projections cannot cause Spark to recompute the row.
    """

    def build_row(words: Column) -> Column:
        return struct(
            *[value.alias(name) for name, value in build_metrics(text, words).items()]
        )

    return inline(
        transform(array(regexp_extract_all(text, lit(WORD_PATTERN), 0)), build_row)
    )


def base_counts(text: Column, words: Column) -> dict[str, Column]:
    """Count words, code points in words, symbols, lines duplicating an earlier line, and words in repeated n-grams."""
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matching_chars(text, SYMBOLS_PATTERN),
        "n_dup_lines": _let(
            non_blank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": when(
            size(words) > NGRAM_SIZE, _words_in_repeated_ngrams(words)
        ).otherwise(0),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def count_matching_chars(text: Column, pattern: str) -> Column:
    """Count the code points covered by matches of ``pattern``."""
    return length(text) - length(regexp_replace(text, pattern, ""))


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams of ``NGRAM_SIZE`` words, including their first occurrences.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first hashed, with its position packed
    into the low bits. Only n-grams with duplicate hashes are then compared exactly.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(NGRAM_SIZE)]

    def resolve_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(position)).alias("words"), position.alias("place")
        )

    positions = sequence(lit(0), size(words) - NGRAM_SIZE)
    packed_hashes = transform(
        positions, lambda pos: shiftleft(xxhash64(*ngram_at(pos)), _POSITION_BITS) + pos
    )
    candidates = _find_duplicates(
        packed_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated = _find_duplicates(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    covered = transform(
        repeated,
        lambda ngram: array(*[ngram["place"] + offset for offset in range(NGRAM_SIZE)]),
    )
    return size(array_distinct(flatten(covered)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. The key must be a prefix of the items' sort key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(get(ordered, i - 1)))
            | (key(item) == key(get(ordered, i + 1))),
        )

    return _let(sort_array(items), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
