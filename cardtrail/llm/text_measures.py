"""Text quality metrics as Spark SQL expressions. Each is at most O(n log n) in the length of the text."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtrail.llm.support.words import WORD_PATTERN, words_of

REPEAT_WINDOW = 8


class TextMetric(NamedTuple):
    """A metric computed from ``inputs``, which name other metrics or the ``text`` column (never null)."""

    inputs: tuple[str, ...]
    compute: Callable[..., Column]


def repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by repeated windows of ``width`` words, including the first occurrence."""

    def count_repeated(words: Column) -> Column:
        n_windows = F.size(words) - (width - 1)
        # Fast path: most texts have no repeated window, and checking hashes is much cheaper than sorting the windows.
        all_distinct = (n_windows < 2) | (
            F.size(F.array_distinct(_window_hashes(words, width))) == n_windows
        )
        return F.when(all_distinct, 0).otherwise(
            _count_covered_words(_find_repeated_starts(words, width), width)
        )

    return _evaluate_once(words, count_repeated).cast("long")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Spark would otherwise recompute it at every use, even per array element."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def _window_hashes(words: Column, width: int) -> Column:
    def extend_windows(hashes: Column) -> Column:
        count = F.size(hashes) - step
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, step + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    result = F.transform(words, lambda word: F.xxhash64(word.cast("binary")))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        result = _evaluate_once(result, extend_windows)
        current_width = current_width + step
    return result


def _find_repeated_starts(words: Column, width: int) -> Column:
    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.text == F.get(sorted_windows, i - 1).text) | (
                window.text == F.get(sorted_windows, i + 1).text
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, width), " ").alias("text"),
            start.alias("start"),
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)), build_window
    )
    return F.sort_array(_evaluate_once(F.sort_array(windows), get_duplicate_starts))


def _count_covered_words(starts: Column, width: int) -> Column:
    def count_newly_covered(sorted_starts: Column) -> Column:
        return F.transform(
            sorted_starts,
            lambda start, i: F.least(start - F.get(sorted_starts, i - 1), F.lit(width)),
        )

    return F.aggregate(
        _evaluate_once(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _char_count_metric(pattern: str) -> TextMetric:
    return TextMetric(
        ("text",), lambda text: F.regexp_count(text, F.lit(pattern)).cast("long")
    )


TEXT_METRICS = {
    "words": TextMetric(("text",), words_of),
    "n_words": TextMetric(("words",), _count),
    "word_chars": TextMetric(
        ("words",), lambda words: F.length(F.array_join(words, "")).cast("long")
    ),
    "n_repeat_words": TextMetric(("words",), repeated_words),
    "lines": TextMetric(
        ("text",),
        lambda text: F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    ),
    "n_lines": TextMetric(("lines",), _count),
    "n_dup_lines": TextMetric(
        ("lines",), lambda lines: _count(lines) - _count(F.array_distinct(lines))
    ),
    "n_symbols": _char_count_metric("[#*$%&|<>]"),
    "n_capitals": _char_count_metric(r"\p{Lu}"),
    "n_digits": _char_count_metric("[0-9]"),
}
