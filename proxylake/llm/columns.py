"""Column expressions for text and word arrays."""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SPACE_WHITESPACE = "\t\n\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. Splitting on a single character is much faster than regex matching."""
    return array_remove(split(text, " "), "")


def words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null yields an empty array."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")),
        NON_SPACE_WHITESPACE,
        null_to_empty(text),
    )
    return split_on_spaces(normalized)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. Null ids match every fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == fold, lit(True)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise the optimizer may inline the expression into a lambda, which re-evaluates it for each array element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements in the array ``values``."""

    def map_windows(array: Column) -> Column:
        def combine_window(start: Column) -> Column:
            return combine(
                array[start], *(array[start + offset] for offset in range(1, width))
            )

        return transform(index_range(size(array) - (width - 1)), combine_window)

    return bind(values, map_windows)
