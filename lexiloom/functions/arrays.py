"""Slicing and n-gram helpers for word arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_columns(n: int) -> list[str]:
    """Return the column names for the words of an n-gram: word1, word2 and so on."""
    return [f"word{position}" for position in range(1, n + 1)]


def head(items: Column | str, count: Column | int) -> Column:
    """Return the first ``count`` items, or all of them if there are fewer."""
    return F.slice(items, 1, count)


def tail(items: Column | str, count: Column | int) -> Column:
    """Return the last ``count`` items, or all of them if there are fewer."""
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), count)


def sliding_ngrams(words: Column | str, n: int, padded: bool = False) -> Column:
    """Return all n-grams of ``words`` as an array of structs with the fields ``word_columns(n)``.

    If ``padded`` is set, an n-gram starts at every word, and trailing n-grams are padded with nulls.
    """
    if n < 1:
        raise ValueError(f"an n-gram needs at least one word, got n={n}")
    num_ngrams = (
        F.size(words) if padded else F.greatest(F.size(words) - (n - 1), F.lit(0))
    )
    shifted = [
        F.slice(words, start, num_ngrams).alias(name)
        for start, name in enumerate(word_columns(n), 1)
    ]
    return F.arrays_zip(*shifted)
