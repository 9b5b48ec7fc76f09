"""Line order must be preserved regardless of how positions are distributed across the internal buckets."""

import random
from itertools import accumulate

import pytest

from lexiloom.operators.lines import ngrams_across_lines, number_lines
from lexiloom.sources.inputs import SCHEMAS
from tests import brute_force
from tests.building import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def books():
    """Generate books with position gaps from 1 to 2**55 and short lines, so that n-grams span many lines."""
    rng = random.Random(3)
    texts = [None, "", "--", "Chapter 1", *"abcdefg", "h i", "j k l m n o"]
    return {
        f"gaps to 2**{bits}": [
            (position, rng.choice(texts))
            for position in accumulate(
                (1 << rng.randint(0, bits) for _ in range(200)), initial=-(8 << bits)
            )
        ]
        for bits in (0, 12, 18, 30, 42, 55)
    }


@pytest.fixture(scope="module")
def lines(spark, books):
    rows = [(title, *line) for title, content in books.items() for line in content]
    return make_df(
        spark, SCHEMAS["book_lines"], random.Random(4).sample(rows, len(rows))
    )


def test_line_and_chapter_numbers(lines, books):
    expected = [
        (
            title,
            position,
            text,
            line_number,
            sum(line_text == "Chapter 1" for _, line_text in content[:line_number]),
        )
        for title, content in books.items()
        for line_number, (position, text) in enumerate(content, 1)
    ]
    assert collect_sorted_rows(number_lines(lines)) == sorted(expected)


@pytest.mark.parametrize("n", [1, 2, 4, 7])
def test_ngrams_across_lines(lines, books, n):
    expected = [
        (title, *ngram)
        for title, content in books.items()
        for ngram in brute_force.runs(
            [word for _, text in content for word in brute_force.words(text)], n
        )
    ]
    assert collect_sorted_rows(ngrams_across_lines(lines, n)) == sorted(expected)
