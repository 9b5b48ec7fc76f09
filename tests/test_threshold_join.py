import numpy as np
import pyarrow as pa
import pytest

from lexiloom.operators import threshold_join
from lexiloom.operators.threshold_join import (
    generate_candidate_pairs,
    build_recurring_word_stripes,
    find_correlations_above,
)
from lexiloom.plans.correlations import correlation_network
from tests.building import make_df, collect_sorted_rows
from tests.comparing import SQL_BY_JOB, fetch_sql_rows


def generate_correlated_words(num_sections, num_words, density_range, seed):
    """Return a boolean section-by-word incidence matrix. Every second column is a noisy copy of the previous one."""
    rng = np.random.default_rng(seed)
    rates = np.repeat(rng.uniform(*density_range, num_words // 2), 2)
    incidence = rng.random((num_sections, num_words), np.float32) < rates
    copy_mask = rng.random((num_sections, num_words // 2), np.float32) < rng.uniform(
        0.3, 1.1, num_words // 2
    )
    incidence[:, 1::2] = np.where(
        copy_mask,
        incidence[:, ::2],
        incidence[:, 1::2] & (rng.random(num_words // 2) < 0.5),
    )
    return incidence


def tokens_of(spark, books):
    nonzero_indices = [
        (title, *np.nonzero(incidence)) for title, incidence in books.items()
    ]
    tables = [
        pa.table(
            {
                "book": [title] * len(word_ids),
                "section": sections,
                "word": [f"w{word_id:05}" for word_id in word_ids],
            }
        )
        for title, sections, word_ids in nonzero_indices
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


def brute_force_correlated_pairs(books, min_count, cutoff):
    pairs = []
    for title, incidence in books.items():
        frequent_ids = np.flatnonzero(incidence.sum(axis=0) >= min_count)
        matrix = incidence[:, frequent_ids].astype(np.float32)
        num_sections = float(matrix.any(axis=1).sum())
        doc_freq = matrix.sum(axis=0, dtype=float)
        scaled_std = np.sqrt(
            np.where(
                doc_freq < num_sections, doc_freq * (num_sections - doc_freq), np.inf
            )
        )
        for chunk in np.array_split(np.arange(len(frequent_ids)), 20):
            cooccurrences = (matrix[:, chunk].T @ matrix).astype(float)
            phi = (
                num_sections * cooccurrences - np.outer(doc_freq[chunk], doc_freq)
            ) / np.outer(scaled_std[chunk], scaled_std)
            for i, j in zip(
                *np.nonzero(
                    (phi.round(9) > cutoff)
                    & (chunk[:, None] < np.arange(len(frequent_ids)))
                )
            ):
                word_pair = f"w{frequent_ids[chunk[i]]:05}", f"w{frequent_ids[j]:05}"
                pairs.append((title, *word_pair, cooccurrences[i, j], phi[i, j]))
    return sorted(pairs)


def assert_same_pairs(actual, expected):
    assert [row[:4] for row in actual] == [row[:4] for row in expected] != []
    np.testing.assert_allclose([row[4] for row in actual], [row[4] for row in expected])


@pytest.mark.parametrize("cutoff", [0, 0.15, 0.5, 0.9])
def test_short_and_long_books_match_brute_force(spark, as_on_a_cluster, cutoff):
    books = {
        f"{num_sections} sections": generate_correlated_words(
            num_sections, 60, (0, 1), num_sections
        )
        for num_sections in (1, 8, 64, 513)
    }
    books["sparse"] = generate_correlated_words(2000, 200, (0, 0.03), seed=0)
    books["8 sections"][:, 0] = True
    result_df = find_correlations_above(tokens_of(spark, books), 2, cutoff)
    assert_same_pairs(
        collect_sorted_rows(result_df), brute_force_correlated_pairs(books, 2, cutoff)
    )


def test_scales_to_over_ten_thousand_recurring_words(spark):
    books = {"serial": generate_correlated_words(1500, 13_000, (0.005, 0.015), seed=1)}
    assert (books["serial"].sum(axis=0) >= 5).sum() > 10_000
    tokens_df = tokens_of(spark, books)
    expected = brute_force_correlated_pairs(books, 5, 0.5)
    assert_same_pairs(
        collect_sorted_rows(find_correlations_above(tokens_df, 5, 0.5)), expected
    )
    assert generate_candidate_pairs(
        build_recurring_word_stripes(tokens_df, 5), 0.5
    ).count() < 2 * len(expected)


def test_shuffles_words_as_bitmasks_instead_of_per_section(
    spark, as_on_a_cluster, written_plans
):
    find_correlations_above(
        tokens_of(
            spark, {"short": generate_correlated_words(20, 10, (0.2, 0.6), seed=2)}
        ),
        2,
        0.5,
    )
    shuffles = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert any("band" in line for line in shuffles) and not any(
        "(section" in line for line in shuffles
    )


def test_filters_rare_words_in_short_books_before_shuffle(spark, written_plans):
    build_recurring_word_stripes(
        tokens_of(
            spark, {"short": generate_correlated_words(20, 10, (0.2, 0.6), seed=2)}
        ),
        5,
    )
    pre_shuffle_plan = written_plans[-1].partition("Exchange hashpartitioning(book")[2]
    assert (
        ">= 5" in pre_shuffle_plan
        and "Exchange hashpartitioning" not in pre_shuffle_plan
    )


def test_prunes_random_cooccurrences_in_long_books_before_recount(spark, monkeypatch):
    books = {
        "serial": generate_correlated_words(3000, 200, (0.1, 0.3), seed=3),
        "short": generate_correlated_words(90, 20, (0.1, 0.3), seed=4),
    }
    original_recount = threshold_join._recount
    captured = {}

    def spy_recount(candidates_df, stripes_df):
        captured.update(
            pairs=candidates_df.count(),
            books=collect_sorted_rows(stripes_df.select("book").distinct()),
        )
        return original_recount(candidates_df, stripes_df)

    monkeypatch.setattr(threshold_join, "_recount", spy_recount)
    assert_same_pairs(
        collect_sorted_rows(find_correlations_above(tokens_of(spark, books), 5, 0.5)),
        brute_force_correlated_pairs(books, 5, 0.5),
    )
    assert captured["books"] == [("serial",)]
    assert captured["pairs"] < 200 * 199 / 2 * 0.4


def test_min_count_includes_occurrences_across_stripes_and_duplicate_rows(
    spark, as_on_a_cluster
):
    rows = [
        ("long", section, word) for section in (1, 600, 1200) for word in ("a", "b")
    ]
    rows += [("long", 2, "c")] * 3 + [("long", 3, "rare"), ("long", 4, None)]
    rows += [
        ("late", section, word)
        for section, word in [(700, "a"), (700, "b"), (701, "c")] * 3
    ]
    rows += [
        (None, section, word) for section, word in [(1, "a"), (1, "b"), (600, "c")] * 3
    ]
    tokens_df = make_df(spark, "book string, section bigint, word string", rows)
    assert collect_sorted_rows(find_correlations_above(tokens_df, 3, 0.5)) == [
        ("late", "a", "b", 1, 1.0),
        ("long", "a", "b", 3, 1.0),
    ]
    assert (
        collect_sorted_rows(find_correlations_above(tokens_df.limit(0), 3, 0.5)) == []
    )


def test_correlation_network_supports_zero_min_share(spark, odd_dir):
    edges_df = correlation_network(
        spark, odd_dir, cutoff=0.5, min_count=5, min_share=0
    ).filter("src < dst")
    expected = sorted(
        row[:3] for row in fetch_sql_rows(SQL_BY_JOB["rare_word_correlations"], odd_dir)
    )
    assert collect_sorted_rows(edges_df.drop("correlation")) == expected != []


def test_rejects_negative_cutoff(spark):
    with pytest.raises(ValueError, match="cutoff"):
        generate_candidate_pairs(spark.range(0), -0.1)
