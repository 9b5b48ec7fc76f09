"""Test vocabulary discovery and word segmentation on unsegmented text. The language and posts are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import pytest
from lexiloom.plans.unspaced import discover_vocabulary, segment_words
from tests.building import write_inputs, post, collect_sorted_rows


def generate_clauses(count, seed):
    """Return lists of Zipf-distributed words. The alphabet is small, so most characters occur in several words."""
    vocabulary_rng = random.Random(0)
    clause_rng = random.Random(seed)
    characters = [chr(0x4E00 + offset) for offset in range(150)] + ["\U00020000"]
    words = [
        "".join(
            vocabulary_rng.choices(
                characters, k=vocabulary_rng.choice([1, 2, 2, 2, 3, 4])
            )
        )
        for _ in range(200)
    ]
    return [
        clause_rng.choices(
            words, [1 / rank for rank in range(1, 201)], k=clause_rng.randint(4, 12)
        )
        for _ in range(count)
    ]


def brute_force_candidates(texts, thresholds):
    clauses = {clause for text in texts for clause in (text or "").split()}
    neighbours = defaultdict(list)
    for clause in clauses:
        for start in range(len(clause)):
            for stop in range(
                start + 1, min(start + thresholds.longest_word, len(clause)) + 1
            ):
                neighbours[clause[start:stop]].append(
                    (clause[:start][-1:] or object(), clause[stop:][:1] or object())
                )
    counts = {word: len(contexts) for word, contexts in neighbours.items()}
    total_chars = sum(map(len, clauses))
    candidates = {}
    for word, n in counts.items():
        entropies = [
            -sum(k / n * math.log(k / n) for k in Counter(side).values())
            for side in zip(*neighbours[word])
        ]
        pmi_scores = [
            math.log(n * total_chars / counts[word[:split]] / counts[word[split:]])
            for split in range(1, len(word))
        ]
        if (
            not pmi_scores
            or n >= thresholds.min_count
            and min(entropies) >= thresholds.min_entropy
            and min(pmi_scores) >= thresholds.min_cohesion
        ):
            candidates[word] = pytest.approx(
                (n, *entropies, min(pmi_scores, default=None)), abs=1e-9
            )
    return candidates


def test_discovered_vocabulary_segments_held_out_posts(spark, tmp_path):
    train_texts, held_out = [
        "".join(words) for words in generate_clauses(3000, seed=2)
    ], generate_clauses(200, seed=3)
    train_texts += [train_texts[0]] * 1500
    train_dir = write_inputs(
        tmp_path / "old",
        posts=[
            post(post_id, f"so {text}!") for post_id, text in enumerate(train_texts)
        ],
    )
    vocabulary = collect_sorted_rows(discover_vocabulary(spark, train_dir, tmp_path))
    assert sum(len(word) * n for word, n in vocabulary) == sum(map(len, train_texts))

    def get_spans(post_id, words):
        return {
            (post_id, *span)
            for span in pairwise(accumulate(map(len, words), initial=0))
        }

    held_out_dir = write_inputs(
        tmp_path / "new",
        posts=[post(post_id, "".join(words)) for post_id, words in enumerate(held_out)],
    )
    tokens_by_post = groupby(
        collect_sorted_rows(
            segment_words(
                spark, held_out_dir, stored_vocabulary=tmp_path / "vocabulary"
            )
        ),
        lambda row: row[0],
    )
    predicted_spans = set().union(
        *(
            get_spans(int(post_id), [row[2] for row in rows])
            for post_id, rows in tokens_by_post
        )
    )
    true_spans = set().union(*(get_spans(*clause) for clause in enumerate(held_out)))
    assert len(predicted_spans & true_spans) >= 0.9 * max(
        len(predicted_spans), len(true_spans)
    )
