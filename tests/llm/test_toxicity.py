"""All test sentences in this module are synthetic, and the insults are invented."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexiloom.llm import sentence_windows
from lexiloom.llm.jobs import toxicity
from lexiloom.llm.string_kernel import SubsequenceKernel, fit_svm, nystrom_map
from lexiloom.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
    text_margins,
)
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_column_by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)

INSULTS = ["snorkwit", "gribbleface", "muckpuddle"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"You {generate_random_text(rng, 5)} {INSULTS[doc_id % 3] if doc_id % 2 else 'friend'}."
        for doc_id in range(300)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(302)] * 2 + [
        (None, 1),
        (0, None),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*texts, None, ""]), "toxic rank"
    )
    return fit_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), TrainingConfig(landmarks=200)
    )


def test_kernel_counts_gapped_subsequences():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 4):
            if (gaps := indices[-1] - indices[0] - 3) <= 3:
                weights["".join(padded[i] for i in indices)] += 0.5**gaps
        norm = math.hypot(*weights.values())
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    words = ["banana", "bandana", "aaaaaaaa", "ananas", "größer", "grösser", "an", "a"]
    kernel = SubsequenceKernel()
    expected_gram = np.array(
        [
            [
                sum(
                    x * extract_features(b).get(key, 0)
                    for key, x in extract_features(a).items()
                )
                for b in words
            ]
            for a in words
        ]
    )
    np.testing.assert_allclose(kernel.gram(words, words), expected_gram, atol=1e-5)
    coefficients = np.arange(len(words)) - 3.0
    np.testing.assert_allclose(
        kernel.apply(words, kernel.fold(words, coefficients)),
        expected_gram @ coefficients,
        atol=1e-4,
    )
    nystrom_features = expected_gram @ nystrom_map(expected_gram)
    np.testing.assert_allclose(
        nystrom_features @ nystrom_features.T, expected_gram, atol=1e-6
    )


def test_svm_maximizes_margin():
    weights, bias = fit_svm(
        np.array([[1.0], [3.0], [9.0]]), np.array([-1, 1, 1]), np.full(3, 1e6)
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_held_out_documents_are_scored_without_label_leakage(spark, data_dir, tmp_path):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )

    rows = toxicity(spark, tmp_path).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion_matrix.total() == len(held_out_ids) and confusion_matrix[
        1, 1
    ] >= 3 * (confusion_matrix[0, 1] + confusion_matrix[1, 0])


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "SNORKWIT!",
        "snorkxwit",
        "gribbbleface",
        "muckpuddles",
        "s.n.o.r.k.w.i.t",
        "s n o r k w i t",
        "sn0rkw1t",
    ]
    benign = ["friend", "snow", "surface", "a b c d e f", "puzzle"]
    scored_df = score_toxicity(
        documents(spark, [f"Hello you {word} there" for word in obfuscated + benign]),
        model,
    )
    assert collect_column_by_id(scored_df, "predicted") == [1] * len(obfuscated) + [
        0
    ] * len(benign)


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng = random.Random(1)
    filler_words = generate_random_text(rng, 40).split()

    def generate_sentence(is_toxic):
        parts = (
            ["go eat dirt", "."]
            if is_toxic
            else [*rng.sample(["go", "eat", "dirt"], 3), "."]
        )
        return " ".join(
            word
            for part in parts
            for word in (*rng.sample(filler_words, rng.randint(1, 3)), part)
        )

    texts = [generate_sentence(doc_id % 2) for doc_id in range(800)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(600)]
    )
    extra_cases = {
        "Oh, GO EAT DIRT!": 1,
        "just go eaat dirt": 1,
        "go eat dixrt now": 1,
        "We go. Eat.\nDirt is brown.": 0,
    }
    docs_df = documents(spark, [*texts, *extra_cases])
    model = fit_toxicity(docs_df, labels_df)
    assert "go eat dirt" in model.landmarks
    assert collect_column_by_id(score_toxicity(docs_df, model), "predicted")[600:] == [
        0,
        1,
    ] * 100 + list(extra_cases.values())


def test_text_margin_equals_max_window_margin_from_gram_matrix(model, monkeypatch):
    monkeypatch.setattr(sentence_windows, "_WORDS_AT_ONCE", 7)
    rng = random.Random(2)
    words = "snork wit gribble face muck puddle you a größe snorkwit".split()
    texts = [
        [rng.choices(words, k=rng.randint(2, 6)) for _ in range(2)] for _ in range(40)
    ]
    (margins,) = text_margins(
        [pa.array([". ".join(map(" ".join, text)) for text in texts])], model
    )
    for text, margin in zip(texts, margins):
        windows = [
            " ".join(sentence[start : start + size])
            for sentence in text
            for start in range(len(sentence))
            for size in range(1, 5)
        ]
        window_scores = model.kernel.gram(windows, model.landmarks) @ model.coefficients
        assert margin == pytest.approx(window_scores.max() + model.bias, abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "123 ?!"),
        (3, "snorkwit"),
        (3, "snorkwit"),
        (4, "x" * 100_000),
    ]
    rows.append((5, "you friend " * 500_000 + "gribbleface"))
    scored_rows = collect_sorted_rows(
        score_toxicity(
            add_conflicting_columns(
                make_df(spark, DOCS_SCHEMA, rows), "score predicted"
            ),
            model,
        ).drop("text")
    )
    assert [predicted for *_, predicted in scored_rows] == [0, 0, 0, 1, 1, 0, 1]
    assert [score for _, score, _ in scored_rows[:3]] == [0, 0, 0]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, ["snorkwit"])
    assert collect_column_by_id(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        ),
        "predicted",
    ) == [0]
