"""All texts generated in this module are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from lexiloom.llm.jobs import license_scan
from lexiloom.llm.jobs_sql import BASE_PHRASES_SQL
from lexiloom.llm.license_scan import BASE_PHRASES, CONTEXT_WORDS, scan_licenses
from lexiloom.llm.license_signatures import NOTICE, SIGNATURES, Signature
from tests.building import make_arrow_table, make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_column_by_id,
    documents,
    uses_python_udf,
    run_sql_on_table,
    add_conflicting_columns,
)

LICENSES_BY_NOTICE = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "see https://creativecommons.org/licenses/by/2.5/": ["cc-by-2.5"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "You should have received a copy of the GNU Lesser General Public License": [
        "lgpl"
    ],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Released under the MIT License, or GPLv3.": ["mit", "gpl-3.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": [
        "mit"
    ],
    "a BSD 3-Clause license": ["bsd-3-clause"],
    "Copyright (c) 2019 Nobody. TOUS DROITS RÉSERVÉS.": ["copyright", "reserved"],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "no-reproduction"
    ],
    "Kaffee mit Milch; an Apache helicopter; the general public; a reserved seat": [],
}

PATTERNS_BY_PRIORITY = [
    (signature, re.compile(f" (?:{signature.pattern})(?= |$)"))
    for signature in sorted(SIGNATURES, key=lambda signature: -signature.priority)
]


def generate_matching_text(signature, rng):
    """Generate a random text that matches the signature's pattern."""
    text = (
        signature.pattern.replace("[^ ]+", "word")
        .replace("[0-9]", "7")
        .replace("@", "")
    )
    text = re.sub(r"\[(\w+)\]", lambda char_class: rng.choice(char_class[1]), text)
    while group := re.search(r"\(\?:([^()]*)\)(\?|\{0,\d\})?", text):
        alternatives = group[1].split("|") + [""] * bool(group[2])
        text = text[: group.start()] + rng.choice(alternatives) + text[group.end() :]
    return re.sub(r"(.)\?", lambda optional: rng.choice([optional[1], ""]), text)


def plain_detections(text):
    """Detect licenses by brute force: try every signature at every word, then resolve overlaps pairwise."""
    words, candidates = text.split(), []
    for position in range(len(words)):
        marked_text = " ".join(
            ["", *words[:position], f"@{words[position]}", *words[position + 1 :]]
        )
        for signature, pattern in PATTERNS_BY_PRIORITY:
            if match := pattern.search(marked_text):
                start = marked_text.count(" ", 0, match.start())
                candidates.append(
                    (
                        signature,
                        set(range(start, start + match[0].count(" "))),
                        (signature.priority, -position),
                    )
                )
                break

    def is_retained(span, rank):
        overlapping = [
            (other_span, other_rank)
            for _, other_span, other_rank in candidates
            if span & other_span and not other_span < span
        ]
        return not any(
            span < other_span or other_rank > rank
            for other_span, other_rank in overlapping
        )

    return [
        (signature, min(span), max(span) + 1)
        for signature, span, rank in candidates
        if is_retained(span, rank)
    ]


def spans(result_df):
    return [
        [
            (detection["label"], detection["start"], detection["end"])
            for detection in detections
        ]
        for detections in collect_column_by_id(result_df, "detections")
    ]


def test_labels_each_notice_with_most_specific_signature(spark):
    result_df = scan_licenses(documents(spark, LICENSES_BY_NOTICE))
    assert [
        [label for label, *_ in doc_spans] for doc_spans in spans(result_df)
    ] == list(LICENSES_BY_NOTICE.values())
    assert collect_column_by_id(result_df, "labels")[0] == [
        "cc-by",
        "cc-by-nc-sa-4.0",
    ] and not uses_python_udf(result_df)


def test_every_signature_has_keyword_and_fits_context_window():
    assert len(SIGNATURES) > 300
    for signature in SIGNATURES:
        re.compile(signature.pattern)
        assert signature.keyword
        for side in signature.pattern.split("@"):
            assert (
                len(re.sub(r"\(.*\)", "", side).split()) <= CONTEXT_WORDS + 1
            ), signature


def test_every_signature_labels_texts_matching_its_pattern(spark):
    rng = random.Random(0)
    examples = sorted(
        {
            (generate_matching_text(signature, rng), signature.label)
            for signature in SIGNATURES
            for _ in range(8)
        }
    )
    actual_spans = spans(
        scan_licenses(documents(spark, [text for text, _ in examples]))
    )
    assert [
        (example, doc_spans)
        for example, doc_spans in zip(examples, actual_spans)
        if [span[0] for span in doc_spans] != [example[1]]
    ] == []


def test_job_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        " ".join(
            generate_matching_text(signature, rng)
            for signature in rng.sample(SIGNATURES, 4)
        )
        for _ in range(120)
    ]
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, enumerate(texts)), tmp_path / "documents.parquet"
    )
    detections_by_doc = list(map(plain_detections, texts))
    expected = []
    for text, detections in zip(texts, detections_by_doc):
        base_matches = [
            (label, NOTICE)
            for phrase, label in BASE_PHRASES.items()
            if f" {phrase} " in f" {text} "
        ]
        labels, priorities = zip(
            *base_matches,
            *((signature.label, signature.priority) for signature, *_ in detections),
        )
        expected.append((",".join(sorted(set(labels))), max(priorities) / 100))
    assert [
        row[-2:] for row in collect_sorted_rows(license_scan(spark, tmp_path))
    ] == expected
    expected_spans = [
        [(signature.label, start, end) for signature, start, end in detections]
        for detections in detections_by_doc
    ]
    assert spans(scan_licenses(documents(spark, texts))) == expected_spans


def test_resolves_overlaps_by_containment_then_priority_then_position(spark):
    signatures = [
        Signature("outer", "@a b c", 1),
        Signature("inner", "@b", 9),
        Signature("left", "@x y", 3),
    ]
    signatures += [
        Signature("right", "y @z", 4),
        Signature("first", "@p q", 5),
        Signature("second", "p @q", 5),
    ]
    result_df = scan_licenses(
        documents(spark, ["a b c b", "x y z", "p q", "x yz"]), signatures, {}
    )
    assert spans(result_df) == [
        [("outer", 0, 3), ("inner", 3, 4)],
        [("right", 1, 3)],
        [("first", 0, 2)],
        [],
    ]
    assert collect_column_by_id(result_df, "score") == pytest.approx(
        [0.09, 0.04, 0.05, 0]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "by cc_BY cc ébycc"),
        (2, "by cc_BY cc ébycc"),
        (3, "reserved. all rights " * 5000),
    ]
    result_df = scan_licenses(
        add_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "words places labels score"
        )
    )
    counts_df = result_df.selectExpr(
        "doc_id", "n_words", "size(phrases)", "size(detections)", "labels"
    )
    duplicate_rows = [(2, 5, 1, 1, ["cc-by"])] * 2
    assert collect_sorted_rows(counts_df) == [
        (None, 0, 0, 0, []),
        (1, 0, 0, 0, []),
        *duplicate_rows,
        (3, 15_000, 4999, 4999, ["reserved"]),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_finds_every_base_phrase(spark, data_dir):
    rows = collect_sorted_rows(license_scan(spark, data_dir))
    assert [row[:6] for row in rows] == run_sql_on_table(
        BASE_PHRASES_SQL, data_dir, "documents"
    )
    assert all(
        set(base_labels.split(",")) <= set(labels.split(",")) and score > 0
        for *_, base_labels, labels, score in rows
        if base_labels
    )
