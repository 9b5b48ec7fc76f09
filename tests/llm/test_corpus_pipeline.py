"""All texts generated in this module are synthetic."""

import os
import random
import string
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lexiloom.llm.language_id import fit_language_model
from lexiloom.runtime.scratch import materialize
from lexiloom.sources.inputs import InputError
from lexiloom.sources.tables import read_table
from tests.building import make_arrow_table, make_df
from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_language_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and the output rows of each pipeline stage, keyed by stage name."""
    rng = random.Random(0)
    input_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [
        generate_language_text(rng, 150, "aa" if doc_id % 2 else "zz")
        for doc_id in range(20)
    ]
    benchmark_text = generate_language_text(rng, 20, "aa")
    shared_passage = " ".join(
        word[:4].ljust(4, "a") for word in generate_language_text(rng, 55, "aa").split()
    )
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "zz")
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [(20, None, "aa"), (21, "", None), (22, "123", "aa"), (23, "жизнь", None)]
    rows += [(30, clean_texts[1], "aa"), (31, f"{clean_texts[1]} abc", "aa"), rows[3]]
    rows += [
        (40 + i, f"{generate_language_text(rng, 90, 'aa')}{i} {shared_passage}", "aa")
        for i in range(2)
    ]
    rows += [(50, f"{generate_language_text(rng, 90, 'aa')} {benchmark_text}", "aa")]
    rows += [
        (60, generate_language_text(rng, 40_000, "aa"), None),
        (None, generate_language_text(rng, 50, "aa"), None),
    ]
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(0, benchmark_text)]),
        input_dir / "benchmark.parquet",
    )

    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, len(row[1] or "")) for row in rows]
    )
    docs_df = add_conflicting_columns(
        docs_df, "row turn score rejected component_id ranges contaminated length"
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(input_dir)))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def get_dropped_ids(before, after):
    return sorted(
        (
            Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)
        ).elements()
    )


def test_each_stage_drops_only_expected_documents(stages):
    assert get_dropped_ids(stages["input"], stages["language_id"]) == [20, 21, 22, 23]
    assert get_dropped_ids(stages["language_id"], stages["jaccard_join"]) == [3, 30, 31]
    assert get_dropped_ids(stages["jaccard_join"], stages["suffix_dedup"]) == []
    assert get_dropped_ids(stages["suffix_dedup"], stages["decontamination"]) == [50]


def test_modifies_only_shared_passage_and_preserves_columns(stages):
    changed_rows = sorted(set(stages["decontamination"]) - set(stages["input"]))
    assert [
        (row.doc_id, len(row.text.split()), row.n_chars - len(row.text))
        for row in changed_rows
    ] == [(40, 90, 0), (41, 90, 0)]
    assert stages["decontamination"][0].__fields__ == stages["input"][0].__fields__


def test_removes_repeats_over_50_words_regardless_of_word_length(spark):
    rng = random.Random(0)
    over_limit, at_limit = (
        " ".join(rng.choices(string.ascii_lowercase, k=count)) for count in (51, 50)
    )
    texts = [
        f"({over_limit})",
        f"[{over_limit}]",
        f"({at_limit}long)",
        f"[{at_limit}long]",
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, texts), ""
    )
    assert collect_column_by_id(deduped_df, "text") == ["()", "[]", *texts[2:]]


def test_keeps_adjacent_short_repeats_and_removes_400_byte_repeat(spark):
    rng = random.Random(0)
    left, right = (
        " ".join("".join(rng.choices("abcdef", k=7)) for _ in range(30))
        for _ in range(2)
    )
    long_word = "".join(rng.choices("abcdef", k=400))
    texts = [
        f"({left} {right})",
        f"[{left} ]",
        f"<{right}>",
        f"({long_word})",
        f"[{long_word}]",
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, texts), ""
    )
    assert collect_column_by_id(deduped_df, "text") == [*texts[:3], "()", "[]"]


def test_packs_all_retained_documents(stages):
    assert {chunk.doc_id for chunk in stages["packing"]} == {
        row.doc_id for row in stages["decontamination"]
    }


def test_stored_sequences_decode_to_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        generate_language_text(rng, num_words, "aa") for num_words in (30, 200, 1500)
    ]
    shared_passage = generate_language_text(rng, 90, "aa")
    rows = [
        (0, texts[0]),
        (1, f"{texts[1]}!{shared_passage}"),
        (2, f"{texts[2]}?{shared_passage}"),
        (3, texts[0]),
    ]
    pq.write_table(
        make_arrow_table("doc_id bigint, text string", rows),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", []),
        tmp_path / "benchmark.parquet",
    )
    with pytest.raises(InputError, match="no column lang"):
        corpus_pipeline.run(spark, tmp_path)
    training_df = make_df(
        spark,
        "lang string, text string",
        [(lang, generate_language_text(rng, 900, lang)) for lang in ("aa", "zz")],
    )
    fit_language_model(training_df).as_table(spark).write.parquet(
        str(tmp_path / "language_model.parquet")
    )

    corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    clean_texts = collect_column_by_id(
        read_table(spark, tmp_path / "out" / "clean_documents"), "text"
    )
    assert clean_texts == [texts[0], f"{texts[1]}!", f"{texts[2]}?"]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    chunks_by_doc = [[], [], []]
    for sequence in read_table(spark, tmp_path / "out" / "sequences").collect():
        for doc_id, token_ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        ):
            chunks_by_doc[doc_id].append(
                tokenizer.decode(token_ids[token_ids != 2].tolist())
            )
    assert [
        "".join(sorted(chunks, key=text.index))
        for chunks, text in zip(chunks_by_doc, clean_texts)
    ] == clean_texts


def test_retains_corpus_without_language_labels(spark, tmp_path):
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(0, "some words"), (1, "123"), (2, None)]
    )
    with pytest.warns(UserWarning, match="no language is known"):
        assert collect_column_by_id(
            corpus_pipeline.keep_identified_languages(spark, docs_df, tmp_path), "text"
        ) == ["some words"]


@pytest.mark.filterwarnings("ignore:no language is known")
def test_empty_tables(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", []),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
