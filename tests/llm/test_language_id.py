"""All texts generated in this module are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from lexiloom.llm.jobs import language_id
from lexiloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.building import make_arrow_table, make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    generate_language_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_language_text(rng, 300, lang))
        for lang in ("aa", "zz")
        for _ in range(10)
    ]
    rows += [
        ("aa", generate_language_text(rng, 300, "aa")),
        (None, "no language"),
        ("empty", ""),
        ("null", None),
    ]
    return fit_language_model(
        make_df(spark, "lang string, text string", rows * 2), passages=64
    )


def test_identifies_held_out_documents_without_using_their_labels(
    spark, data_dir, tmp_path
):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_labels = pa.array(
        [
            "xx" if doc_id in held_out_ids else lang
            for doc_id, lang in true_labels.items()
        ]
    )
    pq.write_table(
        table.drop_columns("lang").append_column("lang", corrupted_labels),
        tmp_path / "documents.parquet",
    )

    rows = language_id(spark, tmp_path).collect()
    assert (
        len(rows) == len(true_labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ) >= 0.97 * len(held_out_ids)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_job_matches_unsampled_compression_baseline(spark, tmp_path):
    rng = random.Random(2)
    languages = ["aa", "mm", "zz"]
    rows = [
        (doc_id, lang, generate_language_text(rng, rng.randint(8, 300), lang))
        for doc_id, lang in enumerate(languages * 40)
    ]
    pq.write_table(
        make_arrow_table("doc_id bigint, lang string, text string", rows),
        tmp_path / "documents.parquet",
    )
    training_rows = [
        (lang, text)
        for doc_id, lang, text in rows
        if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]

    def get_compressed_size(text, language):
        content = " ".join(
            example for lang, example in training_rows if lang == language
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(
            zstandard.ZstdCompressor(dict_data=dictionary).compress(text.encode())
        )

    expected = [
        (
            doc_id,
            min(languages, key=lambda lang: get_compressed_size(text, lang)),
            False,
        )
        for doc_id, _, text in rows
    ]
    assert (
        collect_sorted_rows(
            language_id(spark, tmp_path).select("doc_id", "lang_pred", "rejected")
        )
        == expected
    )


def test_dictionaries_are_bounded_and_ignore_invalid_rows(model):
    assert list(model.dictionaries) == ["aa", "zz"]
    assert all(len(content) <= 64 * 193 for content in model.dictionaries.values())


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(1)
    mostly_zz_text = generate_language_text(rng, 20_000, "aa") + generate_language_text(
        rng, 80_000, "zz"
    )
    uppercase_text = generate_language_text(rng, 30, "zz").upper()
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ½ _?"),
        (3, "жизнь"),
        (4, uppercase_text),
        (4, uppercase_text),
        (5, mostly_zz_text),
    ]
    result_df = identify_languages(
        add_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "score rejected result lang"
        ),
        model,
    )
    expected_predictions = [("und", True)] * 3 + [("aa", True)] + [("zz", False)] * 3
    actual = collect_sorted_rows(
        result_df.select("doc_id", "lang_pred", "rejected", "result")
    )
    assert actual == [
        (doc_id, *prediction, "theirs")
        for (doc_id, _), prediction in zip(rows, expected_predictions)
    ]


def test_handles_single_language_model_empty_model_and_empty_input(spark, model):
    def predict(model, texts):
        return collect_sorted_rows(
            identify_languages(documents(spark, texts), model).drop("doc_id", "text")
        )

    assert predict(LanguageModel({"aa": b"abc abc abc"}), ["xyz"]) == [
        ("aa", 1.0, False)
    ]
    assert predict(
        fit_language_model(make_df(spark, "lang string, text string", [])), ["xyz"]
    ) == [("und", 0.0, True)]
    assert predict(model, []) == []


def test_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_model(
            make_df(
                spark, "lang string, text string", [(str(i), "abc") for i in range(257)]
            )
        )
