"""Tests for reading text files in chunks. All file contents, including the invalid bytes, are synthetic."""

import random
from itertools import accumulate

import pytest

from lexiloom.plans.books import term_frequency
from lexiloom.sources.inputs import InputError
from lexiloom.sources.large_files import list_text_files, read_lines, write_book_lines
from tests.building import collect_sorted_rows

LINES = ["", "café 豆腐 𝐚", "", "", "a\x0bb\x85c\u2028d", "x" * 300, "end"]
FILE_CONTENTS = {
    "lf": "\n".join([*LINES, ""]),
    "cr": "\r".join([*LINES, ""]),
    "crlf": "\r\n".join([*LINES, ""]),
    "no final break": "\r\n".join(LINES),
    "100% a+b.c": "".join(random.Random(0).choices(["\r", "\n", "é", "ab"], k=500)),
    "only a break": "\r\n",
    "empty": "",
}


def write(directory, contents):
    directory.mkdir(exist_ok=True)
    for title, content in contents.items():
        (directory / f"{title}.txt").write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return directory


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 1 << 20])
def test_lines_numbers_and_offsets_are_independent_of_chunk_size(
    spark, tmp_path, piece_bytes
):
    expected = []
    for title, content in sorted(FILE_CONTENTS.items()):
        lines = content.encode().splitlines(keepends=True)
        numbered_lines = enumerate(
            zip(accumulate(map(len, lines), initial=0), lines), 1
        )
        expected += [
            (title, line_number, offset, line.rstrip(b"\r\n").decode())
            for line_number, (offset, line) in numbered_lines
        ]
    assert (
        collect_sorted_rows(
            read_lines(
                list_text_files(spark, write(tmp_path, FILE_CONTENTS)), piece_bytes
            )
        )
        == expected
    )


def test_handles_multi_chunk_line_byte_order_mark_and_invalid_bytes(spark, tmp_path):
    files = list_text_files(
        spark,
        write(tmp_path, {"A": b"\xef\xbb\xbfone\n" + b"y" * 500_000 + b"\r\n\xffz"}),
    )
    expected = [
        (1, 0, "one"),
        (2, 7, "y" * 500_000),
        (3, 500_009, "\N{REPLACEMENT CHARACTER}z"),
    ]
    assert collect_sorted_rows(read_lines(files, 4096).drop("book")) == expected


def test_write_book_lines_produces_analysis_input_and_rejects_duplicate_titles(
    spark, tmp_path
):
    files = list_text_files(spark, write(tmp_path / "texts", {"A": "one two\rtwo"}))
    for _ in range(2):
        write_book_lines(files, tmp_path)
    assert collect_sorted_rows(term_frequency(spark, tmp_path)) == [
        ("A", "one", 1, 3),
        ("A", "two", 2, 3),
    ]
    write(tmp_path / "texts" / "again", {"A": "three"})
    with pytest.raises(InputError, match="2 files have the title 'A'"):
        write_book_lines(list_text_files(spark, tmp_path / "texts"), tmp_path)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_lines(list_text_files(spark, tmp_path)).collect() == []
