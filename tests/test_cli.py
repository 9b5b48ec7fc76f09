import pytest

from lexiloom import cli
from tests.building import write_inputs, post, collect_sorted_rows


def test_options_match_job_signature():
    parser = cli.build_parser()
    args = parser.parse_args(
        "correlation_network in --output-dir out --cutoff 0.3 --min-count 4".split()
    )
    assert (args.output_dir, args.cutoff, args.min_count, args.section_lines) == (
        "out",
        0.3,
        4,
        80,
    )
    assert parser.parse_args("tokenize_ngrams in --sizes 3 5".split()).sizes == [3, 5]
    assert (
        parser.parse_args("comparison_cloud in --no-weighted".split()).weighted is False
    )
    assert "bigram_pagerank" in parser.format_help()


def test_job_that_writes_tables_requires_output_dir():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["tidy_posts", "in"])


def test_runs_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    # The posts are synthetic.
    data_dir = write_inputs(tmp_path, posts=[post(1, "#Keto"), post(2, "#protein")])
    cli.main(
        [
            "search_posts",
            data_dir,
            "--hashtags",
            "keto",
            "--save",
            str(tmp_path / "found"),
            "--format",
            "json",
        ]
    )
    assert collect_sorted_rows(
        spark.read.json(str(tmp_path / "found")).select("topic", "id")
    ) == [("keto", "1")]
