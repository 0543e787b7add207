"""Tests for the corpus jobs CLI."""

from airshed.llm.cli import main
from tests.comparison import assert_rows_equal
from tests.llm.corpus import write_corpus


def test_writes_report_and_fails_on_existing_output_or_missing_input(
    spark, tmp_path, capsys
):
    corpus_dir = write_corpus(tmp_path, {"pages": [(1, "http://example.net/es/1")]})
    output_dir = str(tmp_path / "verdicts")
    assert [
        main(["url_verdicts", "--data", corpus_dir, "--output", output_dir])
        for _ in range(2)
    ] == [0, 1]
    assert "exists already" in capsys.readouterr().err
    assert_rows_equal(
        spark.read.parquet(output_dir).select("page_id", "verdict"), [(1, "block")]
    )

    assert (
        main(
            [
                "shard_manifest",
                "--data",
                output_dir,
                "--output",
                str(tmp_path / "shards"),
            ]
        )
        == 1
    )
    assert "no readable table" in capsys.readouterr().err
