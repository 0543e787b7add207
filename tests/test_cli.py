"""End-to-end CLI tests, from raw file ingestion to report generation."""

import pytest

from airshed.catalog import ANALYSES
from airshed.cli import main
from airshed.schemas import POLLUTION
from tests.builders import dust, write_landing_files, weather, write_files, write_tables
from tests.messy_network import RAW_FILES


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_build_publish_sync_and_report_end_to_end(spark, run, tmp_path, capsys, caplog):
    write_files(tmp_path / "raw", RAW_FILES)
    assert run("build --input @raw --output @daily --target @bucket") == 0
    assert (
        "5 pollution source files" in caplog.text
        and "2 weather source files" in caplog.text
    )
    assert (
        run(
            "publish --source @bucket/processed-data --target @mirror --prefix air/daily"
        )
        == 0
    )
    assert run("sync --remote @mirror/air/daily --replica @replica") == 0
    assert (
        run(
            "report --table @replica --output @report --month 4 --locations 1 --metric avg_humidity --days 0"
        )
        == 0
    )
    assert "PM2.5 peaks in month 3" in capsys.readouterr().out
    assert [
        row.value
        for row in spark.read.parquet(str(tmp_path / "report/trend")).collect()
    ] == [80.0, 60.0]


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("files --input @raw", "|weather  |2 "),
        ("headers --input @raw --output @out", "temperature,pressure"),
        ("quarantine --input @raw --output @out", "bad_column"),
        ("rebuild --data @ --output @out", "|2024|1 "),
        ("screen --data @ --output @out", "|2024|1 "),
        ("merge --data @ --table @out", "inserted"),
        ("backfill --data @ --table @out", "|2024|1 "),
        ("compact pollution --landing @landing --store @out", "|pollution|2024|1 "),
        ("analyse clean_weather --data @ --output @out", "98000.0"),
    ],
)
def test_commands_print_results(run, tmp_path, capsys, command, shown):
    write_files(tmp_path / "raw", RAW_FILES)
    write_tables(
        tmp_path,
        {
            "pollution_readings": [dust("2024-01-15")],
            "weather_readings": [weather("2024-01-15")],
        },
    )
    write_landing_files(tmp_path / "landing", POLLUTION, [dust("2024-01-15")])
    assert run(command) == 0
    assert shown in capsys.readouterr().out


def test_stream_processes_available_input_and_terminates(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_tables(tmp_path / "inbox", {"pollution_readings": [dust("2024-01-15")] * 2})
    assert (
        run("stream distinct --pollution @inbox --output @out --checkpoint @progress")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out/readings")).count() == 1


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("build --input @absent --output @daily", "does not exist"),
        ("repair --table @out/daily --output @out", "is or contains"),
        ("report --table @daily --output @out --metric ozone", "unknown metric"),
        ("report --table @daily --output @out --days 400", "from 0 to 365"),
        ("analyse feed_profile --data /tables --output @", "exists already"),
        ("refresh --data @absent --table @daily", "no readable table"),
        (
            "stream pairs --pollution @ --output @out --checkpoint @progress",
            "needs --weather",
        ),
    ],
)
def test_invalid_commands_print_error_and_exit_nonzero(run, capsys, command, complaint):
    assert run(command) == 1
    assert complaint in capsys.readouterr().err


def test_help_lists_every_analysis(capsys):
    with pytest.raises(SystemExit):
        main(["analyse", "--help"])
    assert set(ANALYSES) <= set(capsys.readouterr().out.split())
