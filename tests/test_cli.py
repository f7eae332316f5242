"""End-to-end CLI tests, from a settings file to printed and saved results."""

import json
from dataclasses import asdict
from pathlib import Path

from starmart.cli import main
from starmart.jobs import JOBS
from starmart.settings import RejectPolicy, Settings
from tests.support import (
    NOON_MS,
    assert_same_rows,
    run_sql_definition,
    make_event,
    make_json_source_settings,
    make_song,
    write_json_lines,
)


def write_settings_file(
    base_dir: Path, on_reject: RejectPolicy = RejectPolicy.SKIP_RECORD
) -> str:
    values = asdict(make_json_source_settings(base_dir, on_reject))
    write_json_lines(
        base_dir / "settings.toml",
        *(f"{k} = {json.dumps(v)}" for k, v in values.items()),
    )
    return str(base_dir / "settings.toml")


def test_warehouse_lifecycle_from_refresh_to_reset(spark, tmp_path, capsys):
    settings_path = write_settings_file(tmp_path)

    def run_cli(command: str, *args: str) -> str:
        assert main([command, settings_path, *args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    write_json_lines(tmp_path / "log/day 1.json", make_event())
    write_json_lines(tmp_path / "songs/1.json", make_song())
    assert "|most_played_song|1|Tune|1|" in run_cli("refresh")

    write_json_lines(tmp_path / "log/day 2.json", make_event(ts=NOON_MS + 1000))
    assert "|accepted|2024-11-04|NextSong|2|" in run_cli("follow")
    write_json_lines(tmp_path / "log/day 3.json", make_event(ts=NOON_MS + 2000))
    assert "|logdata|2|1|3|" in run_cli("load")
    assert "|3|" in run_cli("sql", "SELECT count(sp_song_id) FROM songplays")
    assert "|2024-11-04|3|3|1|" in run_cli("compact")
    export_path = str(tmp_path / "export")
    run_cli(
        "sql",
        "FROM songplays SELECT * WHERE second(sp_start_time) > 0",
        "--save",
        export_path,
    )
    assert "|2024-11-04|2|0|1|" in run_cli("compare", export_path)

    assert "|time|7|weekday|int|true|0|" in run_cli("reset")
    assert "|accepted|2024-11-04|NextSong|3|" in run_cli("follow")
    assert "|songplays|0|NULL|3|" in run_cli("report")


def test_failed_step_is_logged_and_exits_nonzero(spark, tmp_path, caplog):
    settings_path = write_settings_file(tmp_path, RejectPolicy.ABORT)
    write_json_lines(tmp_path / "songs/1.json", make_song(title=None))
    assert main(["load", settings_path]) == 1
    assert "step 'stage songs' failed" in caplog.text


def test_run_command_saves_job_result(spark, awkward_dir, tmp_path):
    save_path = str(tmp_path / "saved")
    options = ["--save", save_path, "--output-dir", str(tmp_path)]
    assert main(["run", "dim_song", awkward_dir, *options]) == 0
    for location in (save_path, str(tmp_path / "song")):
        assert_same_rows(
            spark.read.parquet(location), run_sql_definition(awkward_dir, "dim_song")
        )


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and "None" not in descriptions.values()


def test_example_settings_file_loads():
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    assert Settings.from_file(str(example_path)).on_reject == RejectPolicy.SKIP_RECORD


def test_warehouse_maintenance_commands(spark, tmp_path, capsys):
    settings_path = write_settings_file(tmp_path)

    def run_cli(command: str, *args: str) -> str:
        assert main([command, settings_path, *args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|userid|performer|" in run_cli(
        "add-column", "performer", "9", "$['artist']"
    )
    write_json_lines(
        tmp_path / "log/1.json", make_event(), make_event(userid="8", lastname="x" * 11)
    )
    assert "|logdata|0|1|1|" in run_cli("load")
    assert "|quarantine|too_long|1|0|" in run_cli("widen", "lastname", "11")
    assert "|Band|2|" in run_cli(
        "sql", "SELECT performer, count(*) FROM logdata GROUP BY 1"
    )
    assert "|songplays|2024-11-04|2|1|1|" in run_cli("withdraw", "1")
    spark.sql("SELECT '8' AS userid").write.parquet(str(tmp_path / "requests"))
    assert "|songplays|8|1|0|" in run_cli("erase", str(tmp_path / "requests"))
