"""Test resetting, loading, rebuilding and reading a warehouse, including failure recovery."""

import logging
from dataclasses import replace
from types import SimpleNamespace

import pytest
from starmart.plans import refresh
from starmart.plans.build import build_star
from starmart.plans.staging import stage_tables
from starmart.plans.steps import StepFailedError
from starmart.schemas import (
    LOGDATA_SCHEMA,
    SONGS_SCHEMA,
    STAGING_TABLES,
    STAR_TABLES,
    DIM_USERS_SCHEMA,
    WAREHOUSE_TABLES,
    get_byte_limit,
    is_required,
)
from starmart.sources.inputs import read_staging
from starmart.storage import revisions
from starmart.storage.files import Journal, Location
from starmart.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    resolve_output_location,
    create_scratch_dir,
    scratch_scope,
)
from starmart.storage.tables import Table
from starmart.storage.warehouse import Warehouse
from tests.plain_loader import load_reference_rows
from tests.support import (
    NOON_MS,
    assert_same_rows,
    list_data_files,
    make_event,
    create_df,
    make_json_source_settings,
    collect_rows,
    make_song,
    write_json_lines,
)

STAR_DEFINITIONS = {
    "songplays": "songplay_rows",
    **{name: f"dim_{name}" for name in ("users", "song", "artist", "time")},
}


def get_accepted_rows(data_dir: str) -> dict[str, list[dict]]:
    return {table: load_reference_rows(data_dir, table)[0] for table in STAGING_TABLES}


def fail(*_):
    raise OSError("the storage went away")


def test_reset_leaves_seven_empty_tables_with_constraints(spark, awkward_dir, tmp_path):
    source_contents = {file: file.read_bytes() for file in list_data_files(awkward_dir)}
    expected = [
        (
            name,
            column_no,
            field.name,
            field.dataType.simpleString(),
            is_required(field),
            0,
        )
        for name, schema in WAREHOUSE_TABLES.items()
        for column_no, field in enumerate(schema, start=1)
    ]
    assert sum(required for *_, required, _ in expected) == 21

    warehouse = Warehouse(spark, str(tmp_path))
    stage_tables(warehouse, *read_staging(spark, awkward_dir))
    for _ in range(2):
        assert_same_rows(refresh.reset_and_describe(warehouse), expected)
    assert len(list_data_files(warehouse.location)) == 7
    assert get_byte_limit(warehouse.table("logdata").stored_schema()["lastname"]) == 10
    assert source_contents == {
        file: file.read_bytes() for file in list_data_files(awkward_dir)
    }


def test_rejects_writes_to_directory_with_unmanaged_data(spark, tmp_path):
    unmanaged_file = tmp_path / "staging/logdata/precious.json"
    write_json_lines(unmanaged_file, make_event())
    with pytest.raises(StepFailedError, match="neither a warehouse nor empty"):
        refresh.reset(Warehouse(spark, str(tmp_path)))
    with pytest.raises(FileExistsError, match="no job of this library wrote"):
        resolve_output_location(spark, str(tmp_path), "staging")
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [unmanaged_file]


def test_rejects_warehouse_path_overlapping_sources(spark, tmp_path):
    settings = make_json_source_settings(tmp_path)
    for location in (tmp_path, tmp_path / "log/inside"):
        with pytest.raises(ValueError, match="overlaps"):
            refresh.open_warehouse(spark, replace(settings, warehouse=str(location)))


def test_next_load_recovers_from_failure_after_staging(spark, tmp_path, monkeypatch):
    settings = make_json_source_settings(tmp_path)
    warehouse = refresh.open_warehouse(spark, settings)
    write_json_lines(tmp_path / "log/1.json", make_event())
    refresh.load(warehouse, settings)
    (unmatched_play,) = collect_rows(warehouse.read("songplays"))

    write_json_lines(tmp_path / "log/2.json", make_event(ts=NOON_MS + 1000))
    write_json_lines(tmp_path / "songs/1.json", make_song())
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "extend_fact", fail)
        with pytest.raises(StepFailedError, match="extend songplays"):
            refresh.load(warehouse, settings)
    refresh.load(warehouse, settings)

    first, second = warehouse.read("songplays").orderBy("sp_songplay_id").collect()
    assert tuple(first) == unmatched_play and first.sp_song_id is None
    assert second.sp_songplay_id > first.sp_songplay_id and second.sp_song_id == "S1"
    assert warehouse.read("logdata").count() == warehouse.read("time").count() == 2


def test_readers_see_previous_version_until_failed_build_is_resumed(spark, tmp_path):
    def get_row_counts() -> list[int]:
        return [
            Warehouse(spark, str(tmp_path)).read(name).count() for name in STAR_TABLES
        ]

    def fail_on_artist_table(name: str, _: Table) -> None:
        if name == "artist":
            fail()

    old_inputs = create_df(spark, LOGDATA_SCHEMA, [make_event()]), create_df(
        spark, SONGS_SCHEMA, [make_song()]
    )
    build_star(Warehouse(spark, str(tmp_path)), *old_inputs)
    new_inputs = (
        create_df(
            spark,
            LOGDATA_SCHEMA,
            [make_event(), make_event(userid="8", ts=NOON_MS + 1000)],
        ),
        create_df(
            spark, SONGS_SCHEMA, [make_song(), make_song(title="Other", artist_id="A2")]
        ),
    )
    with pytest.raises(StepFailedError, match="build artist"):
        build_star(
            Warehouse(spark, str(tmp_path)), *new_inputs, approve=fail_on_artist_table
        )
    assert get_row_counts() == [1] * 5

    files_before = list_data_files(tmp_path)
    build_star(Warehouse(spark, str(tmp_path)), *new_inputs)
    assert get_row_counts() == [2] * 5
    assert {file.parent.name for file in list_data_files(tmp_path) ^ files_before} == {
        "artist"
    }


def test_write_fails_on_null_in_required_column(spark, tmp_path):
    users_df = create_df(spark, DIM_USERS_SCHEMA, [(7, "Ada", None, "F", None)])
    with pytest.raises(Exception, match="null in required column level"):
        Table(spark, str(tmp_path / "users"), DIM_USERS_SCHEMA).replace(users_df)


def test_failed_upsert_keeps_previous_version(spark, tmp_path):
    table = revisions.UpsertTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.revise(spark.range(2).selectExpr("id", "id AS n"))
    with pytest.raises(Exception, match="halfway"):
        table.revise(
            table.read().selectExpr("id", "if(id = 1, raise_error('halfway'), 5) AS n")
        )
    table.revise(table.read().selectExpr("id", "n + 10 AS n"))
    assert_same_rows(table.read(), [(0, 10), (1, 11)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_upsert_table_compacts_revisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "FAN_IN", 3)
    table = revisions.UpsertTable(spark, str(tmp_path), "name int, value int", ["name"])
    for i in range(1, 11):
        table.revise(create_df(spark, "name int, value int", [(i % 4, i), (-i, 0)]))
    latest_rows = [(3, 7), (0, 8), (1, 9), (2, 10)]
    assert_same_rows(table.read(), latest_rows + [(-i, 0) for i in range(1, 11)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    outer_dir = create_scratch_dir(spark, "test")
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark, "test")
    scratch_dirs = [outer_dir, scoped_dir, create_scratch_dir(spark, "test")]
    assert [Location(spark, path).exists() for path in scratch_dirs] == [
        True,
        False,
        True,
    ]


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() == {}
    for number in range(10):
        journal.record(number=number)
        assert journal.latest() == {"number": number}
