"""Test that erasure, rollback and schema evolution produce the same tables as a full reload."""

import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.incremental.erasure import UserErasure, erased_user_suppression
from starmart.operators import joins
from starmart.plans import refresh
from starmart.plans.evolution import (
    APP_VERSION,
    add_log_column,
    quarantine_replay,
    staging_schema_change,
    widen_log_column,
)
from starmart.plans.staging import stage_log_batches, stage_new_files, stage_tables
from starmart.plans.suppression import suppress_users
from starmart.schemas import LOGDATA_SCHEMA, SONGS_SCHEMA
from starmart.storage.warehouse import Warehouse
from tests.plain_loader import load_reference_rows, classify_record
from tests.support import (
    LOG_KEYS,
    NOON_MS,
    as_log_object,
    assert_same_rows,
    configured,
    list_data_files,
    dying_in_rewrite_of,
    make_event,
    create_df,
    make_json_source_settings,
    collect_rows,
    read_table_as_dicts,
    write_json_lines,
    write_tables,
)

LOG_DERIVED_DEFINITIONS = {
    "songplays": "songplay_rows",
    "users": "dim_users",
    "time": "dim_time",
}


def parse_reference_user_id(userid: object) -> int | None:
    is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", str(userid))
    return int(userid) if is_integer and -(2**31) <= int(userid) < 2**31 else None


def test_interrupted_erasure_resumes_and_removes_all_user_data(spark, tmp_path):
    settings = make_json_source_settings(tmp_path)
    warehouse = refresh.open_warehouse(spark, settings)
    # The user and their invalid records are synthetic.
    erased_user_event = make_event(userid=" 05 ", firstname="Zed", location="Zedtown")
    write_json_lines(tmp_path / "log/1.json", make_event(ts=0))
    refresh.load(warehouse, settings)
    invalid_records = [
        erased_user_event | {"level": None},
        '{"USERID":5,"userId":"7","x":"Zed"}',
        '{"userId":"5"',
    ]
    write_json_lines(
        tmp_path / "log/2.json",
        erased_user_event,
        erased_user_event | {"ts": 2 * NOON_MS},
        make_event(),
        *invalid_records
    )
    refresh.load(warehouse, settings)
    refresh.rebuild(warehouse)
    warehouse.staging("logdata").file_rows(
        3, create_df(spark, LOGDATA_SCHEMA, [erased_user_event])
    )
    other_user_rows = collect_rows(
        warehouse.read("songplays").filter("sp_user_id = '7'")
    )
    files = map(str, list_data_files(warehouse.location))
    unaffected_files = {
        file for file in files if re.search("load_no=1/|copy_1.*=1970", file)
    }

    requests_df = create_df(
        spark, "userid string", zip(["5", "005", "guest", None, "99"])
    )
    with dying_in_rewrite_of("staging/logdata"):
        UserErasure(warehouse, requests_df).run()
    report_df = UserErasure(warehouse, requests_df).run()
    remaining_counts = [
        ("logdata", 2),
        ("songplays", 2),
        ("users", 1),
        ("quarantine", 1),
    ]
    assert_same_rows(
        report_df.filter("n_after > 0").select("table_name", "n_after"),
        remaining_counts,
    )
    assert_same_rows(warehouse.read("songplays"), other_user_rows)
    assert_same_rows(warehouse.erased_users().read(), [(5,), (99,)])
    assert unaffected_files <= set(map(str, list_data_files(warehouse.location)))
    for file in list_data_files(warehouse.location):
        assert "Zed" not in str(pq.ParquetFile(file).read().to_pylist()), file


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_subsequent_loads_suppress_erased_users(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", broadcast_limit)
    settings = make_json_source_settings(tmp_path)
    warehouse = refresh.open_warehouse(spark, settings)
    suppress_users(
        warehouse, create_df(spark, "userid string", zip(["5", "005", "guest", None]))
    )
    # The user and the invalid records are synthetic.
    erased_user_event = make_event(userid=" 05 ", firstname="Zed")
    events = [erased_user_event, make_event(), make_event(userid="")]
    invalid_records = [
        erased_user_event | {"level": None},
        '{"USERID":5,"x":"Zed"}',
        make_event(level=None),
    ]
    write_json_lines(tmp_path / "log/1.json", *events, *invalid_records)
    events_df = create_df(spark, LOGDATA_SCHEMA, events)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stage_new_files(warehouse, settings, "logdata")
        stage_tables(warehouse, events_df, create_df(spark, SONGS_SCHEMA, []))
        stage_log_batches(warehouse, events_df.withColumn("batch_no", F.lit(1)))

    assert_same_rows(warehouse.read("logdata").select("userid"), [("7",), ("",)] * 3)
    assert_same_rows(warehouse.read_rejects("logdata").select("line_no"), [(6,)])
    for file in list_data_files(warehouse.location):
        assert "Zed" not in str(pq.ParquetFile(file).read().to_pylist()), file


def test_refresh_excludes_only_erased_users(spark, sample_dir):
    accepted, _ = load_reference_rows(sample_dir, "logdata")
    erased_ids = {
        parse_reference_user_id(row["userid"])
        for row in read_table_as_dicts(sample_dir, "erasure_requests")
    } - {None}
    n_retained = sum(
        parse_reference_user_id(row["userid"]) not in erased_ids for row in accepted
    )
    report_df = erased_user_suppression(spark, sample_dir)
    assert report_df.filter("item = 'logdata'").first().n == n_retained < len(accepted)


def test_adds_column_between_loads(spark, sample_dir, tmp_path):
    evolved_schema = StructType([*LOGDATA_SCHEMA, APP_VERSION])
    json_keys = LOG_KEYS | {"appversion": "appVersion"}
    accepted, rejected = [], []
    for line in read_table_as_dicts(sample_dir, "log_rollout"):
        outcome, detail = classify_record(
            line["body"],
            evolved_schema if line["batch_no"] > 3 else LOGDATA_SCHEMA,
            json_keys,
        )
        if outcome == "accepted":
            accepted.append([detail.get(name) for name in evolved_schema.names])
        elif outcome != "skipped":
            rejected.append((line["file_path"], line["line_no"], outcome, detail))

    staging_schema_change(spark, sample_dir, str(tmp_path))
    files_before = list_data_files(tmp_path)
    assert_same_rows(staging_schema_change(spark, sample_dir, str(tmp_path)), accepted)
    assert files_before <= list_data_files(tmp_path)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert_same_rows(warehouse.read_rejects("logdata").drop("target", "body"), rejected)
    with pytest.raises(ValueError, match="another column"):
        add_log_column(warehouse, APP_VERSION, "$['version']")
    with pytest.raises(ValueError, match="would widen"):
        widen_log_column(warehouse, "appversion", 11)


def test_quarantined_records_within_widened_limit_are_replayed_once(spark, tmp_path):
    event_at_limit = make_event(lastname="é" * 10, ts=NOON_MS + 1000)
    events = [
        make_event(),
        make_event(lastname="x" * 11),
        event_at_limit,
        event_at_limit,
        make_event(lastname="x" * 21),
    ]
    events += [
        event_at_limit | {"location": "x" * 51},
        event_at_limit | {"level": None},
    ]
    bodies = enumerate(map(json.dumps, map(as_log_object, events)), start=1)
    lines = [
        {"file_path": "a.json", "line_no": line_no, "body": body}
        for line_no, body in bodies
    ]
    data_dir = write_tables(tmp_path / "in", log_lines=lines)
    expected = [
        ("logdata", None, 1, 4),
        ("songplays", None, 1, 2),
        ("users", None, 1, 3),
        ("time", None, 1, 2),
        ("quarantine", "malformed", 0, 0),
        ("quarantine", "bad_type", 0, 0),
        ("quarantine", "missing_required", 1, 1),
        ("quarantine", "too_long", 5, 2),
    ]
    assert_same_rows(quarantine_replay(spark, data_dir, str(tmp_path)), expected)
    expected_on_rerun = [(*key, n_after, n_after) for *key, _, n_after in expected]
    assert_same_rows(
        quarantine_replay(spark, data_dir, str(tmp_path)), expected_on_rerun
    )
    rejects_df = Warehouse(spark, str(tmp_path / "warehouse")).read_rejects("logdata")
    expected_rejects = [(5, "lastname"), (6, "location"), (7, "level")]
    assert_same_rows(rejects_df.select("line_no", "column_name"), expected_rejects)
