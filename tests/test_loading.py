"""Test that raw JSON records are staged or quarantined exactly as in the reference loader."""

import json
import random
from collections import Counter

import pytest

from starmart.plans.staging import (
    LoadAbortedError,
    load_rejects,
    stage_log,
    stage_new_files,
    stage_songs,
    strict_log_load,
)
from starmart.plans.steps import StepFailedError
from starmart.schemas import LOGDATA_SCHEMA, STAGING_TABLES
from starmart.settings import RejectPolicy
from starmart.sources.folders import FileTree
from starmart.sources.path_map import parse_path
from starmart.sources.records import read_files, read_lines
from starmart.sources.validation import validate_records
from starmart.storage.warehouse import Warehouse
from tests.plain_loader import load_reference_rows, classify_record
from tests.support import (
    LOG_KEYS,
    LOG_PATHS,
    as_log_object,
    assert_same_rows,
    configured,
    make_event,
    create_df,
    make_json_source_settings,
    collect_rows,
    make_song,
    read_table_as_dicts,
    write_json_lines,
    write_tables,
)

VALID_LOG_LINE = json.dumps(as_log_object(make_event()))


def to_json_with_literals(record: dict, **literals: str) -> str:
    """Serialize a record to JSON, inserting the values in ``literals`` as raw text."""
    pairs = {key: json.dumps(value) for key, value in record.items()} | literals
    return "{" + ",".join(f'"{key}":{value}' for key, value in pairs.items()) + "}"


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    """Create a data directory of synthetic records covering every kind of invalid input."""
    values = [
        '"7"',
        '""',
        "7",
        "7.0",
        "1e2",
        "1e999",
        "true",
        "null",
        "[1,[2]]",
        '{"ts":{"a":1}}',
    ]
    values += [
        '"NaN"',
        "NaN",
        "007",
        "+7",
        str(2**31),
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    texts = [
        '"ééééé"',
        '"éééééé"',
        '"12345678901"',
        '""',
        r'"é\n\""',
        "12",
        "false",
        "[1,2]",
    ]
    record = as_log_object(make_event())
    lines = [
        *[
            "",
            " \t",
            "null",
            "7",
            '"text"',
            "[]",
            "{}",
            f"[{VALID_LOG_LINE}]",
            f" {VALID_LOG_LINE}\r",
            VALID_LOG_LINE[:-1],
        ],
        *[
            VALID_LOG_LINE + suffix
            for suffix in (
                " x",
                ",",
                "]",
                "]}",
                "}",
                VALID_LOG_LINE,
                f",{VALID_LOG_LINE}",
                "// note",
            )
        ],
        VALID_LOG_LINE.replace('"', "'"),
        VALID_LOG_LINE.replace("userId", "USERID"),
        VALID_LOG_LINE.replace("Band", "Ba\tnd"),
        *(
            to_json_with_literals(record, **{key: value})
            for key in ("ts", "length")
            for value in values
        ),
        *(to_json_with_literals(record, lastName=value) for value in texts),
        to_json_with_literals(record, damage='"x"', extra='{"level":null}', TS='"x"'),
        to_json_with_literals(
            record, status='"x"', length="[]", level="null", gender='"too long"'
        ),
        to_json_with_literals(record, userId="null", level="null", gender='"too long"'),
        to_json_with_literals(record, length='"x"') + " x",
        to_json_with_literals(record, length='"x"')[:-9],
    ]
    files = [
        json.dumps(make_song(duration=0.1 + 0.2), indent=2),
        "\n\n",
        json.dumps(make_song()) * 2,
    ]
    files += [to_json_with_literals(make_song(), year=value) for value in values]
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        log_lines=[
            {"file_path": f"{i}.json", "line_no": 3, "body": body}
            for i, body in enumerate(lines)
        ],
        song_files=[
            {"file_path": f"{i}.json", "body": body} for i, body in enumerate(files)
        ],
    )


@pytest.mark.parametrize("data", ["damaged_dir", "awkward_dir", "sample_dir"])
def test_every_record_is_staged_skipped_or_quarantined(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    quarantined_df = load_rejects(spark, data_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    all_rejected = []
    for target in STAGING_TABLES:
        accepted, rejected = load_reference_rows(data_dir, target)
        staged_df = warehouse.read(target)
        assert staged_df.columns == STAGING_TABLES[target].names
        assert_same_rows(staged_df, [row.values() for row in accepted])
        all_rejected += rejected
    assert_same_rows(quarantined_df, all_rejected)


def test_validation_matches_reference_loader_on_fuzzed_records(spark):
    rng = random.Random(3)
    # Simulate corruption by inserting JSON fragments and deleting characters at random offsets.
    fragments = [*'"{}[],: \\-0\té', "", "null", "true", "{}", '"x":[{}],', r"é"]

    def make_fuzzed_line() -> str:
        body = VALID_LOG_LINE
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.choice([0, 1, 3, 6]) :]
            )
        return body

    bodies = [make_fuzzed_line() for _ in range(5000)]
    reference_results = (
        classify_record(body, LOGDATA_SCHEMA, LOG_KEYS) for body in bodies
    )
    expected = [
        (outcome, None if outcome == "accepted" else name)
        for outcome, name in reference_results
    ]
    paths = {name: (key,) for name, key in LOG_KEYS.items()}
    validated_df = validate_records(
        create_df(spark, "body string", zip(bodies)), LOGDATA_SCHEMA, paths
    )
    assert collect_rows(validated_df.select("outcome", "column_name")) == expected


def test_number_in_string_column_is_stored_verbatim(spark):
    numbers = ["17.50", "1e2", "1e999", "-0", "12345678.5", "3.14159265358979323846"]
    expected_by_literal = {number: number for number in numbers} | {
        '[1.50, "2.0", {"3": -1E+2}]': '[1.50,"2.0",{"3":-1E+2}]',
        r'"1.0 \"2.50\" \\"': '1.0 "2.50" \\',
    }
    record = as_log_object(make_event())
    bodies = [
        to_json_with_literals(record, lastName=literal)
        for literal in expected_by_literal
    ]
    # This synthetic suffix spoofs the end-of-record marker in the parser's JSON wrapper.
    bodies.append(VALID_LOG_LINE + ',{"starmart:end-of-record":""}]} junk')
    paths = {name: (key,) for name, key in LOG_KEYS.items()}
    validated_df = validate_records(
        create_df(spark, "body string", zip(bodies)), LOGDATA_SCHEMA, paths
    )
    *actual, spoofed_row = collect_rows(
        validated_df.select("outcome", "lastname", "userid", "length")
    )
    outcomes = [
        "too_long" if len(text) > 10 else "accepted"
        for text in expected_by_literal.values()
    ]
    assert actual == [
        (*pair, "7", 200.25) for pair in zip(outcomes, expected_by_literal.values())
    ]
    assert spoofed_row[0] == "malformed"


def test_distributed_catalogue_listing_matches_spark_file_discovery(spark, tmp_path):
    for name in (
        "a.json",
        "b c/é 100%.json",
        "b c/d/e/f.json",
        "_hidden/g.json",
        "b c/.h.json",
    ):
        write_json_lines(tmp_path / name, make_song(title=name))
    reference_df = spark.read.text(
        str(tmp_path), wholetext=True, recursiveFileLookup=True
    )
    expected = sorted(
        collect_rows(reference_df.selectExpr("_metadata.file_path", "value", "1"))
    )
    records_df = read_files(
        spark, str(tmp_path), create_df(spark, "file_path string", [expected[0][:1]])
    )
    assert_same_rows(records_df, expected[1:])
    assert len(expected) == 3 and not any(
        ".json" in file for file in records_df.inputFiles()
    )


def test_incremental_load_indexes_only_log_directories_with_new_files(spark, tmp_path):
    old_files = ["2024/11/a.json", "2024/12/a.json", "2025/01/a.json"]
    new_files = ["2025/01/b.json", "2025/01/late/b.json", "2025/[é] {1,2}* 5%/b.json"]
    for name in old_files + new_files:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"{name}\n")
    files_df = FileTree(spark, str(tmp_path)).listing()

    lines_df = read_lines(
        spark, str(tmp_path), files_df.filter("name LIKE '%/a.json'").drop("name")
    )
    assert_same_rows(lines_df.select("body"), zip(new_files))
    assert not any("/2024/" in file for file in lines_df.inputFiles())
    empty_df = read_lines(spark, str(tmp_path), files_df.drop("name"))
    assert (empty_df.columns, empty_df.collect()) == (lines_df.columns, [])


def test_doubles_retain_full_precision(spark, damaged_dir):
    assert (0.1 + 0.2,) in collect_rows(
        stage_songs(spark, damaged_dir).select("duration")
    )


def test_strict_load_commits_only_files_without_rejects(spark, awkward_dir, tmp_path):
    lines = read_table_as_dicts(awkward_dir, "log_lines")
    _, rejected = load_reference_rows(awkward_dir, "logdata")
    expected = []
    for path, n_lines in Counter(line["file_path"] for line in lines).items():
        rejected_line_nos = [
            line_no for _, source_path, line_no, *_ in rejected if source_path == path
        ]
        n_nonempty = sum(
            line["file_path"] == path and line["body"] != "" for line in lines
        )
        outcome = (
            (min(rejected_line_nos), False, 0)
            if rejected_line_nos
            else (None, True, n_nonempty)
        )
        expected.append((path, n_lines, len(rejected_line_nos), *outcome))
    assert {committed for *_, committed, _ in expected} == {True, False}

    assert_same_rows(strict_log_load(spark, awkward_dir, str(tmp_path)), expected)
    staged_df = Warehouse(spark, str(tmp_path / "warehouse")).read("logdata")
    assert staged_df.count() == sum(n_loaded for *_, n_loaded in expected)


def test_json_paths_map_to_columns_by_position(spark, tmp_path):
    paths = dict(zip(LOGDATA_SCHEMA.names, LOG_PATHS))
    paths |= {
        "artist": "$['song']",
        "song": "$.artist",
        "gender": "$[*]",
        "auth": "$['ts']",
    }
    data_dir = write_tables(
        tmp_path,
        log_lines=[{"file_path": "a.json", "line_no": 1, "body": VALID_LOG_LINE}],
        log_jsonpaths=[
            {"column_no": i, "json_path": path}
            for i, path in enumerate(paths.values(), start=1)
        ],
    )
    expected = make_event(
        artist="Tune", song="Band", gender=None, auth=str(make_event()["ts"])
    )
    assert_same_rows(stage_log(spark, data_dir), [expected.values()])


def test_json_paths_extract_nested_fields_and_array_elements(spark):
    paths = {name: (key,) for name, key in LOG_KEYS.items()}
    paths |= {
        "song": ("track", "it's"),
        "length": ("track", "times", 1),
        "status": ("TS", 0),
    }
    record = as_log_object(make_event())
    bodies = [
        to_json_with_literals(
            record, track="""{"it's":"Deep","times":["a",2.5]}""", TS="[404]"
        ),
        to_json_with_literals(record, track="7", TS="[404]"),
        to_json_with_literals(record, track='{"times":[1,"2.5"]}', TS="[404]"),
        to_json_with_literals(record, TS="[404.0]"),
    ]
    validated_df = validate_records(
        create_df(spark, "body string", zip(bodies)), LOGDATA_SCHEMA, paths
    )
    assert collect_rows(
        validated_df.select("outcome", "column_name", "song", "length", "status")
    ) == [
        ("accepted", None, "Deep", 2.5, 404),
        ("accepted", None, None, None, 404),
        ("bad_type", "length", None, None, 404),
        ("bad_type", "status", None, None, None),
    ]


@pytest.mark.parametrize(
    ("expression", "steps"),
    [
        ("$['a b']", ("a b",)),
        ('$["a"].b[2]', ("a", "b", 2)),
        ("$", None),
        ("$[0]", None),
        ("$..a", None),
        ("a", None),
    ],
)
def test_json_path_syntax(expression, steps):
    assert parse_path(expression) == steps


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    settings = make_json_source_settings(tmp_path)
    # The malformed lines and the invalid UTF-8 byte are synthetic.
    lines = [
        "{broken" if line_no % 37 == 1 else "" if line_no % 50 == 0 else VALID_LOG_LINE
        for line_no in range(1, 301)
    ]
    write_json_lines(tmp_path / "log/2025/01/long.json", *lines)
    (tmp_path / "log/bytes.json").write_bytes(
        VALID_LOG_LINE.encode().replace(b"Band", b"B\xffnd")
    )
    warehouse = Warehouse(spark, settings.warehouse)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        stage_new_files(warehouse, settings, "logdata")

    rejects_df = warehouse.read_rejects("logdata").select(
        "file_path", "line_no", "reason"
    )
    actual = [(path.rsplit("/")[-1], *rest) for path, *rest in collect_rows(rejects_df)]
    expected_malformed = [
        ("long.json", line_no, "malformed") for line_no in range(1, 301, 37)
    ]
    assert_same_rows(actual, [("bytes.json", 1, "malformed"), *expected_malformed])
    assert warehouse.read("logdata").count() == lines.count(VALID_LOG_LINE)


def test_aborted_load_leaves_staging_unchanged_until_input_is_fixed(spark, tmp_path):
    settings = make_json_source_settings(tmp_path, RejectPolicy.ABORT)
    write_json_lines(tmp_path / "log/a.json", make_event(), make_event(level=None))
    write_json_lines(tmp_path / "songs/a/b/c.json", json.dumps(make_song(), indent=1))
    warehouse = Warehouse(spark, settings.warehouse)
    with pytest.raises(
        StepFailedError, match="stage logdata.*line 2 of .*a.json"
    ) as exc_info:
        stage_new_files(warehouse, settings, *STAGING_TABLES)
    assert isinstance(exc_info.value.__cause__, LoadAbortedError)
    assert [warehouse.read(name).count() for name in STAGING_TABLES] == [0, 0]

    write_json_lines(tmp_path / "log/a.json", make_event(), make_event())
    stage_new_files(warehouse, settings, *STAGING_TABLES)
    assert [warehouse.read(name).count() for name in STAGING_TABLES] == [2, 1]
    assert warehouse.read_rejects("logdata").isEmpty()


def test_rejected_file_is_retried_on_next_load(spark, tmp_path):
    settings = make_json_source_settings(tmp_path, RejectPolicy.SKIP_FILE)
    write_json_lines(tmp_path / "log/good.json", make_event(ts=1))
    write_json_lines(
        tmp_path / "log/bad.json", make_event(ts=2), make_event(level=None)
    )
    warehouse = Warehouse(spark, settings.warehouse)
    stage_new_files(warehouse, settings, "logdata")
    assert collect_rows(warehouse.read("logdata").select("ts")) == [(1,)]

    write_json_lines(tmp_path / "log/bad.json", make_event(ts=2), make_event(ts=3))
    stage_new_files(warehouse, settings, "logdata")
    assert_same_rows(warehouse.read("logdata").select("ts"), [(1,), (2,), (3,)])
