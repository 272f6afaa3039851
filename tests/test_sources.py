"""Tests for parsing ids, payloads and files, and for JDBC reads. All ids and malformed inputs are synthetic."""

import json
import os
import uuid
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from playshelf.functions.arrow import create_local_df
from playshelf.functions.strict_json import is_valid_json
from playshelf.sources import export_files
from playshelf.sources.requests import parse_requests
from playshelf.sources.responses import parse_charts, parse_details, parse_libraries
from playshelf.sources.tables import SCHEMAS, read_table
from playshelf.storage.tables import Table
from tests.comparing import assert_same_rows

NOON = datetime(2024, 2, 1, 12)


@pytest.fixture
def database(spark):
    """Provide a factory that writes a DataFrame to `playtime` in a new in-memory database and returns its JDBC URL."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)

    def create_database(df) -> str:
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        df.toDF(*map(str.upper, df.columns)).write.jdbc(
            f"{url};create=true", "playtime"
        )
        return url

    return create_database


def test_parse_requests_handles_boundary_and_invalid_ids(spark):
    expected = {
        "76561197960265729": ("valid", 0),
        "76561197960265728": ("valid", -1),
        "\t+0076561200107749376 \r\n": ("valid", 2**31 - 1),
        "76561200107749377": ("out_of_range", None),
        "-9223372036854775808": ("out_of_range", None),
        "9" * 100: ("out_of_range", None),
        "76561197960265729.0": ("malformed", None),
        "abc": ("malformed", None),
        " ": ("missing", None),
        None: ("missing", None),
    }
    parsed = parse_requests(
        create_local_df(spark, [(text,) for text in expected], "raw_id string")
    ).collect()
    assert {row.raw_id: (row.status, row.user_idx) for row in parsed} == expected
    assert all(
        row.user_id == int(row.raw_id) for row in parsed if row.status == "valid"
    )


def _python_accepts(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(st.text(max_size=2), values, max_size=3),
    max_leaves=6,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(_JSON_VALUES, min_size=3, max_size=3))
def test_is_valid_json_matches_python_on_truncations_and_insertions(spark, values):
    texts = {
        text[:offset] + inserted + suffix
        for text in map(json.dumps, values)
        for offset in range(len(text) + 1)
        for inserted in ("", ",", "]", "}", '"', "'", "0", "\t", "\\", ",1]", "/**/")
        for suffix in ("", text[offset:])
    }
    results = (
        create_local_df(spark, [(text,) for text in texts], "text string")
        .select("text", is_valid_json("text"))
        .collect()
    )
    assert dict(results) == {text: _python_accepts(text) for text in texts}


def test_parses_library_responses(spark):
    expected = {
        '{"response":{"games":[{"appid":30},{"appid":10},{"appid":30}]}}': (
            "readable",
            [10, 30],
        ),
        '{"response":{"games":[1,{"appid":"2"},{"appid":3.0},null,[4],{},{"appid":5}]}}': (
            "readable",
            [5],
        ),
        r'{"response":{"games":["{\"appid\":7}",{"appid":5,"name":"\\"}]}}': (
            "readable",
            [5],
        ),
        r"""{"response":{"games":["{'appid':7}","{\u0022appid\u0022:8}"]}}""": (
            "readable",
            [],
        ),
        '{"response":{"games":[]},"mismatch":1}': ("readable", []),
        '{"response":{}}': ("no_data", None),
        '[{"response":{"games":[]}}]': ("no_data", None),
        '{"response":{"games":[],}}': ("not_json", None),
        '{"response":{"games":[]}}<html>': ("not_json", None),
        "": ("no_body", None),
    }
    rows = [(fetch_id, 1, NOON, payload) for fetch_id, payload in enumerate(expected)]
    responses_df = create_local_df(spark, rows, SCHEMAS["library_responses"])
    parsed_df = (
        parse_libraries(responses_df).orderBy("fetch_id").select("outcome", "app_ids")
    )
    assert parsed_df.collect() == list(expected.values())


def test_parse_details_rejects_string_encoded_listings(spark):
    listing = {"success": True, "data": {"name": 'say "hi" \\'}}
    variants = [listing, json.dumps(listing), "{'success':true,'data':{}}"]
    rows = [
        (fetch_id, 10, NOON, json.dumps({"10": variant}))
        for fetch_id, variant in enumerate(variants)
    ]
    parsed_df = parse_details(
        create_local_df(spark, rows, SCHEMAS["detail_responses"])
    ).orderBy("fetch_id")
    expected = [
        ("readable", True, 'say "hi" \\'),
        ("no_data", False, None),
        ("no_data", False, None),
    ]
    assert parsed_df.select("outcome", "available", "name").collect() == expected


def test_parses_detail_responses(spark):
    expected = {
        '{"x":1,"10":{"data":{"name":"\\u00d6 ","store_appid":11},"success":true}}': (
            "readable",
            True,
            "Ö ",
            11,
        ),
        '{"10":{"success":true,"data":{"store_appid":"11","name":"A"}}}': (
            "readable",
            True,
            "A",
            None,
        ),
        '{"10":{"success":true,"data":{}}}': ("readable", True, None, None),
        '{"10":{"data":[],"success":true}}': ("readable", False, None, None),
        '{"10":{"success":false,"data":{"name":"A"}}}': ("readable", False, None, None),
        '{"10":{"success":"true"}}': ("no_data", False, None, None),
        '{"10":[{"success":true}]}': ("no_data", False, None, None),
        '{"20":{"success":true,"data":{}}}': ("no_data", False, None, None),
    }
    rows = [(fetch_id, 10, NOON, payload) for fetch_id, payload in enumerate(expected)]
    responses_df = create_local_df(spark, rows, SCHEMAS["detail_responses"])
    parsed_df = (
        parse_details(responses_df)
        .orderBy("fetch_id")
        .select("outcome", "available", "name", "store_id")
    )
    assert parsed_df.collect() == list(expected.values())


def test_parse_charts_returns_numeric_keys_in_document_order(spark):
    payload = '{"730":{"5":1},"note":1,"10":[],"0730":2,"-1":3,"570":null}'
    responses_df = create_local_df(
        spark, [(1, NOON, payload)], SCHEMAS["chart_responses"]
    )
    assert parse_charts(responses_df).first().app_ids == [730, 10, 570]


def test_restore_files_splits_large_files_and_preserves_lines(
    spark, awkward_dir, folder
):
    archive_df = read_table(spark, awkward_dir, "export_lines")
    export_files.restore_files(archive_df, folder / "files", lines_per_piece=10)
    assert len((folder / "files" / "file_name=plain.csv").names()) == 4
    assert_same_rows(
        export_files.read_lines(folder / "files").toArrow(),
        archive_df.drop("line_no").toArrow(),
    )
