"""Tests for JSON ingestion. All documents defined here, including malformed ones, are synthetic."""

import json
import random

import pytest

from bookhouse.functions.json_scanner import scan, scan_prefix
from bookhouse.ingest.inspection import (
    BROKEN_FILES_TABLE,
    profile_json_fields,
    quarantine_broken_files,
)
from bookhouse.ingest.routing import route_records
from bookhouse.ingest.salvage import UNRECOVERED_FILES_TABLE, salvage_records
from bookhouse.sources.json_deliveries import (
    BOOKING_FIELDS,
    METADATA_FIELDS,
    content_to_scan,
    declared_bookings,
    json_records,
    with_bookings,
)
from bookhouse.sources.snapshot import Snapshot
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.scratch import materialize
from bookhouse.storage.warehouse import QUARANTINE
from tests.support import assert_same_rows, get_physical_plan, get_sample_snapshot_path

MALFORMED_DELIVERIES = [
    None,
    "",
    "null",
    "<html></html>",
    '[{"bookings": []}]',
    '"{\\"bookings\\": []}"',
    "{}",
    '{"Bookings": []}',
    '{"bookings": null}',
    '{"bookings": {"booking_id": 1}}',
    '{"bookings": "[]"}',
    '{"bookings": [], "bookings": 1}',
    '{"bookings": [{"booking_id": 1}',
    '{"bookings": [{"booking_id": 1}]}\n{"bookings": [{"booking_id": 2}]}',
    '{"bookings": [1]},{"bookings": [2]}',
    '{"bookings": [1]}]} and more',
    '{"bookings": [1,]}',
    '{"bookings": [{}]},{"end_of_framed_text":true}]} junk',
    "{'bookings': []}",
    '{"bookings": [{"booking_id": 01}]}',
    '{"bookings": [{"booking_id": 1.}]}',
    '{"bookings": [{"booking_id": NaN}]}',
    '{"bookings": [{"type": "line\nbreak"}]}',
    '{"bookings": [{"type": "a\x1f1\x1f"}]}',
    '{"bookings": [{"type": {"a":}}]}',
    '{"bookings": [], "ignored": [tru]}',
]


def make_documents_df(spark, *documents):
    rows = [
        (str(index), str(index), document) for index, document in enumerate(documents)
    ]
    return create_small_dataframe(
        spark, rows, "path string, source_file string, content string"
    )


def make_delivery_json(*elements: str) -> str:
    return '{"bookings": [' + ", ".join(elements) + "]}"


@pytest.fixture(params=["flattened", "routed", "routed with receipts"])
def read(request, folder):
    """Return a reader for each code path that parses JSON documents into rows."""

    def route_documents(documents_df):
        opened_files = folder.open_names([])._replace(json_documents=documents_df)
        return route_records(opened_files, receipts=request.param != "routed")

    return json_records if request.param == "flattened" else route_documents


def test_malformed_files_are_skipped_without_error(spark, read):
    records_df = read(
        make_documents_df(
            spark, make_delivery_json('{"booking_id": 1}'), *MALFORMED_DELIVERIES
        )
    )
    assert_same_rows(records_df.select("source_file", "booking_id"), [("0", "1")])


def test_non_string_values_preserve_raw_json_text(spark):
    values = [
        "200",
        "4.50",
        "1e3",
        "-0",
        "-0.0",
        "12083750.5",
        "0.0001",
        "1" * 30,
        "false",
        "[]",
    ]
    values += ['{ "amount": 1.50,\n "price": [1, {"name": "\\u00e9 ]"}] }']
    elements = ['{"metadata": {"price" : ' + value + " }}" for value in values]
    # The non-object element forces the second file through the slower fallback parser.
    records_df = json_records(
        make_documents_df(
            spark, make_delivery_json(*elements), make_delivery_json(*elements, "5")
        )
    )
    expected = [*enumerate(values), *enumerate([*values, None])]
    assert_same_rows(records_df.select("position", "price"), expected)


def test_fields_of_non_object_values_are_null(spark):
    elements = [
        "null",
        "5",
        '""',
        '[{"booking_id": 1}]',
        '"{\\"booking_id\\": 1}"',
        "{}",
    ]
    elements += ['{"metadata": "{\\"name\\": 1}"}', '{"metadata": [{"name": "a"}]}']
    records_df = json_records(make_documents_df(spark, make_delivery_json(*elements)))
    assert_same_rows(records_df, [("0", i, *[None] * 7) for i in range(len(elements))])


def test_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    element = """{"Booking_ID": 1, "type": "a", "type": "_b",
                  "metadata": {"name": "lost"}, "metadata": {"price": 2}}"""
    documents = [
        make_delivery_json(element),
        '{"bookings": 3, ' + make_delivery_json(element)[1:],
    ]
    records_df = json_records(make_documents_df(spark, *documents)).select(
        "booking_id", "type", "name", "price"
    )
    assert_same_rows(records_df, [(None, "_b", None, "2")] * 2)


def parse_records_in_python(document: str) -> list[list]:
    def extract_fields(obj, field_names):
        values = [
            obj.get(name) if isinstance(obj, dict) else None for name in field_names
        ]
        return [
            json.dumps(value) if isinstance(value, bool) else value for value in values
        ]

    try:
        root = json.loads(document, parse_int=str, parse_float=str)
    except ValueError:
        return []
    (bookings,) = extract_fields(root, ["bookings"])
    return [
        extract_fields(booking, BOOKING_FIELDS)
        + extract_fields(*extract_fields(booking, ["metadata"]), METADATA_FIELDS)
        for booking in (bookings if isinstance(bookings, list) else [])
    ]


def test_fuzzed_documents_match_python_parser(spark):
    valid_json = make_delivery_json(
        '{"booking_id": 10, "type": "a\\"\\\\b\\n", "metadata": {"rating": 4.50, "price": -1e2}}',
        'null, {"location": "Å🌴", "x": [1, {}], "metadata": {"name": true, "price": 0.25}}',
    )
    rng = random.Random(0)
    documents = []
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *'"\\{}[],:0.e- \n'])
        documents.append(
            valid_json[:offset]
            + replacement
            + valid_json[offset + rng.choice([0, 1, 1, 3]) :]
        )
    expected = [
        (str(index), position, *record)
        for index, document in enumerate(documents)
        for position, record in enumerate(parse_records_in_python(document))
    ]
    assert len(expected) > 1000
    assert_same_rows(
        json_records(materialize(make_documents_df(spark, *documents))), expected
    )


def test_large_files_and_long_strings_are_not_truncated(spark):
    name = 'a"\\' * 200_000
    elements = [json.dumps({"type": [name], "metadata": {"name": name}})] + [
        "{}"
    ] * 20_000
    documents = [
        make_delivery_json(*elements),
        make_delivery_json(*elements, "5"),
        make_delivery_json(*elements)[:500_000],
    ]
    records_df = json_records(make_documents_df(spark, *documents))
    assert records_df.count() == 2 * len(elements) + 1
    first_records_df = records_df.where("position = 0").select("type", "name")
    assert_same_rows(first_records_df, [(json.dumps([name]), name)] * 2)


def test_each_file_is_parsed_once_in_the_jvm_and_never_shuffled(spark, read):
    records_df = read(materialize(make_documents_df(spark, "{}")))
    plan = get_physical_plan(records_df.where("type = 'hotel'"))
    assert plan.count("array_join") == 1
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython [scan_bookings") == 1
    assert "Exchange" not in plan.partition("array_join")[0]


def test_valid_sample_files_do_not_use_python_fallback(spark):
    documents_df = Snapshot.of(
        spark, get_sample_snapshot_path("sf0.01")
    ).folder.all_json_documents()
    fallback_df = documents_df.where(
        content_to_scan(unless=declared_bookings()).isNotNull()
    )
    assert with_bookings(fallback_df).dropna(subset="bookings").isEmpty()


def test_deep_nesting_long_numbers_and_escaped_keys_parse_losslessly(spark):
    values = [
        "[ " * depth + "4.50" + " ]" * depth for depth in (2, 32, 33, 1001, 50_000)
    ]
    values += ["9" * 1001, "0." + "9" * 1001]
    price_by_document = {
        make_delivery_json('{"metadata": {"price": ' + value + "}}"): value
        for value in values
    }
    price_by_document |= {
        make_delivery_json('{"x": ' + value + ', "metadata": {"price": 7}}'): "7"
        for value in values
    }
    price_by_document[make_delivery_json('{"metadata": {"pr\\u0069ce": 4.50}}')] = (
        "4.50"
    )
    price_by_document['{"\\u0062ookings": [{"\\u006Detadata": {"price": 1e3}}]}'] = (
        "1e3"
    )
    documents_df = make_documents_df(spark, *price_by_document)
    expected = [
        (str(index), price) for index, price in enumerate(price_by_document.values())
    ]
    assert_same_rows(
        json_records(documents_df).select("source_file", "price"), expected
    )
    price_profile_df = (
        profile_json_fields(documents_df)
        .where("member = 'price'")
        .select("json_type", "n_files")
    )
    assert_same_rows(price_profile_df, [("array", 5), ("number", 11)])


def test_scan_prefix_accepts_valid_prefixes_and_scan_requires_complete_document():
    document = '{"a": [1, -2.5e+3, true, false, null, "x\\u00e9\\n"], "": {"b": {}}}'
    for length in range(1, len(document)):
        assert scan_prefix(document[:length], 2) and not scan(document[:length], 2)
    assert scan(document, 2).members["a"].elements[-1].text() == "xé\n"
    invalid_prefixes = [
        '{"a" 1',
        '{"a": 1 "',
        "{t",
        '{"a": 01',
        '{"a": [}',
        "[1,]",
        "{} x",
        '{"\\x',
    ]
    assert not any(scan_prefix(prefix, 2) for prefix in invalid_prefixes)


def test_complete_records_are_salvaged_from_malformed_files(spark, warehouse):
    priced_record = '{"booking_id": 1, "metadata": {"price": 4.50}}'
    hotel_record = '{"type": "hotel"}'
    documents = [
        f'[{priced_record}, 5, {{"other": 1}}, {hotel_record}]',
        f'{{"items": [{priced_record}], "bookings": null}}',
        f"{priced_record}\r\n\n[]\n{hotel_record}\n",
        make_delivery_json(priced_record, "null", hotel_record, priced_record)[:-3],
        make_delivery_json(priced_record)[:-1],
        f'{{"a": [{priced_record}], "b": []}}',
        f"{priced_record}\n{hotel_record[:-1]}",
        make_delivery_json(priced_record)[:-2] + " oops",
        None,
        make_delivery_json(priced_record),
    ]
    salvaged_df = salvage_records(make_documents_df(spark, *documents), warehouse)
    assert_same_rows(
        salvaged_df.select("source_file", "position", "damage", "type", "price"),
        [
            ("0", 0, "root_array", None, "4.50"),
            ("0", 3, "root_array", "hotel", None),
            ("1", 0, "other_member", None, "4.50"),
            ("2", 0, "json_lines", None, "4.50"),
            ("2", 2, "json_lines", "hotel", None),
            ("3", 0, "cut_off", None, "4.50"),
            ("3", 2, "cut_off", "hotel", None),
            ("4", 0, "cut_off", None, "4.50"),
        ],
    )
    unrecovered_df = warehouse.table(QUARANTINE, UNRECOVERED_FILES_TABLE).read()
    assert_same_rows(unrecovered_df.select("source_file"), "5678")


def test_malformed_files_are_quarantined_unchanged(spark, warehouse):
    documents = [
        *MALFORMED_DELIVERIES,
        make_delivery_json(),
        make_delivery_json("null", "null"),
    ]
    file_status_df = quarantine_broken_files(
        make_documents_df(spark, *documents), warehouse
    ).drop("path")
    assert_same_rows(
        file_status_df,
        [("broken", None)] * len(MALFORMED_DELIVERIES) + [("empty", 0), ("ok", 2)],
    )
    quarantined_df = warehouse.table(QUARANTINE, BROKEN_FILES_TABLE).read()
    assert_same_rows(
        quarantined_df,
        [(str(index), document) for index, document in enumerate(MALFORMED_DELIVERIES)],
    )


def test_schema_drift_profile_distinguishes_quoted_from_unquoted_values(spark):
    document = make_delivery_json(
        '{"type": "null", "": 1, "": "1"}', '{"type": null, "metadata": "{}"}', '"{}"'
    )
    assert_same_rows(
        profile_json_fields(
            make_documents_df(spark, document, document, *MALFORMED_DELIVERIES)
        ),
        [
            ("root", "bookings", "array", 2, 2, True),
            ("booking", "type", "string", 2, 2, True),
            ("booking", "type", "null", 2, 2, True),
            ("booking", "", "string", 2, 2, False),
            ("booking", "metadata", "string", 2, 2, True),
        ],
    )
