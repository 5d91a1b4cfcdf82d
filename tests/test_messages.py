"""Tests for message parsing and serialization. The malformed payloads are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.awkward import JSON_VALUES, EDGE_CASE_MESSAGES
from tests.builders import at, make_df, message, readings
from windrow import schemas
from windrow.functions import strict_json
from windrow.functions.feeds import publishable_weather
from windrow.functions.messages import (
    MISSING_FIELDS,
    OUT_OF_RANGE,
    PARSE_ERROR,
    serialize_reading,
)
from windrow.operators.parsing import parse_messages, with_struct_fields

NUMERIC_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def parse(spark, payloads):
    return parse_messages(
        make_df(spark, [(payload,) for payload in payloads], "msg_value string")
    ).collect()


def reference_parse(payload):
    """Parse a payload starting with `{` in Python; return its reading or rejection reason."""

    def reject_constant(constant):
        raise ValueError(constant)

    def coerce_number(value):
        if isinstance(value, str):
            return Decimal(value) if NUMERIC_PATTERN.fullmatch(value) else 0
        return value if isinstance(value, int | float) else 0

    try:
        root, _ = json.JSONDecoder(parse_constant=reject_constant).raw_decode(payload)
    except ValueError:
        return PARSE_ERROR
    if not {"station_id", "s_no"} <= root.keys():
        return MISSING_FIELDS
    weather = root["weather"] if isinstance(root.get("weather"), dict) else {}
    fields = {
        name: (coerce_number(root.get(name)), 2**63) for name in schemas.READING_KEY
    }
    fields |= {
        name: (coerce_number(weather.get(name)), 2**31) for name in schemas.MEASURES
    }
    if any(not -bound - 1 < value < bound for value, bound in fields.values()):
        return OUT_OF_RANGE
    return {name: int(value) for name, (value, _) in fields.items()}


def test_numbers_are_coerced_leniently(spark):
    expected = {
        "80": 80,
        "70.99999999999999999999": 70,
        '"80"': 80,
        '" +80.9 "': 80,
        "70.9": 70,
        "-70.9": -70,
        "8.25e1": 82,
        '"1e-999999"': 0,
        '"70.99999999999999999999"': 70,
        "true": 1,
        '"true"': 0,
        "null": 0,
        '"46%"': 0,
        '"Infinity"': 0,
        "[1]": 0,
        "2147483647.9": 2_147_483_647,
        "2147483648": None,
        "1e400": None,
        "-1e400": None,
    }
    payloads = [
        f'{{"station_id":1,"s_no":2,"weather":{{"humidity":{value}}}}}'
        for value in expected
    ]
    rows = parse(spark, payloads)
    assert dict(zip(expected, (row.humidity for row in rows))) == expected
    assert all((row.reason == OUT_OF_RANGE) == (row.humidity is None) for row in rows)


def test_64_bit_ids_are_parsed_without_precision_loss(spark):
    max_long = 2**63 - 1
    rows = parse(spark, [message(max_long, str(-max_long - 1)), message(max_long + 1)])
    assert (rows[0].station_id, rows[0].s_no, rows[0].reason) == (
        max_long,
        -max_long - 1,
        None,
    )
    assert rows[1].reason == OUT_OF_RANGE
    string_with_number = '"a:1.00000000000000000001,"'
    number = "9007199254740993.0"
    (row,) = parse(
        spark,
        [
            f'{{"station_id":{number},"battery_status":{string_with_number},"s_no": {number} }}'
        ],
    )
    assert (row.station_id, row.s_no, row.battery_status) == (
        2**53 + 1,
        2**53 + 1,
        string_with_number[1:-1],
    )


def test_non_object_payloads_get_correct_rejection_reason(spark):
    missing_fields = ["", " \n", "null", "17", "17 x", '"s" x', "[1] x", "true"]
    malformed = [
        None,
        "17x",
        "01",
        "nullx",
        "[1,]",
        "[NaN]",
        '"open',
        "\ufeff{}",
        "\x0c{}",
    ]
    reasons = [row.reason for row in parse(spark, missing_fields + malformed)]
    assert reasons == [MISSING_FIELDS] * len(missing_fields) + [PARSE_ERROR] * len(
        malformed
    )


def test_battery_status_is_coerced_to_string(spark):
    expected = {
        '" Low "': " Low ",
        "null": "null",
        "[1]": "",
        "{}": "",
        '"[1]"': "[1]",
        "7": "7",
    }
    payloads = [
        f'{{"station_id":1,"s_no":2,"battery_status":{value}}}' for value in expected
    ]
    rows = parse(spark, [*payloads, '{"station_id":1,"s_no":2}'])
    assert [row.battery_status for row in rows] == [*expected.values(), ""]


def test_fuzzed_messages_match_reference_parser(spark):
    rng = random.Random(1)
    seeds = [message(12, 345)] * 20 + [
        payload for payload in EDGE_CASE_MESSAGES[:-1] if payload
    ]
    fragments = [*'{}[]",:\\ 0-.e\n', "", *JSON_VALUES, '"s_no":3,', '"weather":{},']
    payloads = []
    for payload in rng.choices(seeds, k=6_000):
        position = rng.randrange(len(payload))
        payloads.append(
            payload[:position]
            + rng.choice(fragments)
            + payload[position + rng.randrange(3) :]
        )
    payloads = [payload for payload in payloads if payload.startswith("{")]
    for payload, row in zip(payloads, parse(spark, payloads)):
        actual = row.reason or {
            name: row[name] for name in (*schemas.READING_KEY, *schemas.MEASURES)
        }
        assert actual == reference_parse(payload), payload


longs = st.integers(-(2**63), 2**63 - 1)
ints = st.integers(-(2**31), 2**31 - 1)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(longs, longs, st.text(), longs, ints, ints, ints), min_size=20)
)
def test_reading_serialization_round_trips(spark, rows):
    serialized = readings(spark, rows).select(serialize_reading().alias("msg_value"))
    parsed = parse_messages(serialized).select(*schemas.READING_FIELDS)
    assert [tuple(row) for row in parsed.collect()] == rows


@pytest.mark.parametrize("tail", [" x", "}", ",", ',"end":0}', ',"body":{}', "{}", '"'])
def test_whole_object_rejects_trailing_content(spark, tail):
    payloads = make_df(spark, [(' {"a":1}\n',), ('{"a":1}' + tail,)], "text string")
    actual = payloads.select(
        strict_json.whole_object(col("text")).isNotNull()
    ).collect()
    assert [row[0] for row in actual] == [True, False]


def test_feed_temperatures_round_half_toward_positive_infinity(spark):
    expected = {
        "-2.5": -2,
        "2.5": 3,
        "-0.5": 0,
        "0.49999999999999994": 0,
        '"7.5"': 8,
        "1e99": None,
    }
    rows = [
        (0, 99, at(0), 200, f'{{"current":{{"temperature_2m":{value}}}}}')
        for value in expected
    ]
    polls = with_struct_fields(
        make_df(spark, rows, schemas.FEED_RESPONSE_SCHEMA), publishable_weather()
    )
    assert [row.temperature for row in polls.collect()] == list(expected.values())
