"""Small edge-case tables covering hot keys, ties, extreme values and malformed text.

All data is synthetic, including the corrupted messages and envelopes.
"""

import random

from tests.builders import START_EPOCH_S, at, message, make_reading

LONG_MAX = 2**63 - 1
INT_MAX = 2**31 - 1

EDGE_CASE_STATIONS = [
    (1, "sensor", 1, 10.0, 179.95),
    (2, "sensor", 1, 10.0, -179.95),
    (3, "sensor", 1, 10.1, -179.85),
    (4, "sensor", 1, 10.25, -179.8),
    (5, "sensor", 1, 10.0, 179.95),
    (6, "sensor", 1, 89.95, 10.0),
    (7, "sensor", 1, 89.95, -170.0),
    (8, "sensor", 1, None, 3.0),
    (9, "Sensor", 0, 10.0, 180.0),
    (10, "sensor", 1, 91.0, 0.0),
    (11, "sensor", 1, float("nan"), 0.0),
    (-3, "sensor", 1, -45.0, 0.0),
    (97, "feed", 30, 90.0, 0.0),
    (98, "feed", 30, 10.05, -180.0),
    (99, "feed", 30, 10.05, -180.0),
    (500, "sensor", 1, 0.0, 0.0),
    (LONG_MAX, "sensor", 1, 10.01, 179.9),
]
SENDER_IDS = (
    [1] * 8
    + [station[0] for station in EDGE_CASE_STATIONS if station[0] != 500]
    + [0, 7_000_000_026]
)
BATTERY_VALUES = ["low", "medium", "high"] * 6 + [
    "N/A",
    "",
    "Other",
    "LOW",
    "high ",
    "低",
    "🌧",
    'a"\\',
]
EDGE_CASE_EPOCH_SECONDS = [
    0,
    -1,
    1,
    4_102_444_799,
    4_102_444_800,
    START_EPOCH_S * 1000,
    LONG_MAX,
    -LONG_MAX - 1,
]

JSON_VALUES = [
    *(
        "71",
        "70.9",
        "-70.9",
        "8.25e1",
        "1E2",
        "-0",
        "0.0",
        "true",
        "false",
        "null",
        "[1]",
        "{}",
    ),
    *(
        '"80"',
        '"80.9"',
        '" +75 "',
        '"1e2"',
        '".5"',
        '"007"',
        '"true"',
        '"46%"',
        '""',
        '"NaN"',
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        '"2147483647.9"',
        '"1e30"',
    ),
    *("9223372036854775807", "9223372036854775808", '"9007199254740993"', "1e30"),
    *("NaN", "01", "+1", "'x'", "1.", "tru", '"\\x"'),
]
EDGE_CASE_MESSAGES = [
    *(
        None,
        "",
        " \t\r\n",
        "null",
        "17",
        "17 x",
        "17x",
        '"text"',
        "[]",
        "[1,",
        "{}",
        "{",
        "nullx",
    ),
    '{"station_id":null,"s_no":null}',
    '{"station_id":2,"station_id":3,"s_no":4,"s_no":null}',
    '{"Station_ID":1,"s_no":2,"weather":{"humidity":90}}',
    '{"station\\u005fid":2,"s_no":5,"we\\u0061ther":{"humidity":88}}',
    '{"station_id":2,"s_no":6,"weather":{"humidity":99},"weather":"offline"}',
    '{"station_id":2,"s_no":7,"weather":"{\\"humidity\\":99}"}',
    '{"station_id":2,"s_no":8,"weather":[{"humidity":99}]}',
    '{"station_id":2,"s_no":9,"weather":{"humidity":10,"humidity":95,"é":{"deep":1}},"":1}',
    '{"station_id":2,"s_no":10,"battery_status":{"level":"low"}}',
    '{"station_id":2,"s_no":11,"battery_status":"{not nested}"}',
    '{"station_id":2,"s_no":12,"battery_status":true,"humidity":99}',
    '{"station_id":2,"s_no":13,"battery_status":12}',
    '{"station_id":2,"s_no":14,"battery_status":"\'quoted\' \\u00e9\\n"}',
    '{"station_id":2,"s_no":15,"note":"line\nbreak"}',
    '{"station_id":2,"s_no":16,}',
    "{station_id:2,s_no:17}",
    "{'station_id':2,'s_no':18}",
    f"[{message(2, 19)}]",
    f'{{"payload":{message(2, 20)}}}',
    f"modem ready\r\n{message(2, 21)}",
    f" \r\n{message(2, 22, humidity=80)}\r\n",
    f'{message(2, 23, humidity=80)} trailing "text',
    message(2, 24) + message(3, 25),
    message(2, 26)[:-1],
    message(2, 27, battery='\\"' * 30_000),
]


def _fuzz_field_value(text: str, rng: random.Random) -> str:
    field = rng.choice(
        ["station_id", "s_no", "status_timestamp", "humidity", "temperature"]
    )
    head, _, tail = text.partition(f'"{field}":')
    return f'{head}"{field}":{rng.choice(JSON_VALUES)},{tail.partition(",")[2]}'


def _generate_status_messages(rng: random.Random) -> list[tuple]:
    texts = [*EDGE_CASE_MESSAGES, *[Ellipsis] * 1_200]
    rng.shuffle(texts)
    offsets = {0: -70, 1: 2**32, 5: 0}
    arrival_s = -900.0
    rows = []
    for text in texts:
        arrival_s += rng.choice([0, 0, 0.000001, 0.5, 1, 3, 10, 20, 60, 60.001])
        station = rng.choice(SENDER_IDS)
        if text is Ellipsis:
            s_no = 1 if rng.random() < 0.25 else rng.randrange(150)
            sent_s = (
                START_EPOCH_S
                + int(arrival_s)
                - rng.choice([0, 0, 1, 2, 30, -200, 5_000])
            )
            sent_s = (
                rng.choice(EDGE_CASE_EPOCH_SECONDS) if rng.random() < 0.03 else sent_s
            )
            text = message(
                station, s_no, sent_s, rng.randrange(60, 82), rng.choice(BATTERY_VALUES)
            )
            text = _fuzz_field_value(text, rng) if rng.random() < 0.2 else text
        for _ in range(rng.choice([1] * 9 + [2])):
            partition = rng.choice([0, 0, 1, 5])
            offsets[partition] += rng.choice([1, 1, 1, 2, 70])
            key = rng.choice(
                [str(station)] * 9 + [None, "", f" {station}", "é", "e\u0301"]
            )
            rows += [
                (partition, offsets[partition], at(arrival_s), key, text)
            ] * rng.choice([1] * 15 + [2, 5])
    return rows


def _generate_archive_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for device_index, station in enumerate(SENDER_IDS):
        s_no = rng.choice([1, 50, 5_000 * device_index + 1])
        for start_s in (START_EPOCH_S - 86_400 - 70, START_EPOCH_S - 40):
            sent_s, weather = start_s + rng.randrange(10), (
                rng.randrange(66, 80),
                60 + device_index,
                9,
            )
            is_stuck = rng.random() < 0.2
            for _ in range(45):
                step = rng.choice([1] * 8 + [0, 2, 3, 6, 7, 60, 61])
                sent_s, s_no = sent_s + step, 1 if rng.random() < 0.02 else s_no + step
                if not is_stuck:
                    weather = tuple(value + rng.randrange(-2, 3) for value in weather)
                row = (station, s_no, rng.choice(BATTERY_VALUES), sent_s, *weather)
                rows += [
                    (*row, rng.randrange(4)) for _ in range(rng.choice([1] * 9 + [3]))
                ]
    extreme_rows = [
        make_reading(3, 9, sent_s) for sent_s in EDGE_CASE_EPOCH_SECONDS
    ] + [
        make_reading(
            -3, LONG_MAX, humidity=INT_MAX, temperature=-INT_MAX - 1, wind=INT_MAX
        ),
        make_reading(
            -3, LONG_MAX - 3, humidity=-INT_MAX - 1, temperature=INT_MAX, wind=-1
        ),
        make_reading(-3, -LONG_MAX - 1),
        make_reading(12, LONG_MAX),
        make_reading(12, -LONG_MAX - 1),
        make_reading(13, 0, 0),
        make_reading(2, 0, humidity=INT_MAX, temperature=INT_MAX),
        make_reading(98, 0, humidity=-INT_MAX, temperature=-INT_MAX),
    ]
    return rows + [(*row, 9) for row in extreme_rows]


def _generate_index_documents(rng: random.Random, archive: list[tuple]) -> list[tuple]:
    rows = []
    for row in archive:
        for _ in range(rng.choice([1] * 6 + [0, 2])):
            values = [None if rng.random() < 0.03 else value for value in row[:7]]
            if (
                values[1] is not None
                and abs(values[1]) < INT_MAX
                and rng.random() < 0.1
            ):
                values[1] += 1
            weather = dict(zip(("humidity", "temperature", "wind_speed"), values[4:]))
            schema_variant = rng.choice(
                [
                    (weather, None, None, None, None),
                    (None, *values[4:], 7),
                    (weather, 1, 2, 3, None),
                ]
            )
            rows.append((5_000 - len(rows), *values[:4], *schema_variant))
    return [*rows, (-1, -7, None, None, None, None, None, None, None, None)]


def _generate_state_entries(rng: random.Random) -> list[tuple]:
    keys = [
        *map(str, SENDER_IDS),
        "007",
        "7 ",
        "",
        "key",
        "#a",
        'a,"b"',
        "null",
        "\r",
        "é",
        "e\u0301",
    ]
    values = [
        "",
        " padded ",
        "value",
        "null",
        'a "b", c:\\d\ne\r\nf\r',
        "x" * 100_000,
        "\\",
    ]
    values += [message(sent=START_EPOCH_S + skew_s) for skew_s in (-500, 0, 500)] * 3
    values += [
        message() + " x",
        message(sent=float(START_EPOCH_S)),
        message(sent=str(START_EPOCH_S)),
    ]
    timestamps_ms = [-1, 0, 4_102_444_800_000] + [
        1000 * (START_EPOCH_S + day * 86_400) for day in (0, 1, 5)
    ] * 20
    return [
        (
            i // 40,
            i % 40 * 9,
            rng.choice(timestamps_ms) - i % 2,
            key,
            rng.choice(values),
        )
        for i, key in enumerate(rng.choices(keys, k=200))
    ]


def _generate_feed_responses(rng: random.Random) -> list[tuple]:
    def generate_body() -> str | None:
        typical_values = ["75", "64.5", "-2.5", "2.5", "-0.5", "19.49"] * 20
        values = rng.choices(typical_values + JSON_VALUES, k=3)
        names = ("relative_humidity_2m", "temperature_2m", "wind_speed_10m")
        text = (
            '{"current":{'
            + ",".join(f'"{n}":{v}' for n, v in zip(names, values))
            + "}}"
        )
        edge_cases = [
            None,
            "",
            " ",
            "[]",
            "{}",
            "<html>",
            text[:30],
            text + " x",
            text + "\n",
        ]
        return rng.choice([text] * 30 + edge_cases + [f'{text[:-1]},"current":5}}'])

    return [
        (
            poll_id,
            rng.choice([97, 98, 98, 98, 99, 1_000]),
            at(rng.randrange(-40, 500) * 30 + rng.choice([0, 0, 0.5])),
            rng.choice([200] * 8 + [None, 429, 500]),
            generate_body(),
        )
        for poll_id in rng.sample(range(1_000), 500)
    ]


def _generate_envelope_rows(rng: random.Random, envelopes: list[str]) -> list[tuple]:
    arrival_s, rows = 0.0, []
    for record_id, text in enumerate(envelopes):
        arrival_s += rng.choice([0, 1, 20, 100, 300, 300.001])
        text = text[: rng.randrange(len(text))] if rng.random() < 0.1 else text
        rows.append(
            (record_id, at(arrival_s), rng.choice([None, "", "1", "2", "3"]), text)
        )
    return rows


def _escape_quotes(text: str) -> str:
    return text.replace('"', '\\"')


def _generate_invalid_envelopes(rng: random.Random) -> list[tuple]:
    reasons = [
        'JSON parse error: near "x"\n\\',
        "Missing required fields: station_id or s_no",
        "",
    ]
    envelopes = []
    for text in [
        *EDGE_CASE_MESSAGES,
        "ends in \\",
        '{"a":"b",',
        '","reason":"',
        '","timestamp":1}',
    ]:
        value = "null" if text is None else f'"{_escape_quotes(text)}"'
        routed_at_ms = rng.choice([START_EPOCH_S * 1000] * 9 + [-5, 2**63])
        envelopes.append(
            f'{{"original_key":"{rng.choice(["2", "null", ""])}","original_value":{value},'
            f'"reason":"{_escape_quotes(rng.choice(reasons))}","timestamp":{routed_at_ms}}}'
        )
    return _generate_envelope_rows(rng, envelopes)


def _dead_letters(rng: random.Random, archive: list[tuple]) -> list[tuple]:
    errors = ["disk full"] * 4 + [
        "after 12 ms",
        "after 7 ms",
        'no "f_1"',
        "in \\\\host\n",
        "",
    ]
    texts = [text for text in EDGE_CASE_MESSAGES if text is not None]
    for station, s_no, _, sent_s, *_ in rng.sample(archive[:-20], 100):
        shifted_s_no = s_no + rng.choice([0, 1, 2])
        texts += [
            message(
                station, rng.choice([shifted_s_no] * 9 + [str(shifted_s_no)]), sent_s
            )
        ] * 2
    envelopes = [
        f'{{"original_key":"1","original_value":{text},'
        f'"error":"{_escape_quotes(rng.choice(errors))}","attempts":3,"timestamp":1}}'
        for text in rng.sample(texts, len(texts))
    ]
    return _generate_envelope_rows(rng, envelopes)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every standard table, keyed by table name."""
    rng = random.Random(seed)
    archive = _generate_archive_readings(rng)
    return {
        "stations": EDGE_CASE_STATIONS,
        "status_messages": _generate_status_messages(rng),
        "archive_readings": archive,
        "index_documents": _generate_index_documents(rng, archive),
        "state_entries": _generate_state_entries(rng),
        "feed_responses": _generate_feed_responses(rng),
        "invalid_envelopes": _generate_invalid_envelopes(rng),
        "dead_letters": _dead_letters(rng, archive),
    }
