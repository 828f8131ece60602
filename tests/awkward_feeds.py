"""Small test feeds with many edge cases. All data is synthetic, including the corrupted text.

Values are sampled from short lists so that ties, duplicates and boundary values occur frequently.
"""

import json
import random
from datetime import date, timedelta

from tests.rows import (
    NAN,
    parse_local_time,
    make_delivery,
    make_hourly_observations,
    local_to_utc,
    make_landing_lines,
    observation,
    record,
    make_response,
    trip,
    make_zone,
)

# Covers both of the city's DST transitions, one in the session time zone, two year boundaries and a normal morning.
_EDGE_CASE_PERIOD_STARTS = [
    "2020-11-01 00:00",
    "2021-03-14 00:00",
    "2020-10-04 00:00",
    "1969-12-31 17:00",
    "2020-12-31 22:00",
]
_EDGE_CASE_PERIOD_STARTS += [
    "2021-01-04 06:00",
    "2021-01-11 06:00",
    "2021-01-06 17:00",
    "2021-04-01 22:00",
]
_EDGE_CASE_STRINGS = [
    "Rain",
    "rain",
    " Rain ",
    "",
    " ",
    "NA",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "#1\t",
    "Grésil 🌧",
    "é" * 255,
]

_VALID_TRIP_LINE = "1,2021-01-04 08:00:00,2021-01-04 08:10:00,1.0,2.5,1.0,N,7,8,1,9.5,0,0.5,0,0,0.3,10.3,2.5,"
_VALID_WEATHER_LINE = "1609764660,3,1,80,1013.3,4,0.0,0,Cloudy"
_EDGE_CASE_FIELDS = [
    "",
    '""',
    '"7"',
    "7.0",
    "7.5",
    "-0",
    "007",
    "32767",
    "32768",
    "-32768",
    " 7",
    "7 ",
    "+7",
    "1e3",
    "NaN",
]
_EDGE_CASE_FIELDS += [
    "1.005",
    "-1.005",
    "9999999999.994",
    "9999999999.995",
    "9" * 19,
    "9" * 400,
    '"12,50"',
    "YY",
    "é",
    "٣",
]
_EDGE_CASE_FIELDS += [
    "2021-02-29 08:00:00",
    "2020-02-29 08:00:00",
    "2021-03-14 02:30:00",
    "2021-01-04 24:00:00",
]
_EDGE_CASE_FIELDS += ["2021-01-04", '"a ""b"", c"', '"open', 'in"side', '"a"b']
_EDGE_CASE_FIELDS += ["x" * 255, "x" * 256, '"' + 'x""' * 9000 + '"']


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "trip_records": _generate_trips(rng, 900),
        "trip_deliveries": _generate_deliveries(rng),
        "zone_lookup": [
            make_zone(1, _EDGE_CASE_STRINGS[6]),
            make_zone(2, "", borough=None),
            make_zone(3, None, borough="Unknown"),
            make_zone(40_000),
        ],
        "zone_releases": _generate_zone_releases(rng),
        "weather_observations": _generate_observations(rng, 150)
        + make_hourly_observations("2021-02-01", 24 * 28),
        "station_observations": _generate_observations(rng, 400)
        + [observation(temp_c=101), observation(wx_phrase="x" * 256)],
        "weather_responses": _generate_responses(rng)
        + [make_response(999, "2021-02-01", _generate_february_records())],
        "station_responses": _generate_responses(rng),
        "landing_lines": _generate_landing_lines(),
    }


def _choose_usual_or_edge_case(
    rng: random.Random, usual_values: list, edge_cases: list
):
    return rng.choice(edge_cases if rng.random() < 0.06 else usual_values)


def _random_local_time(rng: random.Random):
    return parse_local_time(rng.choice(_EDGE_CASE_PERIOD_STARTS)) + timedelta(
        minutes=15 * rng.randrange(24)
    )


def _generate_trips(rng: random.Random, count: int) -> list[dict]:
    offsets = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 500_000, 1_000_000)]
    trips = [
        trip(
            _choose_usual_or_edge_case(
                rng, [_random_local_time(rng) + rng.choice(offsets)], [None]
            ),
            minutes=_choose_usual_or_edge_case(
                rng, [0, 1, 15, 30, 45.5, 180], [-20, 1440, 1441, 90_000]
            ),
            fare=_choose_usual_or_edge_case(
                rng, ["0.00", "5.50", "12.00"], [None, "-5.50", "9999999999.99"]
            ),
            total=_choose_usual_or_edge_case(
                rng, ["0.00", "7.30", "15.01"], [None, "-7.30", "9999999999.99"]
            ),
            passenger_count=_choose_usual_or_edge_case(
                rng, [0.0, 1.0, 2.7, None], [NAN, -0.5, 32767.9, 32768.0]
            ),
            trip_distance=_choose_usual_or_edge_case(
                rng, [0.0, 1.25, 3.5], [None, NAN, 1e-7, 40.0, 1e9]
            ),
            store_and_fwd_flag=_choose_usual_or_edge_case(
                rng, ["N", "Y", None], _EDGE_CASE_STRINGS
            ),
            pulocationid=_choose_usual_or_edge_case(
                rng, [1, 1, 2, 3], [None, 999, 2**40]
            ),
            dolocationid=_choose_usual_or_edge_case(rng, [1, 2, 3], [None, -1]),
            vendorid=_choose_usual_or_edge_case(rng, [1], [None, 2**40]),
            file_month=rng.choice(
                [
                    date(2020, 11, 1),
                    date(2021, 1, 1),
                    date(2021, 2, 1),
                    date(2021, 3, 1),
                ]
            ),
        )
        for _ in range(count)
    ]
    duplicates = [
        {**row, "file_month": date(2021, 3, 1)} for row in trips[: count // 10]
    ] + trips[:3] * 4
    charges = [row for row in trips[: count // 20] if row["total_amount"]]
    reversals = [{**row, "total_amount": -row["total_amount"]} for row in charges]
    return (
        trips + duplicates + reversals + [{**trips[0], "tpep_dropoff_datetime": None}]
    )


def _generate_deliveries(rng: random.Random) -> list[dict]:
    first_batch, second_batch, third_batch = (
        _generate_trips(rng, 40) for _ in range(3)
    )
    return [
        *make_delivery("2021-03-13", "2021-03-14 07:00", *first_batch),
        *make_delivery("2021-03-13", "2021-04-20 09:00", *first_batch),
        *make_delivery("2021-03-31", "2021-04-01 07:00:00.5", *second_batch),
        *make_delivery(
            "2021-03-31", "2021-04-21 09:00", *second_batch[5:], *third_batch[:9]
        ),
        *make_delivery(
            "2021-03-31", "2021-04-22 09:00", *third_batch, trip(trip_distance=-1.0)
        ),
        *make_delivery(
            "2021-04-01",
            "2021-04-02 06:00",
            trip("2031-06-09 12:00"),
            trip("2021-04-01 23:59"),
        ),
        *make_delivery("2021-04-01", "2021-04-23 06:00", trip(fare="-1.00")),
        *make_delivery("2021-04-03", "2021-04-23 06:00", *third_batch),
    ]


def _generate_zone_releases(rng: random.Random) -> list[dict]:
    return [
        make_zone(
            location_id, rng.choice(["Quay", "quay", None, "x" * 256]), release_date
        )
        for release_date in ("2021-04-01", "2021-04-08", "2021-12-31", "2022-01-07")
        for location_id in rng.sample([1, 2, 3, 4, 999], 3)
    ]


def _generate_observations(rng: random.Random, count: int) -> list[dict]:
    rows = [
        observation(
            _choose_usual_or_edge_case(
                rng,
                [
                    _random_local_time(rng),
                    _random_local_time(rng) + timedelta(seconds=rng.choice([0, 1])),
                ],
                [None],
            ),
            precip=_choose_usual_or_edge_case(
                rng, [0.0, 0.0, 0.0, 0.0, 0.1, 2.5, 2.6], [None, NAN, -1.0]
            ),
            temp_c=_choose_usual_or_edge_case(
                rng, [-6, -5, -1, 0, 4], [None, -100, 100]
            ),
            pressure=_choose_usual_or_edge_case(rng, [1013.3], [None, NAN]),
            wx_phrase=_choose_usual_or_edge_case(rng, _EDGE_CASE_STRINGS, [None]),
            station_code=rng.choice(["S1", "S2", "CITY"]),
            fetched_at=local_to_utc(
                rng.choice(["2021-05-01", "2021-05-02", "2021-06-01"])
            ),
        )
        for _ in range(count)
    ]
    return rows + rows[:10]


def _generate_february_records() -> list[dict]:
    return [record(row) for row in make_hourly_observations("2021-02-01", 24 * 31)]


def _generate_responses(rng: random.Random) -> list[dict]:
    def generate_records(day: str) -> list:
        edge_case_values = [None, "calm", "7", 7.0, 7.5, 40_000, True, [1], {"a": 1}]
        observations = [
            observation(
                f"{day} {rng.randrange(8):02}:00",
                wx_phrase=rng.choice(_EDGE_CASE_STRINGS),
            )
            for _ in range(6)
        ]
        field_names = [
            "valid_time_gmt",
            "temp",
            "pressure",
            "wx_phrase",
            "gust",
            "Temp",
        ]
        return [
            record(row, **{rng.choice(field_names): rng.choice(edge_case_values)})
            for row in observations
        ] + [{}]

    days = [
        "2020-10-31",
        "2020-11-01",
        "2021-01-04",
        "2021-03-14",
        "2021-04-30",
        "2021-05-01",
    ]
    valid_json = json.dumps({"observations": generate_records(days[1])}, indent=1)
    payloads = [
        None,
        "",
        "null",
        "[]",
        valid_json,
        valid_json[:-9],
        valid_json + " x",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        [],
    ]
    payloads += [
        '{"observations": null}',
        '{"observations": {}}',
        '{"observations": "x"}',
        '{"Observations": []}',
    ]
    responses = [(day, generate_records(day)) for day in days * 3] + [
        (rng.choice(days), payload) for payload in payloads
    ]
    return [
        make_response(
            response_id,
            day,
            payload,
            rng.choice(["2021-05-01", "2021-06-01"]),
            rng.choice(["S1", 'S 2,"b"']),
        )
        for response_id, (day, payload) in enumerate(responses)
    ]


def _generate_landing_lines() -> list[dict]:
    def generate_variants(line: str, field_indices: list[int]) -> list[str]:
        fields = line.split(",")
        mutated_lines = [
            ",".join([*fields[:i], value, *fields[i + 1 :]])
            for i in field_indices
            for value in _EDGE_CASE_FIELDS
        ]
        return [
            line,
            line,
            "",
            " ",
            line + ",0",
            line[:20],
            "," * (len(fields) - 1),
            *mutated_lines,
        ]

    trip_prefix = "raw/taxi/New_York/yellow_trip"
    weather_prefix = "raw/weather/New_York"
    return [
        *make_landing_lines(
            f"{trip_prefix}data.csv",
            ",".join("abcdefghijklmnopqrs"),
            *generate_variants(_VALID_TRIP_LINE, [0, 1, 4, 6, 10]),
        ),
        *make_landing_lines(
            f"{trip_prefix}_no_header.csv", _VALID_TRIP_LINE, _VALID_TRIP_LINE
        ),
        *make_landing_lines(
            f"{trip_prefix}_blank_header.csv", "", _VALID_TRIP_LINE, ""
        ),
        *make_landing_lines(f"{trip_prefix}_only_header.csv", 'a,"b,c",'),
        *make_landing_lines(
            f"{trip_prefix}s/_hidden/.a b+c%41:[1]*{{x}}=y.csv.gz",
            "header",
            _VALID_TRIP_LINE,
        ),
        *make_landing_lines(f"{trip_prefix}s", "header", _VALID_TRIP_LINE),
        *make_landing_lines(f"{trip_prefix}s//../x/", "header", _VALID_TRIP_LINE),
        *make_landing_lines(
            f"{weather_prefix}/run/day_1.csv",
            "a,b,c,d,e,f,g,h,i",
            *generate_variants(_VALID_WEATHER_LINE, [0, 1, 8]),
        ),
        *make_landing_lines(
            f"{weather_prefix}_old.csv",
            "a,b,c,d,e,f,g,h,i",
            _VALID_WEATHER_LINE,
            "1,7.0,NA,,,,,,2021-01-04 08:00:00",
        ),
        *make_landing_lines(
            "raw/taxi/New_York/taxi_zone_lookup.csv",
            "a,b,c,d",
            '1,"NA",,N/A',
            "40000,a,b,c",
        ),
        *make_landing_lines(
            "RAW/taxi/New_York/yellow_tripdata.csv",
            "when",
            "2021-01-04 08:00:00",
            _VALID_TRIP_LINE,
        ),
    ]
