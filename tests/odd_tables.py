"""Small input tables of edge cases. All data is synthetic, including the malformed records.

Values are drawn from short lists, so key collisions, duplicate rows and ties are common.
"""

import random
from datetime import date, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
EXTREME_IDS = [None, -(2**63), 2**63 - 1]
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE_CHARACTERS = ["～", "\U0001f600"]
EDGE_CASE_TEXTS = [None, "", " ", "NA", "a", "A", "a ", "é", *WIDE_CHARACTERS]
SURVEY_HEADER = "ResponseId,Country,DevType,YearsCode,LanguageHaveWorkedWith,LanguageWantToWorkWith,Remarks"
# The first two dates are New York DST transitions: the first skips an hour and the second repeats one.
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 3, 12),
    datetime(2023, 11, 5),
    datetime(2023, 12, 31, 22),
    datetime(2024, 5, 31, 22),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "weather_readings": [_random_reading(rng) for _ in range(2500)],
        "weather_csv": _files(
            "weather", [_random_weather_line(rng) for _ in range(600)]
        ),
        "customer_orders": [_random_order(rng) for _ in range(1500)],
        "customer_orders_csv": _files(
            "orders", [_random_order_line(rng) for _ in range(400)]
        ),
        "transfer_cost_text": [(_random_freight_line(rng),) for _ in range(1500)],
        "survey_responses": [_random_response(rng) for _ in range(300)],
        "survey_csv": _files(
            "survey", [_random_survey_line(rng) for _ in range(300)], SURVEY_HEADER
        ),
        "user_session_channel": [_random_channel_row(rng) for _ in range(500)],
        "session_timestamp": [_random_timestamp_row(rng) for _ in range(1200)],
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _files(prefix: str, lines: list[str], header: str | None = None) -> list[tuple]:
    files = {
        f"{prefix}_{file_index}.csv": ([header] if header else [])
        + lines[file_index::3]
        for file_index in range(3)
    }
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _random_reading(rng: random.Random) -> tuple:
    day = date(2023, 12, 10) + timedelta(days=rng.randrange(45))
    edge_dates = [None, 0, -20240101, 2024011, 20230229, 20240229, 20241301, 2**31 - 1]
    edge_values = [None, NAN, INFINITY, -9999.0, 150.0, -150.0, 150.1, 32.0, 32.1, 0.0]
    return (
        _maybe_edge_case(rng, f"S{min(rng.randrange(16), 12)}", EDGE_CASE_TEXTS),
        _maybe_edge_case(rng, int(f"{day:%Y%m%d}"), edge_dates, 0.05),
        _maybe_edge_case(
            rng,
            rng.choice(["TMIN", "TMIN", "TMAX"]),
            [None, "", "tmin", " TMIN", "PRCP", "PRCP", "SNOW"],
            0.2,
        ),
        _maybe_edge_case(rng, rng.randrange(-80, 320) / 8, edge_values, 0.1),
    )


def _random_weather_line(rng: random.Random) -> str:
    edge_dates = ["", "2023-12-10", "20230229", '"20231210"', "-7", "9" * 11, "1.0"]
    edge_values = ["", "NaN", "NA", "M", '"3,5"', '"7.5"', "-9999", "--", ".5", "7."]
    fields = [
        _maybe_edge_case(
            rng,
            f"S{rng.randrange(14)}",
            ["", '""', "NA", " S1", '"S,1"', "#S1", "S\\1", '"S\\"', "TMIN"],
        ),
        _maybe_edge_case(rng, f"202312{rng.randrange(10, 20)}", edge_dates),
        _maybe_edge_case(
            rng, rng.choice(["TMIN", "TMAX"]), ["", "tmin", "TMIN ", '"TMIN"']
        ),
        _maybe_edge_case(rng, f"{rng.randrange(-90, 400) / 10}", edge_values),
        *rng.choice(
            [
                [],
                ["", "", "K", "0700"],
                ["T", "", "NA", ""],
                ["", "", " ", "0", '"x, y"'],
            ]
        ),
    ]
    line = ",".join(fields[: _maybe_edge_case(rng, len(fields), [1, 2, 3], 0.05)])
    return _maybe_edge_case(
        rng,
        line,
        ["", "   ", "\t", ",", "station,day,element,reading", line + "," * 30_000],
        0.04,
    )


def _random_order(rng: random.Random) -> tuple:
    edge_amounts = [None, NAN, INFINITY, -INFINITY, 0.0, 1e6, 1000001.0, -0.125]
    return (
        _maybe_edge_case(
            rng,
            str(rng.choice([1, rng.randrange(150), rng.randrange(150)])),
            [*EDGE_CASE_TEXTS, "01", "1 "],
            0.05,
        ),
        _maybe_edge_case(rng, str(int(rng.paretovariate(0.6))), EDGE_CASE_TEXTS, 0.05),
        _maybe_edge_case(rng, rng.randrange(-200, 4000) / 200, edge_amounts, 0.04),
    )


def _random_order_line(rng: random.Random) -> str:
    edge_amounts = [
        "",
        '""',
        "NaN",
        "void",
        "$19.90",
        '"1,204.50"',
        '"8.62"',
        "7.5 each",
    ]
    fields = [
        _maybe_edge_case(rng, str(rng.randrange(170)), ["", "01", "1 ", '"1,2"', "NA"]),
        _maybe_edge_case(rng, str(rng.randrange(30)), ["", '"7"', " "]),
        _maybe_edge_case(rng, f"{rng.randrange(-99, 999) / 100}", edge_amounts),
        *_maybe_edge_case(rng, [], [[""], ["gift"], ['"till 4, evening"', ""]]),
    ]
    return _maybe_edge_case(
        rng,
        ",".join(fields),
        ["", "  ", "7", "7,8", ",,", ",,,", "customer,item,amount"],
        0.08,
    )


def _random_freight_line(rng: random.Random) -> str:
    day = date(2024, 2, 20) + timedelta(days=rng.randrange(70))
    week = _maybe_edge_case(
        rng,
        day,
        ["week7", "2023-02-29", "2024-3-4", "2024-03-04T10", "20240304", "0000-01-01"],
        0.08,
    )
    edge_zip_codes = ["6", "０６", "06-1", "99"]
    departure, arrival = (
        _maybe_edge_case(rng, f"0{min(rng.randrange(9), 6)}", edge_zip_codes, 0.03)
        for _ in range(2)
    )
    edge_costs = [
        "TBD",
        "$0",
        "$0.00",
        "$0,0",
        "$1,204.50",
        "$1,,2",
        "$7",
        "$7.5",
        "12.50",
        "$-3.00",
    ]
    edge_costs += ["$" + "9" * 12, "$" + "9" * 13]
    cost = _maybe_edge_case(
        rng, f"${rng.randrange(10, 30)}.{rng.choice(['00', '50'])}", edge_costs
    )
    vendors = [
        "Oxcart Lines",
        "Oxcart Lines",
        "Mule & Sons",
        "Barge, Ltd.",
        "Wheels at Dusk",
    ]
    edge_vendors = [
        "",
        "  ",
        " Oxcart Lines ",
        "OXCART LINES",
        "Oxcart Line",
        "Oxcart Limes",
        "\tTab\t",
    ]
    edge_vendors += [
        'The "Slow" Ox',
        '"',
        "a\\",
        '\\"a,',
        "#1",
        "누리 운송",
        "a b",
        *WIDE_CHARACTERS,
    ]
    vendor = _maybe_edge_case(rng, rng.choice(vendors), edge_vendors)
    line = f"On {week} the cost per ton from {departure} to {arrival} is {cost} at {vendor}"
    malformed_lines = [
        "",
        "no rates today",
        line[:30],
        line.lower(),
        f"FWD: On hold. {line}",
        f"{line} {line}",
    ]
    return _maybe_edge_case(rng, line, malformed_lines, 0.08)


def _random_languages(rng: random.Random) -> str | None:
    names = [
        "Abrix",
        "Krell#",
        "Krell++",
        "Tarn (.NXT)",
        "Émbrix",
        "Yolm",
        "Zed",
        "Quarl",
    ]
    tokens = [
        _maybe_edge_case(
            rng,
            name,
            [
                "",
                "NA",
                " NA ",
                f" {name}",
                f"{name} ",
                f"\t{name}",
                "Yolm",
                *WIDE_CHARACTERS,
            ],
        )
        for name in rng.sample(names, rng.randint(1, 4))
    ]
    write_ins = ";".join(f"w{rng.randrange(70)}" for _ in range(3))
    return _maybe_edge_case(
        rng,
        ";".join(tokens),
        [None, "", " ", "NA", ";", " a; b;a; ", write_ins, write_ins],
        0.25,
    )


def _random_response(rng: random.Random) -> tuple:
    response_id = _maybe_edge_case(rng, str(rng.randrange(200)), EDGE_CASE_TEXTS, 0.05)
    country = _maybe_edge_case(
        rng, rng.choice(["Northia", "Southia, Republic of"]), EDGE_CASE_TEXTS
    )
    role = _maybe_edge_case(
        rng, rng.choice(["Researcher", "Developer, web"]), EDGE_CASE_TEXTS
    )
    edge_years = [None, "", "NA", "Under 1 year", "-1", "1e1", "９", "9" * 11]
    years = _maybe_edge_case(rng, rng.choice(["2", "3", "9", "10"]), edge_years)
    return (
        response_id,
        country,
        role,
        years,
        _random_languages(rng),
        _random_languages(rng),
        None,
    )


def _random_survey_line(rng: random.Random) -> str:
    fields = [
        f'"{value}"' if "," in (value or "") else value or ""
        for value in _random_response(rng)
    ]
    line = ",".join(fields)
    return _maybe_edge_case(
        rng, line, ["", "  ", fields[0], f"{line},extra", SURVEY_HEADER], 0.08
    )


def _random_session_id(rng: random.Random, hot_key_probability: float) -> int | None:
    return _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, rng.randrange(400), [7], hot_key_probability),
        EXTREME_IDS,
        0.05,
    )


def _random_channel_row(rng: random.Random) -> tuple:
    user_id = _maybe_edge_case(
        rng,
        rng.choice([1, rng.randrange(200), rng.randrange(200)]),
        [None, *EXTREME_IDS],
        0.08,
    )
    return (
        user_id,
        _random_session_id(rng, 0.02),
        _maybe_edge_case(
            rng, rng.choice(["organic", "email", "push"]), EDGE_CASE_TEXTS, 0.25
        ),
    )


def _random_timestamp_row(rng: random.Random) -> tuple:
    ts = rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
        minutes=30 * rng.randrange(10), microseconds=rng.choice([0, 0, 1, -1])
    )
    return _random_session_id(rng, 0.33), _maybe_edge_case(
        rng, ts, [None, ts + timedelta(days=rng.randrange(45))], 0.2
    )
