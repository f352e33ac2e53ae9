"""Tests for report queries on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymill.plans.deliveries import queries as deliveries
from tallymill.plans.freight import queries as freight
from tallymill.plans.freight import quotes, round_trips
from tallymill.plans.orders import queries as orders
from tallymill.plans.sessions import queries as sessions
from tallymill.plans.survey import queries as survey
from tallymill.plans.weather import queries as weather
from tallymill.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, write_tables

JAN_30, JAN_31, FEB_1, APR_2 = (
    datetime(2024, *day, 12) for day in ((1, 30), (1, 31), (2, 1), (4, 2))
)


@pytest.fixture(scope="module")
def visits(tmp_path_factory):
    """Write the session tables and return their directory.

    User 1 is active in January and April, user 2 in January and February, and user 3 shares a session with user 2.
    """
    return write_tables(
        tmp_path_factory.mktemp("visits"),
        user_session_channel=[
            (1, 10, "ads"),
            (1, 11, "email"),
            (2, 20, "ads"),
            (2, 21, None),
            (3, 21, "email"),
            (4, 40, "ads"),
            (5, None, "ads"),
        ],
        session_timestamp=[
            (10, JAN_30),
            (10, JAN_31),
            (11, APR_2),
            (20, JAN_31),
            (21, FEB_1),
            (99, FEB_1),
            (None, APR_2),
        ],
    )


def write_quote_lines(folder, *rows):
    lines = [
        (f"On {day} the cost per ton from {lane} is ${cost} at {vendor}",)
        for day, lane, cost, vendor in rows
    ]
    return write_tables(folder, transfer_cost_text=lines)


def write_survey_responses(folder, *rows):
    return write_tables(
        folder, survey_responses=[("1", None, *row, None) for row in rows]
    )


def test_daily_active_users(spark, visits):
    metrics_by_date = {
        row[0]: row[1:]
        for row in collect_rows(sessions.daily_active_users(spark, visits))
    }
    assert len(metrics_by_date) == 64
    assert [
        metrics_by_date[date(2024, *day)]
        for day in ((1, 30), (1, 31), (2, 1), (2, 7), (2, 8), (3, 1), (3, 2), (4, 2))
    ] == [
        (1, 1, 1, 1.0),
        (2, 2, 2, 1.0),
        (2, 3, 3, 2 / 3),
        (0, 2, 3, 0.0),
        (0, 0, 3, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 0, None),
        (1, 1, 1, 1.0),
    ]


def test_monthly_retention_cohorts(spark, visits):
    january_cohort = [
        ("2024-01", 0, 2, 2, 1.0),
        ("2024-01", 1, 2, 1, 0.5),
        ("2024-01", 2, 2, 0, 0.0),
        ("2024-01", 3, 2, 1, 0.5),
    ]
    february_cohort = [
        ("2024-02", 0, 1, 1, 1.0),
        ("2024-02", 1, 1, 0, 0.0),
        ("2024-02", 2, 1, 0, 0.0),
    ]
    assert_same_rows(
        sessions.monthly_retention_cohorts(spark, visits),
        january_cohort + february_cohort,
    )


def test_monthly_user_growth(spark, visits):
    assert_same_rows(
        sessions.monthly_user_growth(spark, visits),
        [
            ("2024-01", 2, 2, 0, 0, 0),
            ("2024-02", 2, 1, 1, 0, 1),
            ("2024-03", 0, 0, 0, 0, 2),
            ("2024-04", 1, 0, 0, 1, 0),
        ],
    )


def test_monthly_channel_users(spark, visits):
    by_month_channel = [
        ("2024-01", "ads", 2, 2),
        ("2024-02", None, 1, 1),
        ("2024-02", "email", 1, 1),
        ("2024-04", "email", 1, 1),
    ]
    by_month = [
        ("2024-01", None, 2, 2),
        ("2024-02", None, 2, 1),
        ("2024-04", None, 1, 1),
    ]
    by_channel = [(None, "ads", 2, 2), (None, None, 1, 1), (None, "email", 2, 2)]
    grains = {
        "month_channel": by_month_channel,
        "month": by_month,
        "channel": by_channel,
        "all": [(None, None, 3, 4)],
    }
    assert_same_rows(
        sessions.monthly_channel_users(spark, visits),
        [(grain, *row) for grain in grains for row in grains[grain]],
    )


def test_channel_attribution(spark, visits):
    assert_same_rows(
        sessions.channel_attribution(spark, visits),
        [
            (1, "ads", JAN_30, "email", APR_2, 2, 2),
            (2, "ads", JAN_31, "ads", JAN_31, 1, 1),
            (3, "email", FEB_1, "email", FEB_1, 1, 1),
        ],
    )


def test_session_key_audit(spark, visits):
    assert_same_rows(
        sessions.session_key_audit(spark, visits),
        [
            ("one", "many", 1, 1, 2, 2),
            ("one", "one", 2, 2, 2, 2),
            ("many", "one", 1, 2, 1, 2),
            ("one", "none", 1, 1, 0, 0),
            ("none", "one", 1, 0, 1, 0),
            ("null_id", "null_id", 0, 1, 1, 0),
        ],
    )


def test_monthly_active_households(spark, visits):
    assert collect_rows(sessions.monthly_active_households(spark, visits)) == [
        ("2024-01", 2),
        ("2024-02", 1),
        ("2024-04", 1),
    ]


def test_database_session_log_and_reports(spark, visits, tmp_path):
    for _ in range(2):
        log_df = sessions.database_session_log(spark, visits, str(tmp_path))
    assert_same_rows(
        log_df.filter("userid = 2"),
        [(2, 20, "ads", JAN_31, "2024-01"), (2, 21, None, FEB_1, "2024-02")],
    )
    expected_reports = {
        "channel_rows": [("ads", 3), ("email", 2), (None, 1)],
        "channel_users": [("ads", 2), ("email", 2), (None, 1)],
        "monthly_users": [("2024-01", 2), ("2024-02", 2), ("2024-04", 1)],
    }
    for name, rows in expected_reports.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), rows)


def test_peak_concurrent_sessions(spark, tmp_path):
    def make_ts(day, hour=0, microsecond=0):
        return datetime(2024, 3, day, hour, microsecond=microsecond)

    end_of_day = datetime(2024, 3, 12, 23, 59, 59, 999_999)
    intervals = [
        (make_ts(9, 8), make_ts(12, 2)),
        (make_ts(9, 1), make_ts(9, 8)),
        (make_ts(10, 2, 7),) * 2,
        (make_ts(12), end_of_day),
        (make_ts(15), make_ts(15)),
    ]
    data_dir = write_tables(
        tmp_path,
        session_timestamp=[
            (session_id, ts)
            for session_id, interval in enumerate(intervals)
            for ts in (*interval, None)
        ],
    )
    assert_same_rows(
        sessions.peak_concurrent_sessions(spark, data_dir),
        [
            (ts.date(), *counts, ts)
            for *counts, ts in [
                (2, 2, make_ts(9, 8)),
                (2, 2, make_ts(10, 2, 7)),
                (1, 1, make_ts(11)),
                (2, 2, make_ts(12)),
                (1, 1, make_ts(15)),
            ]
        ],
    )


def test_station_temperature_spikes(spark, tmp_path):
    min_temps = [
        (1, 10.0),
        (2, 12.0),
        (3, 60.0),
        (3, 41.0),
        (4, 16.0),
        (9, 99.0),
        (10, -9999.0),
    ]
    data_dir = write_tables(
        tmp_path,
        weather_readings=[
            ("A", 20240100 + day, "TMIN", temp) for day, temp in min_temps
        ],
    )
    expected = [
        (1, 10.0, 16.0, False),
        (2, 12.0, 16.0, False),
        (3, 41.0, 12.0, True),
        (4, 16.0, 12.0, False),
        (9, 99.0, None, False),
    ]
    assert_same_rows(
        weather.station_temperature_spikes(spark, data_dir),
        [("A", date(2024, 1, day), *rest) for day, *rest in expected],
    )


def test_station_data_quality(spark, tmp_path):
    station_rows = [
        (20240101, "tmin ", 1.0),
        (20240230, "TMIN", None),
        (20240101, "TMAX", None),
        (20240101, "TMIN", -9999.0),
        (20240101, "TMAX", 5.0),
    ]
    readings = [
        *(("A", *row) for row in station_rows),
        ("A", 20240101, "PRCP", 1.0),
        (None, 20240101, "TMIN", 1.0),
    ]
    assert_same_rows(
        weather.station_data_quality(
            spark, write_tables(tmp_path, weather_readings=readings)
        ),
        [("A", 5, 0, 1, 1, 1, 1, 1, 0.2), (None, 1, 1, 0, 0, 0, 0, 0, 0.0)],
    )


def test_station_monthly_precipitation(spark, tmp_path):
    station_rows = [
        (101, "PRCP", 2.0),
        (101, "PRCP", 3.0),
        (102, "PRCP", 0.0),
        (103, "PRCP", 3.0),
        (104, "PRCP", -9999.0),
        (201, "SNOW", 1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        weather_readings=[("A", 20240000 + day, *rest) for day, *rest in station_rows],
    )
    assert_same_rows(
        weather.station_monthly_precipitation(spark, data_dir),
        [
            ("A", "2024-01", 3, 2, 6.0, 3.0, date(2024, 1, 1), 0),
            ("A", "2024-02", 0, 0, None, None, None, 1),
        ],
    )


def test_station_min_report_formats_large_values_without_precision_loss(
    spark, tmp_path
):
    values = [
        0.125,
        -7.375,
        2.0**50,
        -(2.0**64),
        (2**24 - 1) * 2.0**104,
        12345 * 2.0**70,
        (2**24 - 1) * 2.0**39,
    ]
    data_dir = write_tables(
        tmp_path,
        weather_readings=[(str(value), 20240101, "TMIN", value) for value in values],
    )
    assert_same_rows(
        weather.station_min_report(spark, data_dir),
        [(str(value), value, f"{value}\t{value:.2f}F") for value in values],
    )


def test_customer_id_variants(spark, tmp_path):
    rows = [
        ("7", 1.0),
        ("7", 1.0),
        ("007", 2.5),
        ("7 ", float("nan")),
        ("08", 4.0),
        ("8", 1.0),
        ("70", 1.0),
        (None, 1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        customer_orders=[(customer, "item", amount) for customer, amount in rows],
    )
    assert_same_rows(
        orders.customer_id_variants(spark, data_dir),
        [("007", "7", 1, 2.5), ("7 ", "7", 1, None), ("8", "08", 1, 1.0)],
    )


def test_language_switch_flows(spark, tmp_path):
    responses = [("C;Go", "Go; Rust"), ("C", "Rust;Zig"), ("C;Go", "Go"), ("C", "NA")]
    data_dir = write_survey_responses(
        tmp_path, *((None, None, *response) for response in responses)
    )
    assert_same_rows(
        survey.language_switch_flows(spark, data_dir),
        [("C", "Rust", 2, 2 / 3), ("C", "Zig", 1, 1 / 3)],
    )


def test_language_use_by_role(spark, tmp_path):
    responses = [
        ("Web", "Under 1 year", "Go;C"),
        ("Web", "2", "Go"),
        ("Web", "10", "C"),
        ("NA", "3", "C"),
        ("Web", "2", None),
    ]
    assert_same_rows(
        survey.language_use_by_role(
            spark,
            write_survey_responses(
                tmp_path, *((*response, None) for response in responses)
            ),
        ),
        [
            ("Web", "junior", "Go", 2, 1.0, 2.0),
            ("Web", "junior", "C", 1, 0.5, 2 / 3),
            ("Web", "senior", "C", 1, 1.0, 4 / 3),
            (None, "intermediate", "C", 1, 1.0, 4 / 3),
        ],
    )


def test_vendor_price_index(spark, tmp_path):
    first_week = [
        ("2024-03-04", "1 to 2", 10, "A"),
        ("2024-03-10", "1 to 2", 15, "B"),
        ("2024-03-05", "1 to 2", 30, "B"),
    ]
    second_week = [
        ("2024-03-11", "1 to 2", 20, "A"),
        ("2024-03-11", "1 to 2", 20, "B"),
        ("2024-03-11", "2 to 1", 1, "Alone"),
    ]
    assert_same_rows(
        freight.vendor_price_index(
            spark, write_quote_lines(tmp_path, *first_week, *second_week)
        ),
        [("A", 2, 2, 1.0), ("B", 2, 1, 1.25)],
    )


def test_freight_quote_outliers(spark, tmp_path):
    high_volume_quotes, low_volume_quotes = (
        [("w", lane, cost, "A") for cost in costs]
        for lane, costs in (
            ("1 to 2", (1, 2, 10, 10, 50, 51, 51)),
            ("3 to 4", (1, 1, 99)),
        )
    )
    outliers_df = freight.freight_quote_outliers(
        spark, write_quote_lines(tmp_path, *high_volume_quotes, *low_volume_quotes)
    )
    assert_same_rows(
        outliers_df.select("cost_per_ton", "copies", "median_cost", "cost_ratio"),
        [(Decimal("1.00"), 1, 10.0, 0.1), (Decimal("51.00"), 2, 10.0, 5.1)],
    )


def test_freight_round_trips_with_default_and_custom_join_conditions(spark, tmp_path):
    return_quotes = [
        ("2024-03-03", 1, "Early"),
        ("2024-03-18", 7, "B"),
        ("2024-03-18", 7, "A"),
        ("2024-03-04", 9, "Own"),
        ("2024-03-19", 1, "Late"),
    ]
    outbound_quotes = [("2024-03-04", "1 to 2", 5, "Own")] * 2 + [
        ("2024-03-04", "1 to 1", 5, "")
    ]
    data_dir = write_quote_lines(
        tmp_path,
        *outbound_quotes,
        *((day, "2 to 1", *rest) for day, *rest in return_quotes),
    )
    columns = ["vendor", "return_quotes", "return_date", "return_vendor", "return_cost"]
    default_df = (
        freight.freight_round_trips(spark, data_dir)
        .filter("departure_zipcode = '1'")
        .select(columns)
    )
    assert_same_rows(
        default_df,
        [("Own", 3, date(2024, 3, 18), "A", Decimal("7.00"))] * 2
        + [("", 0, None, None, None)],
    )

    same_vendor_join_keys = {**round_trips.REVERSE_LANE_KEYS, "vendor": "return_vendor"}
    quotes_df = quotes.parse_priced_quotes(
        read_table(spark, data_dir, "transfer_cost_text")
    )
    custom_df = (
        round_trips.match_round_trips(
            quotes_df, "return_cost > cost_per_ton", same_vendor_join_keys
        )
        .filter("return_quotes > 0")
        .select(columns)
    )
    assert_same_rows(
        custom_df, [("Own", 1, date(2024, 3, 4), "Own", Decimal("9.00"))] * 2
    )


def test_late_quotes_split_and_merge_lane_rate_history_periods(spark, tmp_path):
    def merge_quotes(batch_name, *prices):
        data_dir = write_quote_lines(
            tmp_path / batch_name,
            *((f"2024-03-0{day}", "1 to 2", cost, "A") for day, cost in prices),
        )
        history_df = freight.lane_rate_history(
            spark, data_dir, str(tmp_path / "history")
        ).orderBy("valid_from")
        return [
            (start.day, end and end.day, cost)
            for *_, start, end, cost in collect_rows(history_df)
        ]

    assert merge_quotes("first", (1, 10), (3, 10), (5, 12), (7, 10)) == [
        (1, 5, 10),
        (5, 7, 12),
        (7, None, 10),
    ]
    for batch_name in ("late", "again"):
        assert merge_quotes(batch_name, (2, 11), (5, 10), (7, 99)) == [
            (1, 2, 10),
            (2, 3, 11),
            (3, None, 10),
        ]


def test_csv_field_profile(spark, tmp_path):
    def make_csv_rows(*lines):
        return [
            ("a.csv", line_number, line) for line_number, line in enumerate(lines, 1)
        ]

    data_dir = write_tables(
        tmp_path,
        weather_csv=make_csv_rows('0700,"3,5",', "  ", '-1,"""",', "NaN"),
        customer_orders_csv=make_csv_rows(*['"7",1'] * 18, "7,1.5", "void, 1"),
        survey_csv=make_csv_rows("ResponseId,Country"),
    )
    assert_same_rows(
        deliveries.csv_field_profile(spark, data_dir),
        [
            ("weather_csv", 0, 0, 0, 1, 1, 1, 3, "string"),
            ("weather_csv", 1, 1, 0, 0, 0, 2, 2, "string"),
            ("weather_csv", 2, 1, 2, 0, 0, 0, 0, "string"),
            ("customer_orders_csv", 0, 0, 0, 19, 0, 1, 2, "bigint"),
            ("customer_orders_csv", 1, 0, 0, 18, 1, 1, 3, "double"),
        ],
    )


def test_customer_total_spend(spark, tmp_path):
    first_file = [
        "7,a,1.50",
        "7,a,1.50",
        "7,,-0.25,extra",
        "07,a,2",
        "7 ,a,4",
        "",
        "   ",
        "8,a,NaN",
        "8,a,1",
        "9,a,void",
    ]
    second_file = [
        "9,a",
        "9,a,$19.90",
        ",a,3",
        ",b,",
        '"1,0",a,"8.5"',
        "x,a,0.1",
        "X,a,16777216",
        "X,a,1",
        "7,b,",
    ]
    files = {"a.csv": first_file, "b.csv": second_file}
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    totals_df = orders.customer_total_spend(
        spark, write_tables(tmp_path, customer_orders_csv=rows)
    )
    assert totals_df.dtypes == [("cust_id", "string"), ("total_spent", "double")]
    actual = dict(collect_rows(totals_df))
    assert math.isnan(actual.pop("8"))
    # Amounts are 32-bit floats, but they are summed as 64-bit doubles.
    assert actual == {
        "7": 2.75,
        "07": 2.0,
        "7 ": 4.0,
        "9": None,
        None: 3.0,
        "1,0": 8.5,
        "x": 0.10000000149011612,
        "X": 16777217.0,
    }


def test_item_spend_stats(spark, tmp_path):
    rows = [
        ("1", "a", 2.0),
        ("1", "a", 2.0),
        ("2", "a", -1.0),
        (None, "a", None),
        (None, "a", math.nan),
    ]
    rows += [("1", "b", -math.inf), ("1", None, 0.5)]
    assert_same_rows(
        orders.item_spend_stats(spark, write_tables(tmp_path, customer_orders=rows)),
        [
            ("a", 5, 2, 1, 1, 3.0, 1.0),
            ("b", 1, 1, 0, 1, None, None),
            (None, 1, 1, 0, 0, 0.5, 0.5),
        ],
    )


def test_station_monthly_summary(spark, tmp_path):
    rows = [("A", 20240105, "TMIN", temp) for temp in (3.0, 9.0, 3.0)]
    rows += [
        ("A", 20240102, "TMIN", 3.0),
        ("A", 20240131, "TMIN", 9.0),
        ("A", 20240131, "TMAX", 150.0),
    ]
    rows += [
        ("A", 20240201, "TMAX", 20.0),
        ("A", 20240201, "TMAX", 25.0),
        ("A", 20240230, "TMIN", 1.0),
    ]
    rows += [
        ("A", 20240301, "TMIN", invalid_value)
        for invalid_value in (-9999.0, math.nan, None)
    ]
    rows += [("A", 20240301, "tmin", 1.0), (None, 20240301, "TMIN", 1.0)]
    assert_same_rows(
        weather.station_monthly_summary(
            spark, write_tables(tmp_path, weather_readings=rows)
        ),
        [
            ("A", "2024-01", 3, 1, 3.0, date(2024, 1, 2), 5.0, 150.0),
            ("A", "2024-02", 0, 1, None, None, None, 25.0),
        ],
    )


def test_station_reporting_gaps(spark, tmp_path):
    days = [20240227, 20240227, 20240230, 20240302, 20240303, 20240305, None]
    rows = [("A", day, None, None) for day in days] + [
        (station, 20240304, "TMIN", 1.0) for station in ("a", None)
    ]
    assert_same_rows(
        weather.station_reporting_gaps(
            spark, write_tables(tmp_path, weather_readings=rows)
        ),
        [
            ("A", date(2024, 2, 28), date(2024, 3, 1), 3),
            ("A", date(2024, 3, 4), date(2024, 3, 4), 1),
        ],
    )


def test_cheapest_vendor_per_lane(spark, tmp_path):
    data_dir = write_quote_lines(
        tmp_path,
        ("2024-03-04", "1 to 2", "5.00", " Ox "),
        ("2024-03-10", "1 to 2", "6.00", "Ox"),
        ("2024-03-05", "1 to 2", "1,000", "Yak"),
        ("2024-03-05", "1 to 2", "1.00", " "),
        ("2024-03-11", "1 to 2", "7.00", "ox"),
        ("2024-03-11", "1 to 2", "7.00", "Yak"),
        ("2024-03-04", "01 to 2", "8.00", "Ox"),
        ("2024-03-04", "01 to 2", "0.00", "Yak"),
        ("week7", "2 to 1", "9.00", "Ox"),
    )
    assert_same_rows(
        freight.cheapest_vendor_per_lane(spark, data_dir),
        [
            ("1", "2", date(2024, 3, 4), "Ox", Decimal("5.00"), Decimal("1000.00")),
            ("1", "2", date(2024, 3, 11), "Yak", Decimal("7.00"), Decimal("7.00")),
            ("01", "2", date(2024, 3, 4), "Ox", Decimal("8.00"), None),
        ],
    )


@pytest.fixture(scope="module")
def answers(tmp_path_factory):
    responses = [("1", "NA", " C; Go;C; ", "Go;Zig"), ("1", "NA", "C", None)]
    responses += [(None, None, "Go;C;c", ""), ("2", "X", "NA", "C")]
    header = "ResponseId,Country,DevType,YearsCode,LanguageHaveWorkedWith,LanguageWantToWorkWith,Remarks"
    return write_tables(
        tmp_path_factory.mktemp("answers"),
        survey_responses=[
            (key, country, None, None, used, wanted, None)
            for key, country, used, wanted in responses
        ],
        survey_csv=[
            ("a.csv", *line)
            for line in enumerate([header, '3,"X, Y",,,C;Nim,NA', "4,X"], 1)
        ],
    )


def test_language_mentions(spark, answers):
    have = {"1": ["C", " Go", "C", "", "C"], None: ["Go", "C", "c"], "2": ["NA"]}
    want = {"1": ["Go", "Zig"], None: [""], "2": ["C"]}
    questions = {"have": have, "want": want}
    assert_same_rows(
        survey.language_mentions(spark, answers),
        [
            (key, name, token)
            for name, responses in questions.items()
            for key, tokens in responses.items()
            for token in tokens
        ],
    )


def test_language_used_vs_wanted(spark, answers):
    assert_same_rows(
        survey.language_used_vs_wanted(spark, answers),
        [
            ("C", 3, 1, 0, 0.0),
            ("Go", 2, 1, 1, 0.5),
            ("c", 1, 0, 0, 0.0),
            ("Zig", 0, 1, 0, None),
        ],
    )


def test_language_pairs(spark, answers):
    expected = [("C", "Go", 2, 1.0), ("C", "c", 1, 1.0), ("Go", "c", 1, 1.5)]
    assert_same_rows(survey.language_pairs(spark, answers), expected)


def test_top_languages_by_country(spark, answers):
    assert_same_rows(
        survey.top_languages_by_country(spark, answers, top=2),
        [
            ("NA", 1, "C", 2, 1.0),
            ("NA", 2, "Go", 1, 0.5),
            (None, 1, "C", 1, 1.0),
            (None, 2, "Go", 1, 1.0),
        ],
    )


def test_survey_wave_comparison(spark, answers):
    assert_same_rows(
        survey.survey_wave_comparison(spark, answers),
        [
            ("have", "C", 3, 1, 1.0, 1.0, None),
            ("have", "Go", 2, 0, 2 / 3, 0.0, -2 / math.sqrt(3)),
            ("have", "c", 1, 0, 1 / 3, 0.0, -2 / 3),
            ("have", "Nim", 0, 1, 0.0, 1.0, 2.0),
            *(
                ("want", language, 1, 0, 0.5, None, None)
                for language in ("C", "Go", "Zig")
            ),
        ],
    )


def test_channel_audience_overlap(spark, tmp_path):
    rows = [
        (1, 1, "a"),
        (1, 2, "B"),
        (1, 1, ""),
        (2, 2, "a"),
        (2, 2, "a"),
        (2, 9, "B"),
        (3, 1, "B"),
        (None, 1, "a"),
    ]
    data_dir = write_tables(
        tmp_path,
        user_session_channel=[*rows, (3, None, "a"), (3, 1, None)],
        session_timestamp=[(1, FEB_1), (2, None)],
    )
    assert_same_rows(
        sessions.channel_audience_overlap(spark, data_dir),
        [("", "B", 1, 0.5), ("", "a", 1, 0.5), ("B", "a", 1, 1 / 3)],
    )
