"""End-to-end tests for the command-line jobs, using files on disk. All input is synthetic."""

import re
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from tallymill.jobs import (
    active_users,
    customer_spend,
    ingest,
    load_table,
    run_query,
    session_log,
    station_minimums,
    top_languages,
    transfer_costs,
    watch,
)
from tallymill.plans.orders.duckdb_sql import CSV_SPEND_STATS
from tallymill.plans.orders.ledger import SpendLedger
from tallymill.plans.sessions.duckdb_sql import USERS_PER_CHANNEL
from tallymill.plans.weather.archive import WeatherArchive
from tallymill.plans.weather.duckdb_sql import CSV_STATION_MINIMUMS
from tallymill.streaming import duckdb_sql as streams_sql
from tallymill.streaming.totals import CustomerSpend
from tests.derby import create_session_database
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)

WEATHER_CSV = "A,20200101,TMIN,-7.125,,,E,\nA,20200102,TMIN,bad\nB,20200101\nB,20200103,TMAX,3\nC,20200101,TMIN,\n"
QUOTE_LINE = "On week7 the cost per ton from 04217 to 45475 is $51.06 at Oxcart Lines\n"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a file to the input directory and returns the directory path."""

    def write_input_file(name: str, text: str) -> str:
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
        return str(tmp_path / "in")

    return write_input_file


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def read_output_lines(output_dir: str) -> list[str]:
    return [
        line
        for file in sorted(Path(output_dir).glob("part-*"))
        for line in file.read_text("utf-8").splitlines()
    ]


def test_station_minimums(spark, deliver, output):
    args = ["--input", deliver("a.csv", WEATHER_CSV), "--output", output]
    station_minimums.main([*args, "--report"])
    assert_same_rows(
        spark.read.parquet(f"{output}/station_minimums"),
        [("A", -7.125, "A\t-7.12F"), ("C", None, None)],
    )
    station_minimums.main(
        [*args, "--where", "measure_type = 'TMAX'", "--format", "csv"]
    )
    assert read_output_lines(f"{output}/station_minimums") == [
        "stationid,min_temp",
        "B,3.0",
    ]


@pytest.mark.parametrize(
    ("job", "table", "result", "statement"),
    [
        (station_minimums, "weather_csv", "station_minimums", CSV_STATION_MINIMUMS),
        (customer_spend, "customer_orders_csv", "customer_spend", CSV_SPEND_STATS),
    ],
    ids=["weather", "orders"],
)
def test_raw_csv_results_match_sql_over_stored_lines(
    spark, odd_dir, deliver, output, job, table, result, statement
):
    text = "".join(f"{line}\n" for _, _, line in read_table_rows(odd_dir, table))
    job.main(["--input", deliver("a.csv", text), "--output", output])
    assert_matches_sql(spark.read.parquet(f"{output}/{result}"), statement, odd_dir)


def test_customer_spend_runs_as_subprocess(deliver, output):
    args = [
        "--input",
        deliver("a.csv", "07,x,1.5\n07,y,2.5\n07,z,\n"),
        "--output",
        output,
        "--format",
        "json",
    ]
    command = [sys.executable, "-m", customer_spend.__name__, *args]
    subprocess.run(command, check=True, timeout=300, cwd=Path(__file__).parents[1])
    expected = '{"cust_id":"07","total_spent":4.0,"max_spent":2.5,"avg_spent":2.0}'
    assert read_output_lines(f"{output}/customer_spend") == [expected]


def test_transfer_costs(deliver, output, capsys):
    transfer_costs.main(
        ["--input", deliver("a.txt", QUOTE_LINE + "\n"), "--output", output, "--audit"]
    )
    assert read_output_lines(f"{output}/extracted.csv") == [
        "week7,04217,45475,$51.06,Oxcart Lines",
        '"","","","",""',
    ]
    assert '"vendor":"Oxcart Lines"' in capsys.readouterr().out


def test_top_languages(deliver, output, capsys):
    survey_csv = 'Note,LanguageWantToWorkWith,ResponseId,LanguageHaveWorkedWith\n"x, y",NA,1, a; b;a; \n,Yolm,2,c\n'
    top_languages.main(
        [
            "--input",
            deliver("a.csv", survey_csv),
            "--output",
            output,
            "--top",
            "3",
            "--no-answer",
            "NA",
        ]
    )
    assert read_output_lines(f"{output}/language3_have") == ["a,2", '"",1', " b,1"]
    assert read_output_lines(f"{output}/language3_want") == ["Yolm,1"]
    assert "language3_want/part-" in capsys.readouterr().out


def test_active_users_from_parquet(spark, odd_dir, output):
    active_users.main(
        ["--tables", odd_dir, "--report", "channel-users", "--output", output]
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/channel_users"), USERS_PER_CHANNEL, odd_dir
    )


def test_jdbc_jobs_read_connection_properties_file(spark, tmp_path, output):
    timestamps = [(5, datetime(2024, 2, 29, 23, 59, 59, 999999)), (None, None)]
    database = create_session_database(
        spark, user_session_channel=[(1, 5, "email")], session_timestamp=timestamps
    )
    properties_path = tmp_path / "connection.properties"
    properties_path.write_text(
        f"# test database\nurl = {database.url}\ndriver = {database.driver}\nconnections = 2\n"
    )

    active_users.main(["--connection", str(properties_path), "--output", output])
    assert collect_rows(spark.read.parquet(f"{output}/monthly_users")) == [
        ("2024-02", 1)
    ]
    session_log.main(
        [
            "--connection",
            str(properties_path),
            "--channel-table",
            "user_session_channel",
            "--output",
            output,
        ]
    )
    assert collect_rows(spark.read.parquet(f"{output}/session_log")) == [
        (1, 5, "email", timestamps[0][1], "2024-02")
    ]
    table_args = [
        "--table",
        "raw_data.session_timestamp",
        "--split-on",
        "sessionid",
        "--bounds",
        "0",
        "3",
    ]
    load_table.main(
        ["--connection", str(properties_path), *table_args, "--output", output]
    )
    assert_same_rows(spark.read.parquet(f"{output}/rows"), timestamps)


def test_merge_weather_upserts_readings_from_later_file(spark, deliver, output):
    for name, text in [
        ("day1.csv", "A,1,TMIN,5\nA,2,TMIN,6\n"),
        ("day2.csv", "A,1,TMIN,7\nA,1,TMIN,8\n"),
    ]:
        ingest.main(
            ["merge-weather", "--input", deliver(name, text), "--table", output]
        )
    expected = [("A", 1, "TMIN", 8.0, "delivery"), ("A", 2, "TMIN", 6.0, "delivery")]
    assert_same_rows(WeatherArchive(spark, output).read(), expected)


def test_refresh_spend_does_not_double_count_ingested_files(spark, deliver, output):
    for name, text in [("day1.csv", "1,x,2\n"), ("day2.csv", "1,y,4\n")]:
        ingest.main(
            ["refresh-spend", "--input", deliver(name, text), "--table", output]
        )
    assert collect_rows(SpendLedger(spark, output).read()) == [("1", 2, 6.0, 4.0, 3.0)]


@pytest.mark.parametrize(
    ("task", "good_line"), [("check-orders", "1,x,2\n"), ("check-quotes", QUOTE_LINE)]
)
def test_validation_tasks_quarantine_invalid_lines(
    spark, deliver, output, task, good_line
):
    ingest.main(
        [task, "--input", deliver("a.txt", good_line + "nonsense\n"), "--table", output]
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == 1


def test_watch_processes_order_files_incrementally(spark, deliver, output):
    for name, text in [("day1.csv", "1,x,2\n"), ("day2.csv", "1,y,4\n")]:
        watch.main(
            ["customer-spend", "--input", deliver(name, text), "--folder", output]
        )
    assert collect_rows(CustomerSpend(spark, output).result()) == [
        ("1", 2, 6.0, 4.0, 3.0)
    ]


@pytest.mark.parametrize(
    ("stream", "text"),
    [
        ("station-minimums", WEATHER_CSV),
        ("freight-files", QUOTE_LINE),
        ("rate-card", QUOTE_LINE),
    ],
)
def test_watch_commits_first_batch_of_text_streams(deliver, output, stream, text):
    watch.main([stream, "--input", deliver("a.txt", text), "--folder", output])
    assert list(Path(output).glob("checkpoint*/commits/0"))


@pytest.mark.parametrize(
    ("stream", "statement"),
    [
        ("monthly-users", streams_sql.MONTHLY_USERS),
        ("user-visits", streams_sql.USER_VISITS),
    ],
    ids=["both tables arrive", "channels are known"],
)
def test_watch_session_streams_match_sql(spark, odd_dir, output, stream, statement):
    channels_path, timestamps_path = (
        f"{odd_dir}/{name}.parquet"
        for name in ("user_session_channel", "session_timestamp")
    )
    watch.main(
        [
            stream,
            "--input",
            timestamps_path,
            "--channels",
            channels_path,
            "--folder",
            output,
        ]
    )
    assert_matches_sql(
        watch.SESSION_STREAMS[stream](spark, output).result(), statement, odd_dir
    )


def test_run_query_accepts_only_options_of_selected_query(
    spark, odd_dir, output, capsys
):
    args = ["--tables", odd_dir, "--output", output]
    run_query.main(["coldest_stations_per_month", *args, "--top", "2"])
    assert set(
        collect_rows(
            spark.read.parquet(f"{output}/coldest_stations_per_month").select("place")
        )
    ) == {(1,), (2,)}
    run_query.main(["user_return_prediction", *args, "--month", "2023-04-01"])
    last_seen_rows = collect_rows(
        spark.read.parquet(f"{output}/user_return_prediction").select("last_seen")
    )
    assert datetime(2023, 3, 1) < max(last_seen_rows)[0] < datetime(2023, 4, 1)
    for option in ("--top", "--store"):
        with pytest.raises(SystemExit):
            run_query.main(["station_daily_range", *args, option, "2"])
        assert f"unrecognized arguments: {option}" in capsys.readouterr().err
