"""Tests for freight quote parsing, output files, vendor matching and repair. All lines, even malformed ones, are synthetic."""

import json
import random
import re
import string
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

from tallymill.operators.spelling import add_canonical_spelling
from tallymill.plans.freight import cleaning, queries, quotes, repair, sentences
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import get_checkpoint_dir
from tests.support import (
    assert_same_rows,
    make_df,
    make_input_df,
    collect_rows,
    read_table_rows,
    write_tables,
)

QUOTE_LINE = (
    "On 2024-03-04 the cost per ton from 04217 to 45475 is $51.06 at Oxcart Lines"
)
QUOTE_FIELDS = ("2024-03-04", "04217", "45475", "$51.06", "Oxcart Lines")


def make_lines_df(spark, *texts):
    return make_input_df(spark, "transfer_cost_text", [(text,) for text in texts])


def test_extracts_fields_verbatim_and_empty_strings_for_unmatched_lines(spark):
    texts = [
        QUOTE_LINE,
        f"FWD: {QUOTE_LINE} at dusk ",
        "",
        QUOTE_LINE.replace("04217", "０４"),
    ]
    extracted_df = sentences.extract_fields(make_lines_df(spark, *texts))
    assert collect_rows(extracted_df) == [
        QUOTE_FIELDS,
        (*QUOTE_FIELDS[:4], "Oxcart Lines at dusk "),
        ("",) * 5,
        ("",) * 5,
    ]


def test_rerun_overwrites_csv_and_json_outputs(spark, tmp_path):
    output_dir = tmp_path / "out"
    for run, texts in enumerate([["first run"] * 3, [QUOTE_LINE]]):
        tables_dir = write_tables(
            tmp_path / f"in{run}", transfer_cost_text=[(text,) for text in texts]
        )
        queries.parse_transfer_costs(spark, tables_dir, str(output_dir))

    def read_lines(name):
        return [
            line
            for file in (output_dir / name).glob("part-*")
            for line in file.read_text().splitlines()
        ]

    assert read_lines("extracted.csv") == [",".join(QUOTE_FIELDS)]
    assert [json.loads(line) for line in read_lines("extracted.json")] == [
        dict(zip(sentences.FIELDS, QUOTE_FIELDS))
    ]
    report = sentences.describe_outputs(spark, str(output_dir)).splitlines()
    assert [Path(path).suffix for path in report[:-1]] == [".csv", ".json"]
    assert report[-1].endswith(read_lines("extracted.json")[0])


def test_parsing_writes_only_csv_and_json_outputs(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    vendors = [
        " padded\t",
        'a "b" \\ c',
        "\x00\x1f\x85\u2028\ufeff",
        "😀" * 3_000,
        "null",
        "",
    ]
    tables_dir = write_tables(
        tmp_path / "in",
        transfer_cost_text=[
            (QUOTE_LINE.replace(QUOTE_FIELDS[4], name),) for name in vendors
        ],
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.rglob("*"))
    records_df = queries.parse_transfer_costs(spark, tables_dir, str(tmp_path / "out"))
    assert_same_rows(records_df, [(*QUOTE_FIELDS[:4], name) for name in vendors])
    assert sorted(folder.name for folder in (tmp_path / "out").iterdir()) == [
        "extracted.csv",
        "extracted.json",
    ]
    assert set(checkpoint_dir.rglob("*")) <= paths_before


def test_csv_round_trips_quotes_commas_and_backslashes(spark, tmp_path):
    rng = random.Random(1)
    vendors = [
        "".join(rng.choices('"\\,a é#\t\x01\x0b', k=rng.randint(1, 5)))
        for _ in range(1500)
    ]
    texts = [QUOTE_LINE.replace("Oxcart Lines", name) for name in vendors]
    sentences.write_outputs(
        sentences.extract_fields(make_lines_df(spark, *texts)), str(tmp_path)
    )
    round_trip_df = sentences.read_output(spark, str(tmp_path), "csv").select("vendor")
    assert_same_rows(round_trip_df, [(name.strip(" \t") or None,) for name in vendors])


def test_audit_counts_match_output_files(spark, data_dir, tmp_path):
    texts = [text for (text,) in read_table_rows(data_dir, "transfer_cost_text")]
    unmatched_count = sum(
        not re.search(sentences.SENTENCE_PATTERN, text, re.ASCII) for text in texts
    )
    totals = collect_rows(queries.transfer_output_audit(spark, data_dir, str(tmp_path)))
    file_stats = [
        (file_format, file.name, file.read_bytes().count(b"\n"))
        for file_format in ("csv", "json")
        for file in (tmp_path / f"extracted.{file_format}").glob("part-*")
        if file.stat().st_size
    ]
    file_counts = Counter(file_format for file_format, _, _ in file_stats)
    assert_same_rows(
        totals,
        [
            (file_format, len(texts), unmatched_count, file_counts[file_format])
            for file_format in ("csv", "json")
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit").drop("empty_records"), file_stats
    )


def test_rejected_lines_are_quarantined_with_original_text(spark, tmp_path):
    bad_cost_line = QUOTE_LINE.replace("$51.06", "TBD")
    tables_dir = write_tables(
        tmp_path / "in", transfer_cost_text=[(QUOTE_LINE,), (bad_cost_line,), ("",)]
    )
    for _ in range(2):
        queries.transfer_quotes_validate(spark, tables_dir, str(tmp_path))
    typed_row = (
        "2024-03-04",
        date(2024, 3, 4),
        "04217",
        "45475",
        Decimal("51.06"),
        "Oxcart Lines",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quotes"), [typed_row])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "text", "status"
    )
    assert_same_rows(quarantine_df, [(bad_cost_line, "bad_cost"), ("", "unmatched")])


def brute_force_canonical_names(counts):
    ascii_lower_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def is_within_one_edit(a, b):
        a, b = sorted(
            (a.translate(ascii_lower_table), b.translate(ascii_lower_table)), key=len
        )
        if len(b) - len(a) > 1:
            return False
        first_mismatch = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a)
        )
        return a[first_mismatch + (len(a) == len(b)) :] == b[first_mismatch + 1 :]

    ranked_names = sorted(counts, key=lambda name: (-counts[name], name))
    return [
        (
            name,
            count,
            next(other for other in ranked_names if is_within_one_edit(name, other)),
        )
        for name, count in counts.items()
    ]


def test_canonical_vendor_names_match_brute_force(spark, data_dir):
    matches = (
        re.search(sentences.SENTENCE_PATTERN, text, re.ASCII)
        for (text,) in read_table_rows(data_dir, "transfer_cost_text")
    )
    counts = Counter(
        match[5].strip(" ") for match in matches if match and match[5].strip(" ")
    )
    assert_same_rows(
        queries.vendor_name_matching(spark, data_dir),
        brute_force_canonical_names(counts),
    )


def test_canonical_spelling_handles_edits_across_short_and_long_names(spark):
    rng = random.Random(2)
    alphabet = "abAÉé\U0001f600"
    names = {"".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(150)}
    for length in (63, 64, 65, 128, 140):
        name = "".join(rng.choices(alphabet, k=length))
        names.add(name)
        for i in {0, 1, 62, 63, 64, 65, 127, 128, length - 1, length}:
            names |= {
                name[:i] + name[i + 1 :],
                name[:i] + "x" + name[i:],
                name[:i] + "x" + name[i + 1 :],
            }
            names.add(name[:i] + "yy" + name[i + 1 :])
    counts = {name: rng.randrange(4) for name in sorted(names)}
    result_df = add_canonical_spelling(
        make_df(spark, counts.items(), "name string, lines int"),
        "name",
        "lines",
        "common",
    )
    assert_same_rows(result_df, brute_force_canonical_names(counts))


def test_repair_recovers_original_quotes_from_malformed_lines(spark):
    other_line = QUOTE_LINE.replace("$51.06", "$7.00")
    repair_type_by_line = {
        QUOTE_LINE.replace("cost per", "cost \tper"): "respaced",
        QUOTE_LINE.replace("04217", "０４２１７").replace("45475", "٤٥٤٧٥"): "digits",
        QUOTE_LINE.replace("On", "on"): "reworded",
        QUOTE_LINE.replace("04217", "04217-0042"): "reworded",
        QUOTE_LINE.replace("the cost per ton", "the price per tonne").replace(
            " is ", " was "
        ): "reworded",
        QUOTE_LINE.replace("$", ""): "currency_sign",
        QUOTE_LINE[:-4]: "vendor_completed",
        f"{QUOTE_LINE} {QUOTE_LINE}": "split",
        f"FWD: {QUOTE_LINE} {other_line}": "split",
    }
    actual = collect_rows(
        repair.repair_lines(
            make_lines_df(spark, *[QUOTE_LINE] * 10, *repair_type_by_line, "", "  ")
        )
    )
    date_and_route = ("2024-03-04", date(2024, 3, 4), "04217", "45475")
    cost_and_vendor = (Decimal("51.06"), "Oxcart Lines")
    expected = [
        (text, 1, 1, "recovered", repair_type, *date_and_route, *cost_and_vendor)
        for text, repair_type in repair_type_by_line.items()
    ]
    expected.append(
        (
            f"FWD: {QUOTE_LINE} {other_line}",
            1,
            2,
            "recovered",
            "split",
            *date_and_route,
            Decimal("7.00"),
            "Oxcart Lines",
        )
    )
    assert_same_rows(actual, expected)


def test_repair_leaves_unrecoverable_fields_null(spark):
    texts = [
        QUOTE_LINE[:39],
        QUOTE_LINE.replace("$51.06", "€51,06"),
        QUOTE_LINE.replace("$51.06", "51,06"),
        *["no rates today"] * 2,
    ]
    assert_same_rows(
        repair.repair_lines(make_lines_df(spark, *texts)).select(
            "text", "copies", "status", "departure_zipcode", "cost_per_ton"
        ),
        [
            (texts[0], 1, "partial", None, None),
            (texts[1], 1, "partial", "04217", None),
            (texts[2], 1, "partial", "04217", None),
            (texts[3], 2, "unrelated", None, None),
        ],
    )


def test_repair_accepts_only_a_standalone_usd_amount_before_vendor(spark):
    valid_amounts = ["51.06 USD", "US$51.06", "usd 51.06", "$ 51.06", "51.06 dollars"]
    invalid_amounts = [
        "51.06 EUR",
        "$1 204.50",
        "5 percent higher",
        "$51.06 with tax",
        "up by 5",
        "CA$51.06",
        "$ 51,06",
        "",
    ]
    texts = {
        amount: QUOTE_LINE.replace("$51.06", amount)
        for amount in valid_amounts + invalid_amounts
    }
    assert_same_rows(
        repair.repair_lines(make_lines_df(spark, *texts.values())).select(
            "text", "cost_per_ton", "vendor"
        ),
        [
            (
                text,
                Decimal("51.06") if amount in valid_amounts else None,
                "Oxcart Lines",
            )
            for amount, text in texts.items()
        ],
    )


def test_repair_rejects_amounts_with_trailing_tokens(spark, tmp_path):
    rng = random.Random(6)
    known_tokens = [
        "EUR",
        "€",
        "percent",
        "higher",
        "million",
        "204.50",
        "000",
        "-",
        "%",
        "per",
        "less",
        "atop",
        "with tax",
    ]

    def generate_token() -> str:
        return rng.choice(
            [
                rng.choice(known_tokens),
                "".join(rng.choices(string.ascii_letters + "0123.,$", k=4)),
            ]
        )

    cost_texts = {
        " ".join([amount, *(generate_token() for _ in range(rng.randint(1, 3)))])
        for amount in ["$51.06", "51.06", "$1", "5", "$ 1,204.50"] * 80
    }
    texts = [QUOTE_LINE.replace("$51.06", cost_text) for cost_text in cost_texts]
    truncated_texts = [
        text.removesuffix(" at Oxcart Lines")
        for text in texts
        if "with tax" not in text
    ]
    tables_dir = write_tables(
        tmp_path,
        transfer_cost_text=[(text,) for text in [QUOTE_LINE, *texts, *truncated_texts]],
    )
    assert_same_rows(
        queries.transfer_line_repair(spark, tables_dir).select(
            "text", "status", "cost_per_ton", "vendor"
        ),
        [
            (text, "partial", None, "Oxcart Lines" if text in texts else None)
            for text in texts + truncated_texts
        ],
    )
    clean_df = queries.freight_clean_quotes(spark, tables_dir)
    assert collect_rows(clean_df.select("cost_per_ton", "copies")) == [
        (Decimal("51.06"), 1)
    ]


def test_truncated_lines_yield_correct_cost_or_null(spark):
    complete_lines = [
        QUOTE_LINE,
        QUOTE_LINE.replace("$51.06", "$1,251.06"),
        QUOTE_LINE.replace("$51.06", "$ 1251"),
        QUOTE_LINE.replace("$51.06", "1251.06"),
    ]
    costs = [Decimal(cost) for cost in ("51.06", "1251.06", "1251", "1251.06")]
    for line, cost in zip(complete_lines, costs):
        truncated_df = make_lines_df(
            spark,
            *(line[:end] for end in range(len(line))),
            *(f"{line[:end]}On w the cost per ton " for end in range(len(line))),
        )
        assert set(
            collect_rows(repair.repair_lines(truncated_df).select("cost_per_ton"))
        ) == {(cost,), (None,)}
    assert set(
        collect_rows(cleaning.clean_quotes(truncated_df).select("cost_per_ton"))
    ) == {(cost,)}


def test_concatenated_lines_yield_both_quotes(spark):
    other_line = QUOTE_LINE.replace("$51.06", "$7.00")
    concatenated_df = make_lines_df(
        spark,
        QUOTE_LINE + other_line,
        QUOTE_LINE.removesuffix(" at Oxcart Lines") + other_line,
    )
    expected = [
        (Decimal("51.06"), "Oxcart Lines", 1),
        (Decimal("51.06"), None, 1),
        (Decimal("7.00"), "Oxcart Lines", 2),
    ]
    assert_same_rows(
        cleaning.clean_quotes(concatenated_df).select(
            "cost_per_ton", "vendor", "copies"
        ),
        expected,
    )
    assert collect_rows(
        repair.repair_lines(concatenated_df).select("status").distinct()
    ) == [("recovered",)]


def test_clean_quotes_deduplicates_valid_malformed_and_misspelled_lines(spark):
    # Synthetic lines, most of them deliberately malformed.
    misspelled_lines = [
        QUOTE_LINE.replace("Lines", "Limes"),
        QUOTE_LINE.replace("Oxcart Lines", "OXCART LINES "),
    ]
    malformed_lines = [
        QUOTE_LINE[:-4],
        QUOTE_LINE.replace("On", "on"),
        QUOTE_LINE.replace("On", "on"),
        f"{QUOTE_LINE} {QUOTE_LINE.replace('$5', '$')}",
    ]
    no_vendor_line = QUOTE_LINE.removesuffix("Oxcart Lines")
    unrecoverable_lines = [QUOTE_LINE.replace("$51.06", "TBD"), QUOTE_LINE[:39], ""]
    clean_df = cleaning.clean_quotes(
        make_lines_df(
            spark,
            *[QUOTE_LINE] * 10,
            *misspelled_lines,
            *malformed_lines,
            no_vendor_line,
            *unrecoverable_lines,
        )
    )
    date_and_route = ("2024-03-04", date(2024, 3, 4), "04217", "45475")
    assert_same_rows(
        clean_df,
        [
            (*date_and_route, Decimal("51.06"), "Oxcart Lines", 16, 4),
            (*date_and_route, Decimal("1.06"), "Oxcart Lines", 1, 1),
            (*date_and_route, Decimal("51.06"), None, 1, 0),
        ],
    )


def test_clean_quotes_are_complete_and_unique(spark, data_dir):
    clean_rows = collect_rows(queries.freight_clean_quotes(spark, data_dir))
    assert len({row[:6] for row in clean_rows}) == len(clean_rows)

    repair_rows = collect_rows(queries.transfer_line_repair(spark, data_dir))
    malformed_lines = {text for text, *_ in repair_rows}
    validated_rows = collect_rows(
        quotes.validate_quotes(read_table(spark, data_dir, "transfer_cost_text"))
    )
    expected_counts = Counter(
        tuple(quote[:5])
        for text, status, *quote in validated_rows
        if status == "ok" and text not in malformed_lines
    )
    for _, copies, _, status, _, *quote in repair_rows:
        expected_counts[tuple(quote[:5])] += copies if status == "recovered" else 0
    actual_counts = Counter()
    for row in clean_rows:
        actual_counts[row[:5]] += row[6]
    assert actual_counts == expected_counts


def test_repair_output_includes_every_non_blank_rejected_line(
    spark, data_dir, tmp_path
):
    queries.transfer_quotes_validate(spark, data_dir, str(tmp_path))
    rejected_counts = Counter(
        text
        for text, *_ in collect_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
        if text.strip(" ")
    )
    repair_counts = {
        text: copies
        for text, copies, *_ in collect_rows(
            queries.transfer_line_repair(spark, data_dir)
        )
    }
    assert rejected_counts.items() <= repair_counts.items()
