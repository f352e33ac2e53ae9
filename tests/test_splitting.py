"""Tests for table range partitioning, run against SQLite so that no database server is needed."""

import hashlib
import math
import sqlite3
from collections import Counter
from contextlib import closing

from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.sources.splitting import SplitPointFinder, build_partition_predicates

COLUMNS = ["a", "b", "c"]


def partition_rows(
    rows: list[tuple], num_partitions: int, collation: str = "BINARY"
) -> tuple[list[list[tuple]], list[int]]:
    """Return the rows in each partition and the number of rows returned by each split point query."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute(
            f"CREATE TABLE t (a COLLATE {collation}, b COLLATE {collation}, c)"
        )
        conn.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
        results = []

        def run_query(query: str) -> list[tuple]:
            results.append(conn.execute(f"SELECT * FROM {query}").fetchall())
            return results[-1]

        predicates = build_partition_predicates(
            COLUMNS,
            SplitPointFinder(run_query, "t").equal_shares(COLUMNS, num_partitions),
        ) or ["true"]
        return [
            conn.execute(f"SELECT * FROM t WHERE {predicate}").fetchall()
            for predicate in predicates
        ], [*map(len, results)]


INTEGERS = st.none() | st.integers(0, 2) | st.integers(-(2**63), 2**63 - 1)
FRACTIONS = st.none() | st.integers(0, 64).map(lambda n: n / 64)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(INTEGERS, FRACTIONS, INTEGERS), max_size=80), st.integers(1, 9)
)
def test_each_row_is_in_one_partition_and_only_duplicates_cause_skew(
    rows, num_partitions
):
    partitions, _ = partition_rows(rows, num_partitions)
    assert (
        Counter(row for part in partitions for row in part) == Counter(rows)
        and len(partitions) <= num_partitions
    )
    assert (
        max(map(len, partitions))
        <= 1.07 * len(rows) / num_partitions
        + max(Counter(rows).values(), default=0)
        + 1
    )


def test_nested_hot_keys_are_split_by_third_column():
    rows = [(5, None, i) if i % 2 else (i**3, i % 7, 0) for i in range(40_000)]
    partitions, result_sizes = partition_rows(rows, 16)
    assert len(partitions) == 16 and max(map(len, partitions)) <= 1.07 * 2_500
    assert len(result_sizes) < 15 and max(result_sizes) < 300


def test_partitions_include_infinite_values():
    rows = [
        (value, 0, 0) for value in (-math.inf, math.inf, *(i / 128 for i in range(126)))
    ]
    partitions, _ = partition_rows(rows, 4)
    assert (
        sorted(row for part in partitions for row in part) == sorted(rows)
        and max(map(len, partitions)) < 36
    )


TEXTS = st.none() | st.text("aAbB '\\%é검😀\U0010ffff\0\n", max_size=4)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.tuples(TEXTS, TEXTS, INTEGERS), max_size=80),
    st.integers(1, 9),
    st.sampled_from(["BINARY", "NOCASE", "RTRIM"]),
)
def test_each_string_is_in_one_partition_under_any_collation(
    rows, num_partitions, collation
):
    partitions, _ = partition_rows(rows, num_partitions, collation)
    assert (
        Counter(row for part in partitions for row in part) == Counter(rows)
        and len(partitions) <= num_partitions
    )


def test_string_ids_with_long_common_prefix_and_hot_key_are_split_in_few_queries():
    ids = [
        f"session/2024/{hashlib.sha256(str(i).encode()).hexdigest()}"
        for i in range(40_000)
    ]
    partitions, result_sizes = partition_rows(
        [(ids[0] if i % 2 else key, key, 0) for i, key in enumerate(ids)], 16
    )
    assert len(partitions) == 16 and max(map(len, partitions)) <= 1.07 * 2_500
    assert len(result_sizes) < 15 and max(result_sizes) < 300
