"""Build SQL predicates that range-partition a database table into roughly equal row counts.

Rows are treated as sorted by the partition columns, nulls first. A split point is a position in that
order: a value of the first column, followed by a value of the next column if the split falls among
rows that share the first value.
"""

import math
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

BoundValue = int | float | Decimal | date | datetime | str
SplitPoint = tuple[BoundValue | None, ...]

# Approximate number of buckets returned by one histogram query.
_BUCKETS_PER_QUERY = 256
# Allowed distance between a split point and its target rank, as a fraction of the partition size.
_SPLIT_TOLERANCE = 1 / 16
# Each refinement at least halves a range, so this many are enough to isolate any 64-bit value.
_MAX_REFINEMENTS = 64
_STRING_ESCAPES = str.maketrans({"'": "''", "\\": "\\\\", "\0": None})


class HistogramBucket(NamedTuple):
    """The row count for values from ``low`` to ``high``, inclusive. Both are ``None`` for the null bucket."""

    low: BoundValue | None
    high: BoundValue | None
    rows: int


class SplitPointFinder:
    """Finds split points with histogram queries, refining only the buckets that contain a target rank.

    ``run_query`` executes a subquery and returns its rows. Result sizes do not grow with the table.
    """

    def __init__(self, run_query: Callable[[str], Iterable[tuple]], table: str):
        self._ask, self._table = run_query, table

    def equal_shares(
        self, columns: Sequence[str], num_partitions: int
    ) -> list[SplitPoint]:
        """Return split points for ``num_partitions`` partitions with roughly equal row counts.

        Rows that are equal in all ``columns`` stay together, so there may be fewer partitions than requested.
        """
        buckets = self._count(columns[0], [])
        total_rows = sum(bucket.rows for bucket in buckets)
        target_ranks = (
            compute_equal_width_bounds(0, total_rows, num_partitions)
            if total_rows
            else []
        )
        return self._cuts(
            columns,
            [],
            buckets,
            target_ranks,
            max(1, total_rows / num_partitions * _SPLIT_TOLERANCE),
            (),
            (),
        )

    def _cuts(
        self,
        columns: Sequence[str],
        filters: list[str],
        buckets: list[HistogramBucket],
        target_ranks: list[int],
        tolerance: float,
        prefix: SplitPoint,
        end: SplitPoint,
    ) -> list[SplitPoint]:
        """Return the split points nearest to ``target_ranks`` among the rows matching ``filters``.

        Those rows span the key range from ``prefix`` to ``end``.
        """
        column, *remaining_columns = columns
        buckets = self._narrowed(column, filters, buckets, target_ranks, tolerance)
        edges = [*((*prefix, bucket.low) for bucket in buckets), end]
        split_points = []
        for index, offsets in _locate_in_buckets(buckets, target_ranks).items():
            bucket, (start, stop) = buckets[index], edges[index : index + 2]
            if (
                remaining_columns
                and bucket.rows > tolerance
                and bucket.low == bucket.high
            ):
                bucket_filters = [
                    *filters,
                    _build_equality_predicate(column, bucket.low),
                ]
                split_points += self._cuts(
                    remaining_columns,
                    bucket_filters,
                    self._count(remaining_columns[0], bucket_filters),
                    offsets,
                    tolerance,
                    start,
                    stop,
                )
            else:
                split_points += [
                    start if 2 * offset <= bucket.rows else stop for offset in offsets
                ]
        return split_points

    def _narrowed(
        self,
        column: str,
        filters: list[str],
        buckets: list[HistogramBucket],
        target_ranks: list[int],
        tolerance: float,
    ) -> list[HistogramBucket]:
        """Subdivide each bucket containing a target rank until it has at most ``tolerance`` rows or a single value."""
        for _ in range(_MAX_REFINEMENTS):
            target_buckets = [
                buckets[index] for index in _locate_in_buckets(buckets, target_ranks)
            ]
            oversized = [
                bucket
                for bucket in target_buckets
                if bucket.rows > tolerance and bucket.low != bucket.high
            ]
            if not oversized:
                break
            num_sub_buckets = max(2, _BUCKETS_PER_QUERY // len(oversized))
            bounds = {
                bound
                for low, high, _ in oversized
                for bound in (
                    low,
                    *compute_equal_width_bounds(low, high, num_sub_buckets),
                    high,
                )
            }
            range_predicate = " OR ".join(
                f"{column} BETWEEN {_to_sql_literal(low)} AND {_to_sql_literal(high)}"
                for low, high, _ in oversized
            )
            refined = self._count(
                column, [*filters, f"({range_predicate})"], sorted(bounds)
            )
            # Stop if nothing changed: the database may store more precision than a literal can express.
            if {bucket[:2] for bucket in refined} <= {
                bucket[:2] for bucket in oversized
            }:
                break
            buckets = sorted(
                {*buckets} - {*oversized} | {*refined},
                key=lambda bucket: _nulls_first_key([bucket.low]),
            )
        return buckets

    def _count(
        self, column: str, filters: list[str], bounds: Sequence[BoundValue] = ()
    ) -> list[HistogramBucket]:
        bucket_index_sql = f"CASE WHEN {column} IS NULL THEN -1 ELSE {_build_bucket_index_sql(column, bounds)} END"
        where_clause = f" WHERE {' AND '.join(filters)}" if filters else ""
        bucketed_subquery = f"(SELECT {column} AS split_value, {bucket_index_sql} AS cell FROM {self._table}{where_clause}) placed"
        aggregates_sql = (
            "MIN(split_value) AS low, MAX(split_value) AS high, COUNT(*) AS cell_rows"
        )
        histogram_rows = self._ask(
            f"(SELECT {aggregates_sql} FROM {bucketed_subquery} GROUP BY cell) cells"
        )
        buckets = (
            HistogramBucket(_finite_or_none(low), _finite_or_none(high), int(row_count))
            for low, high, row_count in histogram_rows
        )
        return sorted(buckets, key=lambda bucket: _nulls_first_key([bucket.low]))


def compute_equal_width_bounds(
    low: BoundValue, high: BoundValue, num_ranges: int
) -> list[BoundValue]:
    """Return the interior bounds of ``num_ranges`` equal-width ranges. Strings may yield fewer."""
    if isinstance(low, str):
        return _interpolate_string_bounds(low, high, num_ranges)
    if isinstance(low, (float, Decimal)):
        return [
            low / num_ranges * (num_ranges - i) + high / num_ranges * i
            for i in range(1, num_ranges)
        ]
    return [low + (high - low) * i // num_ranges for i in range(1, num_ranges)]


def build_partition_predicates(
    columns: Sequence[str], split_points: Iterable[SplitPoint]
) -> list[str]:
    """Return one predicate per partition, or an empty list if there are no split points.

    Each predicate is a root-to-leaf path through a binary tree of complementary conditions. Every row
    therefore matches exactly one, even if the database rounds a literal or shifts its time zone.
    """

    def build_paths(points: list[SplitPoint]) -> list[list[str]]:
        if not points:
            return [[]]
        middle = len(points) // 2
        branches = zip(
            _build_split_predicates(columns, points[middle]),
            (points[:middle], points[middle + 1 :]),
        )
        return [
            [predicate, *path]
            for predicate, subtree in branches
            for path in build_paths(subtree)
        ]

    distinct_points = sorted(
        {_strip_trailing_nulls(point) for point in split_points} - {()},
        key=_nulls_first_key,
    )
    return [" AND ".join(path) for path in build_paths(distinct_points) if path]


def _interpolate_string_bounds(low: str, high: str, num_ranges: int) -> list[str]:
    """Return bounds made of the common prefix plus one character interpolated between the first differing ones."""
    prefix = commonprefix([low, high])
    min_code_point, max_code_point = sorted(
        ord(bound[len(prefix) :][:1] or " ") for bound in (low, high)
    )
    characters = map(
        chr,
        sorted(
            {
                *compute_equal_width_bounds(
                    min_code_point + 1, max_code_point + 1, num_ranges
                )
            }
            - {max_code_point + 1}
        ),
    )
    return [prefix + character for character in characters if character.isprintable()]


def _build_split_predicates(
    columns: Sequence[str], split_point: SplitPoint
) -> tuple[str, str]:
    column, value = columns[0], split_point[0]
    if len(split_point) == 1:
        return (
            f"({column} < {_to_sql_literal(value)} OR {column} IS NULL)",
            f"{column} >= {_to_sql_literal(value)}",
        )
    before, at_or_after = (
        f"{_build_equality_predicate(column, value)} AND {predicate}"
        for predicate in _build_split_predicates(columns[1:], split_point[1:])
    )
    if value is None:
        return f"({before})", f"({column} IS NOT NULL OR {at_or_after})"
    literal = _to_sql_literal(value)
    return (
        f"({column} < {literal} OR {column} IS NULL OR {before})",
        f"({column} > {literal} OR {at_or_after})",
    )


def _locate_in_buckets(
    buckets: list[HistogramBucket], target_ranks: list[int]
) -> dict[int, list[int]]:
    """Map the index of each bucket containing target ranks to their offsets within that bucket."""
    start_ranks = list(accumulate((bucket.rows for bucket in buckets), initial=0))
    offsets_by_bucket = defaultdict(list)
    for rank in target_ranks:
        if (index := bisect_right(start_ranks, rank) - 1) < len(buckets):
            offsets_by_bucket[index].append(rank - start_ranks[index])
    return offsets_by_bucket


def _build_bucket_index_sql(
    column: str, bounds: Sequence[BoundValue], base_index: int = 0
) -> str:
    """Build a binary search CASE expression that counts the ``bounds`` less than or equal to the column value."""
    if not bounds:
        return str(base_index)
    middle = len(bounds) // 2
    lower_sql = _build_bucket_index_sql(column, bounds[:middle], base_index)
    upper_sql = _build_bucket_index_sql(
        column, bounds[middle + 1 :], base_index + middle + 1
    )
    return f"CASE WHEN {column} < {_to_sql_literal(bounds[middle])} THEN {lower_sql} ELSE {upper_sql} END"


def _strip_trailing_nulls(split_point: SplitPoint) -> SplitPoint:
    return (
        _strip_trailing_nulls(split_point[:-1])
        if split_point and split_point[-1] is None
        else split_point
    )


def _nulls_first_key(values: Iterable[BoundValue | None]) -> list[tuple]:
    return [(value is not None, value) for value in values]


def _finite_or_none(value: BoundValue | None) -> BoundValue | None:
    """Clamp infinities and NaN to the finite float range, since SQL has no literals for them. NaN sorts highest."""
    if isinstance(value, float) and not math.isfinite(value):
        return -sys.float_info.max if value < 0 else sys.float_info.max
    return value


def _build_equality_predicate(column: str, value: BoundValue | None) -> str:
    return (
        f"{column} IS NULL" if value is None else f"{column} = {_to_sql_literal(value)}"
    )


def _to_sql_literal(value: BoundValue) -> str:
    """Format a value as a SQL literal, using JDBC escape syntax for dates and timestamps to suit any dialect.

    Strings come from the table, so they are escaped to prevent SQL injection. Backslashes are doubled
    because some databases treat them as escape characters; in the others this only moves a split point.
    """
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value.isoformat()}'}}"
    return str(value)
