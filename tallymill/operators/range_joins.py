"""Range, as-of and other non-equi joins that avoid a Cartesian product within hot keys."""

import operator
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallymill.functions.structs import expand_struct
from tallymill.operators.joins import (
    JoinKeys,
    find_hot_keys,
    normalize_join_keys,
    skew_join,
)
from tallymill.operators.ordering import add_global_row_number, build_sorted_slices
from tallymill.operators.sizing import repartition_by_size
from tallymill.storage.scratch import checkpoint, materialize

JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")
_JOIN_TYPE_ALIASES = {
    "left_outer": "left",
    "right_outer": "right",
    "outer": "full",
    "full_outer": "full",
    "left_semi": "semi",
    "left_anti": "anti",
}
_SWEEP_ORDER = ["key", "edge", "value", "tie"]
_union = partial(DataFrame.unionByName, allowMissingColumns=True)

Expression = str | Column


@dataclass(frozen=True)
class BandCondition:
    """Join condition requiring ``point`` to be between ``start`` and ``end``, and ``also`` to be true.

    The bounds come from the left row and the point from the right row, or vice versa with
    ``point_on_left``. All three must have the same orderable type. An omitted bound is unbounded,
    whereas a null value matches nothing. ``also`` is a residual predicate that may reference both sides.
    """

    point: Expression
    start: Expression | None = None
    end: Expression | None = None
    also: Expression = "true"
    include_start: bool = True
    include_end: bool = True
    point_on_left: bool = False

    def holds(self) -> Column:
        point = _to_column(self.point)
        predicate = _to_column(self.also)
        if self.end is not None:
            predicate = (
                point <= _to_column(self.end)
                if self.include_end
                else point < _to_column(self.end)
            ) & predicate
        if self.start is not None:
            predicate = (
                point >= _to_column(self.start)
                if self.include_start
                else point > _to_column(self.start)
            ) & predicate
        return predicate

    def has_room(self) -> Column:
        """Return a predicate that is true when the range is neither null nor empty."""
        bounds = [
            _to_column(bound) for bound in (self.start, self.end) if bound is not None
        ]
        if len(bounds) < 2:
            return bounds[0].isNotNull() if bounds else lit(True)
        return (
            bounds[0] <= bounds[1]
            if self.include_start and self.include_end
            else bounds[0] < bounds[1]
        )


@dataclass(frozen=True)
class OverlapCondition:
    """Join condition requiring the left and right intervals to overlap, and ``also`` to be true.

    The start is always inclusive, and the end is inclusive with ``include_end``. An interval that is empty,
    reversed or has a null bound matches nothing, so ``coalesce`` the end of an ongoing interval to a late value.
    """

    left_start: Expression
    left_end: Expression
    right_start: Expression
    right_end: Expression
    also: Expression = "true"
    include_end: bool = True

    def bands(self) -> list[BandCondition]:
        """Return two bands that test if the later start is in the other interval. Equal starts match only the first."""
        left = BandCondition(
            self.right_start,
            self.left_start,
            self.left_end,
            self.also,
            include_end=self.include_end,
        )
        right = BandCondition(
            self.left_start,
            self.right_start,
            self.right_end,
            self.also,
            include_end=self.include_end,
        )
        right_start = when(right.has_room(), _to_column(self.right_start))
        left_start = when(left.has_room(), _to_column(self.left_start))
        return [
            replace(left, point=right_start),
            replace(right, point=left_start, include_start=False, point_on_left=True),
        ]


JoinCondition = BandCondition | OverlapCondition | Expression


@dataclass(frozen=True)
class JoinLayout:
    """Tuning options for partitioning a join. They never affect the result.

    A key is hot if sampling estimates more than ``busy_rows`` rows for it on either side. Below that
    threshold, comparing its rows pairwise is cheaper than sorting them.
    """

    busy_rows: int = 256
    bucket_rows: int = 32
    rows_per_task: int = 20_000
    sample_fraction: float = 0.05


def conditional_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    condition: JoinCondition,
    how: str = "inner",
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Run an inner, left, right, full, semi or anti join on the keys ``on`` and an additional ``condition``.

    The rows match Spark's native join, including duplicates and null keys. A join key with the same name on
    both sides appears once, in its left-side position; all other column names must differ. ``on`` may be
    empty with a :class:`BandCondition` or an :class:`OverlapCondition`, which is joined as two bands.

    Spark compares all row pairs of a key in a single task, so only non-hot keys use the native join.
    For hot keys, the points are sorted into equal-sized buckets and each range is replicated only to
    the buckets it overlaps. A range is therefore compared with less than two buckets' worth of points
    outside it, regardless of its length or the skew of the points. Any other condition must be evaluated
    on all pairs of a key, which are distributed across tasks in tiles. Each side is read up to three
    times, so materialize inputs that are expensive to compute.
    """
    how = normalize_join_type(how)
    keys = normalize_join_keys(on)
    bands = _to_disjoint_bands(condition)
    if not keys and bands[0].start is None and bands[0].end is None:
        raise ValueError(
            "A join needs a key or a band with an end, or it would pair all rows."
        )
    left, right, columns = _add_join_keys(left, right, keys, how)

    if not keys:
        return _bucketed_range_join(left, right, bands, how, layout).select(columns)
    hot_keys, hot_key_count = _find_hot_keys(left, right, layout.busy_rows, layout)
    join_predicate = expr("_left_key = _right_key") & reduce(
        operator.or_, map(BandCondition.holds, bands)
    )
    if not hot_key_count:
        return left.join(right, join_predicate, how).select(columns)
    cold_left, hot_left = _split_by_hot_keys(left, "_left_key", hot_keys)
    cold_right, hot_right = _split_by_hot_keys(right, "_right_key", hot_keys)
    bucketed = _bucketed_range_join(hot_left, hot_right, bands, how, layout)
    return (
        cold_left.join(cold_right, join_predicate, how)
        .select(columns)
        .union(bucketed.select(columns))
    )


def count_matches(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    condition: BandCondition | OverlapCondition,
    output_col: str = "matches",
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Return each left row once, with the number of right rows it would match in :func:`conditional_join`.

    A sweep line avoids generating pairs, so the cost is one sort of both sides even if all rows match. A running
    sum over the sorted events counts the right side's points or active ranges. A left point reads that sum,
    and a left range takes the difference between its bounds. ``also`` is therefore not supported.

    Only keys with more than ``layout.rows_per_task`` rows are summed across tasks. Both sides are counted and
    sampled first so that the task count scales with the input; materialize a right side that is expensive to compute.
    """
    if not isinstance(condition.also, str) or condition.also != BandCondition.also:
        raise ValueError(
            "A condition on both rows cannot be counted without their pairs. Join and group instead."
        )
    left, right, columns = _add_join_keys(left, right, normalize_join_keys(on), "semi")
    left, right = _add_row_ids(left, "left"), right.withColumn(
        "_right_id", expr("bigint(NULL)")
    )

    def build_band_events(band: BandCondition) -> DataFrame:
        sides = (
            (left, right.filter(band.has_room()))
            if band.point_on_left
            else (left.filter(band.has_room()), right)
        )
        # Range starts and ends cancel out in the running sum. Points do not, so a band that sums points sorts last.
        return _build_sweep_events(*sides, band).withColumn(
            "sums_points", lit(not band.point_on_left)
        )

    delta = expr("CASE WHEN side = 'left' THEN 0 WHEN role = 'end' THEN -1 ELSE 1 END")
    events = reduce(
        _union, map(build_band_events, _to_disjoint_bands(condition))
    ).withColumn("step", delta)
    # Each row produces at most three events: a point, a start and an end.
    max_left_events = 3 * left.count()
    max_right_events = 3 * right.count()
    order = ["sums_points", *_SWEEP_ORDER]
    hot_keys, hot_key_count = _find_hot_keys(left, right, layout.rows_per_task, layout)
    cold_events, hot_events = _split_by_hot_keys(events, "key", hot_keys)
    running_window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = repartition_by_size(
        cold_events, max_left_events + max_right_events, "key"
    ).withColumn("level", F.sum("step").over(running_window))
    if hot_key_count:
        hot_totals = add_global_row_number(
            hot_events,
            order,
            "number",
            running_sums={"level": "step"},
            row_count=hot_events.count(),
        )
        totals = _union(totals, hot_totals)
    signed_totals = totals.filter("side = 'left'").selectExpr(
        "id AS _left_id", "if(role = 'start', -level, level) AS level"
    )
    counts = (
        repartition_by_size(signed_totals, max_left_events, "_left_id")
        .groupBy("_left_id")
        .agg(expr("sum(level) AS _matches"))
    )
    with_counts = (
        repartition_by_size(left, max_left_events, "_left_id")
        .join(counts, "_left_id", "left")
        .select(*columns, "_matches")
    )
    return with_counts.withColumn(output_col, expr("coalesce(_matches, 0)")).drop(
        "_matches"
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    left_time: str,
    right_time: str,
    forward: bool = False,
    strict: bool = False,
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its time.

    ``forward`` selects the earliest row at or after that time instead, and ``strict`` excludes equal times.
    Right rows with equal times are ordered by their column values, so the greatest counts as the latest. Null
    keys and times match nothing. Column names are handled as in :func:`conditional_join`.

    No pairs are generated: both sides are sorted together and scanned once. A key with more than
    ``layout.rows_per_task`` rows is split into slices, each seeded with the nearest row from the preceding slices.
    """
    left, right, columns = _add_join_keys(left, right, normalize_join_keys(on), "left")
    time = col(f"`{right_time}`").alias("time")
    nearest = F.min if forward else F.max
    left_rows = left.select(
        col("_left_key").alias("key"),
        col(f"`{left_time}`").alias("time"),
        struct("*").alias("own"),
    )
    right_rows = right.filter(time.isNotNull() & isnotnull("_right_key")).select(
        col("_right_key").alias("key"),
        time,
        struct(time, struct("*").alias("row")).alias("offer"),
    )
    time_order = desc_nulls_first("time") if forward else asc_nulls_first("time")
    order = [time_order, isnull("own") if strict else isnull("offer")]

    combined = _union(left_rows, right_rows)
    partition_cols = ["key"]
    hot_keys, hot_key_count = _find_hot_keys(left, right, layout.rows_per_task, layout)
    if hot_key_count:
        cold_rows, hot_rows = _split_by_hot_keys(combined, "key", hot_keys)
        sliced = build_sorted_slices(hot_rows, ["key", *order])
        partition_cols = ["key", "_slice"]
        preceding_slices = (
            Window.partitionBy("key")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_rows = (
            sliced.groupBy(partition_cols)
            .agg(nearest("offer").alias("offer"))
            .withColumn("offer", nearest("offer").over(preceding_slices))
            .withColumn("time", col("offer.time"))
        )
        combined = reduce(_union, [cold_rows, sliced, seed_rows])
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = combined.select(
        "own", nearest("offer").over(running_window).alias("offer")
    ).filter("own IS NOT NULL")
    return joined.select("own.*", "offer.row.*").select(columns)


def normalize_join_type(how: str) -> str:
    """Resolve ``how`` to its canonical name in ``JOIN_TYPES``."""
    join_type = _JOIN_TYPE_ALIASES.get(how, how)
    if join_type not in JOIN_TYPES:
        raise ValueError(f"Unknown join type: {how}")
    return join_type


def _to_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def _to_disjoint_bands(condition: JoinCondition) -> list[BandCondition]:
    """Rewrite the condition as a disjunction of bands, of which a row pair matches at most one."""
    if isinstance(condition, OverlapCondition):
        return condition.bands()
    return [
        (
            condition
            if isinstance(condition, BandCondition)
            else BandCondition("0", also=condition)
        )
    ]


def _add_join_keys(
    left: DataFrame, right: DataFrame, keys: dict[str, str], how: str
) -> tuple[DataFrame, DataFrame, list]:
    """Return both sides with a single join key column (null if any part is null), plus the output columns."""
    shared_key_aliases = {
        name: f"_shared_{i}" for i, name in enumerate(keys) if name == keys[name]
    }
    right_cols = [name for name in right.columns if name not in shared_key_aliases]
    if duplicate_cols := sorted(
        {name.lower() for name in right_cols} & {name.lower() for name in left.columns}
    ):
        raise ValueError(
            f"Both sides have the columns {', '.join(duplicate_cols)}. Rename them on one side."
        )
    columns = {
        name: col(f"`{name}`")
        for name in left.columns + ([] if how in ("semi", "anti") else right_cols)
    }
    if how in ("right", "full"):
        columns |= {
            name: coalesce(columns[name], alias).alias(name)
            for name, alias in shared_key_aliases.items()
        }

    def add_key(df: DataFrame, key_cols: list[str], side: str) -> DataFrame:
        parts = [
            col(f"`{name}`").alias(f"part{i}") for i, name in enumerate(key_cols)
        ] or [lit(0)]
        all_not_null = reduce(lambda acc, x: acc & x, map(isnotnull, parts))
        key = parts[0] if len(parts) == 1 else when(all_not_null, struct(parts))
        # Prevent constant folding of a literal key, which would leave the join without an equi-join key.
        return df.select("*", expand_struct(struct(key.alias(f"_{side}_key"))))

    keyed_right = add_key(right, list(keys.values()), "right").withColumnsRenamed(
        shared_key_aliases
    )
    return add_key(left, list(keys), "left"), keyed_right, list(columns.values())


def _find_hot_keys(
    left: DataFrame, right: DataFrame, row_threshold: int, layout: JoinLayout
) -> tuple[DataFrame, int]:
    hot_keys, count = find_hot_keys(
        left.select("_left_key"),
        right.select("_right_key"),
        row_threshold,
        layout.sample_fraction,
    )
    return hot_keys.select(hot_keys[0].alias("_busy_key")), count


def _split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into cold-key rows and hot-key rows. Null can also be a hot key."""
    is_hot = expr(f"{key} <=> _busy_key")
    return df.join(hot_keys, is_hot, "anti"), df.join(hot_keys, is_hot, "semi")


def _add_row_ids(df: DataFrame, side: str) -> DataFrame:
    return checkpoint(df.withColumn(f"_{side}_id", monotonically_increasing_id()))


def _bucketed_range_join(
    left: DataFrame,
    right: DataFrame,
    bands: list[BandCondition],
    how: str,
    layout: JoinLayout,
) -> DataFrame:
    """Join by bucket. Ranges are replicated across buckets, so row ids are used to find unmatched rows."""
    left, right = _add_row_ids(left, "left"), _add_row_ids(right, "right")
    if how in ("semi", "anti"):
        matched_ids = _BucketAssignment(left, right, bands[0], layout).partnered()
        for band in bands[1:]:
            matched_ids = materialize(matched_ids, "partnered")
            unmatched_left = left.join(matched_ids, "_left_id", "anti")
            matched_ids = matched_ids.union(
                _BucketAssignment(unmatched_left, right, band, layout).partnered()
            )
        return left.join(matched_ids, "_left_id", how)
    matched = reduce(
        _union, (_BucketAssignment(left, right, band, layout).pairs() for band in bands)
    )
    if how == "inner":
        return matched
    matched = materialize(matched, "matched")
    unmatched = [
        df.join(matched.select(f"_{side}_id").distinct(), f"_{side}_id", "anti")
        for side, df in (("left", left), ("right", right))
        if how in (side, "full")
    ]
    return reduce(_union, unmatched, matched)


class _BucketAssignment:
    """Both sides of a join, with the bucket range that each row covers for one band."""

    def __init__(
        self, left: DataFrame, right: DataFrame, band: BandCondition, layout: JoinLayout
    ):
        self._left = left
        self._right = right
        self._band = band
        self._layout = layout
        bucket_ranges = materialize(
            _compute_bucket_ranges(left, right, band, layout), "buckets-reached"
        )
        self._left_reach, self._right_reach = (
            bucket_ranges.filter(f"side = '{side}'").selectExpr(
                f"id AS _{side}_id", "_first", "_last"
            )
            for side in ("left", "right")
        )

    def pairs(self) -> DataFrame:
        return self._pairs(self._left_reach)

    def partnered(self) -> DataFrame:
        """Return the matched left ids. One match suffices, so later buckets are probed only if the first two have none."""
        early_matches = (
            self._pairs(self._left_reach, last="least(_last, _first + 1)")
            .select("_left_id")
            .distinct()
        )
        early_matches = materialize(early_matches, "partnered")
        remaining = self._left_reach.filter("_last > _first + 1").join(
            early_matches, "_left_id", "anti"
        )
        return early_matches.union(
            self._pairs(remaining, first="_first + 2").select("_left_id").distinct()
        )

    def _pairs(
        self, left_ranges: DataFrame, first: str = "_first", last: str = "_last"
    ) -> DataFrame:
        exploded_sides = [
            df.withColumn("_bucket", expr(f"explode(sequence({bucket_bounds}))")).drop(
                "_first", "_last"
            )
            for df, bucket_bounds in (
                (self._left.join(left_ranges, "_left_id"), f"{first}, {last}"),
                (self._right.join(self._right_reach, "_right_id"), "_first, _last"),
            )
        ]
        candidates = skew_join(
            *exploded_sides,
            "_bucket",
            "inner",
            self._layout.rows_per_task,
            self._layout.sample_fraction,
        )
        return candidates.filter(expr("_left_key = _right_key") & self._band.holds())


def _build_sweep_events(
    left: DataFrame, right: DataFrame, band: BandCondition
) -> DataFrame:
    """Emit one event per point, start and end. ``_SWEEP_ORDER`` sorts a point between the bounds that contain it."""
    sides = {"left": left, "right": right}
    point_side, range_side = (
        ("left", "right") if band.point_on_left else ("right", "left")
    )

    def build_events(
        side: str,
        role: str,
        value: Expression | None,
        tiebreaker: int,
        unbounded_edge: int = 0,
    ) -> DataFrame:
        position = (
            {"edge": lit(unbounded_edge)}
            if value is None
            else {"edge": lit(0), "value": _to_column(value)}
        )
        columns = {"key": col(f"_{side}_key"), "id": col(f"_{side}_id"), **position}
        columns |= {
            "tie": lit(tiebreaker),
            "side": lit(side),
            "role": lit(role),
            "point": lit(int(role == "point")),
        }
        return sides[side].select(
            *(column.alias(name) for name, column in columns.items())
        )

    return reduce(
        _union,
        [
            build_events(point_side, "point", band.point, 0),
            build_events(
                range_side,
                "start",
                band.start,
                -1 if band.include_start else 1,
                unbounded_edge=-1,
            ),
            build_events(
                range_side,
                "end",
                band.end,
                1 if band.include_end else -1,
                unbounded_edge=1,
            ),
        ],
    ).filter("key IS NOT NULL AND (edge != 0 OR value IS NOT NULL)")


def _compute_bucket_ranges(
    left: DataFrame, right: DataFrame, band: BandCondition, layout: JoinLayout
) -> DataFrame:
    """Return ``(side, id, _first, _last)`` for each point, and for each range containing a point with the same key.

    Points and bounds are sorted together. A running count of points gives the rank of each point and
    the ranks covered by each range.
    """
    ranked = add_global_row_number(
        _build_sweep_events(left, right, band),
        _SWEEP_ORDER,
        "number",
        running_sums={"points": "point"},
    )
    # With no bounds, every range covers all buckets of its key, so small buckets would only add replication.
    bucket_size = (
        layout.bucket_rows
        if band.start is not None or band.end is not None
        else layout.bucket_rows**2
    )
    return (
        ranked.groupBy("side", "id")
        .agg(
            expr("min(points - point) FILTER (WHERE role != 'end') AS lowest"),
            expr("min(points - 1) FILTER (WHERE role != 'start') AS highest"),
        )
        .filter("lowest <= highest")
        .selectExpr(
            "side",
            "id",
            f"lowest div {bucket_size} AS _first",
            f"highest div {bucket_size} AS _last",
        )
    )
