"""Set similarity search that finds one match per set without an all-pairs comparison.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, expr, rank

from tallymill.operators.joins import join_lookup
from tallymill.operators.ordering import add_global_row_number
from tallymill.operators.sizing import repartition_by_size
from tallymill.storage.scratch import ScratchTable, materialize, materialize_and_count

INITIAL_SLICE_SETS = 500
_SLICE_GROWTH_FACTOR = 6
_SMALL_SLICES = 2
_TILE_SETS = 50_000
# Sets with up to this many items are stored as one array. Longer sets keep one row per item.
_LIST_ITEMS = 256
_MASK_COLUMNS = [f"mask{word}" for word in range(8)]
_CONTENT_COLUMNS = ["shareable", *_MASK_COLUMNS, "items"]
_SET_COLUMNS = ["size", "owner", "rest", *_CONTENT_COLUMNS]
_PREFIX_COLUMNS = ["item", "in_core"]


def find_similar_sets(
    owner_items_df: DataFrame,
    min_similarity: float,
    min_size: int,
    first_slice_sets: int = INITIAL_SLICE_SETS,
) -> DataFrame:
    """Return ``(owner, size, partner, similarity)`` for each owner with at least ``min_size`` items.

    ``owner_items_df`` must be a materialized table of distinct, non-null ``(owner, item)`` rows.
    Similarity is the Jaccard index. The search is exact: ``partner`` is null only if no match exists.

    Candidates come from prefix filtering. Similar sets share many items, so their rarest shared item
    is in the prefix (the rarest items) of both. Sets are joined only on prefix items, so sharing
    frequent items alone never produces a candidate. Each set is first compared with the smallest set
    for each of its prefix items, which takes linear time and resolves clusters of near-duplicates.
    Unmatched sets are then compared with progressively larger slices of all sets, until they find a
    match or no slices remain.

    Only the first slices, which have a bounded size, are joined on single items. The remaining slices
    are searched in one pass that requires candidates to share two prefix items.
    """
    threshold = Fraction(str(min_similarity))
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")

    sizes_df = (
        owner_items_df.groupBy("owner")
        .agg(expr("count(*) AS size"))
        .filter(f"size >= {min_size}")
    )
    sets_df, set_count = materialize_and_count(sizes_df, "sets")
    encoded_df, row_count = materialize_and_count(
        _encode_items_by_frequency(owner_items_df.join(sets_df, "owner")),
        "numbered-items",
    )
    item_lists_df = materialize(_build_item_lists(encoded_df, row_count), "item-lists")
    long_sets = encoded_df.filter(_can_match_long_set_sql(threshold)).select(
        "owner", "item"
    )

    def index_prefixes(df: DataFrame) -> DataFrame:
        return _build_prefix_index(df, threshold, min_size)

    matches_table = ScratchTable(owner_items_df.sparkSession, "partners")
    pairs_df = _similar_pairs(
        _pair_with_smallest_sets(
            index_prefixes(item_lists_df), item_lists_df, threshold
        ),
        long_sets,
        threshold,
    )
    matches_df = matches_table.save(_select_best_match(_symmetrize_pairs(pairs_df)))
    slice_bounds = _compute_slice_bounds(set_count, first_slice_sets)
    for slice_index in range(len(slice_bounds)):
        if slice_index < _SMALL_SLICES:
            build_df = materialize(
                _select_build_side(
                    index_prefixes(
                        item_lists_df.filter(
                            f"{_slice_index_sql('owner', slice_bounds)} = {slice_index}"
                        )
                    )
                ),
                "slice",
            )
            candidates_df = _select_probe_side(
                index_prefixes(item_lists_df.join(matches_df, "owner", "left_anti"))
            ).join(build_df, _PREFIX_COLUMNS)
            pairs_df = _similar_pairs(candidates_df, long_sets, threshold)
        elif slice_index == _SMALL_SLICES:
            flagged_df = item_lists_df.join(
                matches_df.selectExpr("owner", "false AS seeks"), "owner", "left"
            ).fillna({"seeks": True})
            candidates_df = _pair_on_two_item_prefix(
                index_prefixes(flagged_df), threshold
            )
            pairs_df = _similar_pairs(
                candidates_df,
                long_sets,
                threshold,
                _slice_index_sql("partner", slice_bounds),
            )
        new_pairs_df = pairs_df.filter(
            f"{_slice_index_sql('partner', slice_bounds)} = {slice_index}"
        ).join(matches_df, "owner", "left_anti")
        matches_df = matches_table.save(
            _select_best_match(matches_df.unionByName(_symmetrize_pairs(new_pairs_df)))
        )
    return sets_df.join(matches_df, "owner", "left")


def _min_overlap_sql(size: str, other_size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum overlap that sets of these sizes need to reach the threshold."""
    divisor = threshold.numerator + threshold.denominator
    return f"(({threshold.numerator} * ({size} + {other_size}) + {divisor - 1}) div {divisor})"


def _can_match_long_set_sql(threshold: Fraction) -> str:
    return f"size > {int(_LIST_ITEMS * threshold)}"


def _encode_items_by_frequency(owner_items_df: DataFrame) -> DataFrame:
    """Return ``(owner, size, item)`` for items in multiple sets, encoded as IDs from 1 by ascending frequency."""
    frequencies_df = (
        owner_items_df.groupBy("item")
        .agg(expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    item_ids_df = materialize(
        add_global_row_number(frequencies_df, ["holders", "item"], "number").drop(
            "holders"
        ),
        "item-numbers",
    )
    return owner_items_df.join(item_ids_df, "item").selectExpr(
        "owner", "size", "number AS item"
    )


def _build_item_lists(encoded_df: DataFrame, row_count: int) -> DataFrame:
    """Collect each set's ``items``, rarest first. Long sets get one row per item, with its offset in ``skipped``.

    ``shareable`` counts the items that also occur in another set; the mask columns are a bitmap of those items.
    """
    summary_aggs = [expr("count(*) AS shareable")] + [
        expr(
            f"bit_or(if(item div 64 % {len(_MASK_COLUMNS)} = {word}, shiftleft(1L, int(item % 64)), 0L)) AS {name}"
        )
        for word, name in enumerate(_MASK_COLUMNS)
    ]
    short_sets_df = (
        repartition_by_size(
            encoded_df.filter(f"size <= {_LIST_ITEMS}"), row_count, "owner"
        )
        .groupBy("owner", "size")
        .agg(
            *summary_aggs,
            expr("sort_array(collect_list(item)) AS items"),
            expr("0L AS skipped"),
        )
    )
    ranked_df = add_global_row_number(
        encoded_df.filter(f"size > {_LIST_ITEMS}"), ["owner", "item"], "number"
    )
    long_sets_df = join_lookup(
        ranked_df,
        ranked_df.groupBy("owner").agg(*summary_aggs, expr("min(number) AS first")),
        "owner",
    )
    long_sets_df = long_sets_df.withColumns(
        {"items": array("item"), "skipped": expr("number - first")}
    )
    return short_sets_df.union(long_sets_df.select(short_sets_df.columns))


def _build_prefix_index(
    item_lists_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return one row per prefix item, meaning any item that could be the rarest one shared with a match.

    ``rest`` counts the set's items from this one onward, rarest first. ``in_core`` is true if that is
    enough to match a set of the same size. ``fewest`` is the minimum overlap required for any match.
    """
    min_partner_size_sql = f"greatest({min_size}, size * {threshold.numerator} div {threshold.denominator})"
    return (
        item_lists_df.withColumn(
            "fewest", expr(_min_overlap_sql("size", min_partner_size_sql, threshold))
        )
        .selectExpr("*", "posexplode(items) AS (position, item)")
        .withColumn("rest", expr("shareable - skipped - position"))
        .filter("rest >= fewest")
        .withColumn(
            "in_core", expr(f"rest >= {_min_overlap_sql('size', 'size', threshold)}")
        )
    )


def _select_probe_side(prefix_df: DataFrame) -> DataFrame:
    """Return probe rows keyed so that a join requires ``in_core`` on at least one side.

    This loses no matches, since a pair's rarest shared item is always ``in_core`` for the smaller set.
    """
    return prefix_df.selectExpr(
        "item",
        "explode(if(in_core, array(true, false), array(true))) AS in_core",
        *_SET_COLUMNS,
    )


def _select_build_side(prefix_df: DataFrame) -> DataFrame:
    return prefix_df.selectExpr(
        *_PREFIX_COLUMNS, *(f"{name} AS other_{name}" for name in _SET_COLUMNS)
    )


def _pair_with_smallest_sets(
    prefix_df: DataFrame, item_lists_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set with the smallest set for each prefix item. Content columns are wide, so they are joined last."""
    smallest_sets_df = (
        _select_build_side(prefix_df)
        .groupBy(_PREFIX_COLUMNS)
        .agg(expr("min(struct(other_size, other_owner, other_rest)) AS set"))
    )
    contents_df = item_lists_df.filter("skipped = 0").select("owner", *_CONTENT_COLUMNS)
    return (
        join_lookup(
            _select_probe_side(prefix_df).drop(*_CONTENT_COLUMNS),
            smallest_sets_df.select(*_PREFIX_COLUMNS, "set.*"),
            _PREFIX_COLUMNS,
        )
        .filter(
            f"least(rest, other_rest) >= {_min_overlap_sql('size', 'other_size', threshold)}"
        )
        .join(
            contents_df.toDF(*(f"other_{name}" for name in contents_df.columns)),
            "other_owner",
        )
        .join(contents_df, "owner")
    )


def _pair_on_two_item_prefix(prefix_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each unmatched set (flagged by ``seeks``) with all sets that share two of its prefix items.

    Each set is shuffled once per first item. The receiving task enumerates the second items at offset
    ``step``, so neither item pairs nor candidate pairs are shuffled. Step 0 means no second item and
    covers long sets, as well as sets small enough to match on one shared item.
    """
    step_bounds = {
        "first_step": expr(
            f"if(fewest <= 1 OR {_can_match_long_set_sql(threshold)}, 0L, 1L)"
        ),
        "last_step": expr(
            f"if(size > {_LIST_ITEMS}, 0L, rest - greatest(fewest - 1, 1))"
        ),
    }
    entries_df = prefix_df.withColumns(step_bounds).select(
        "item", "seeks", *step_bounds, *_SET_COLUMNS
    )
    count_exprs = [
        "count_if(seeks) AS seekers",
        "count(*) AS sets",
        "sum(last_step - first_step + 1) AS steps",
    ]
    item_stats_df = materialize(
        entries_df.groupBy("item").agg(*map(expr, count_exprs)), "item-loads"
    )
    step_count = item_stats_df.selectExpr("coalesce(sum(steps), 0)").first()[0]
    tiled_df = _assign_tiles(
        entries_df,
        materialize(item_stats_df.filter(f"sets > {_TILE_SETS}"), "crowded-items"),
    )

    set_struct_sql = f"struct({', '.join(_SET_COLUMNS)})"
    return (
        # Scale up the row estimate because these rows are several times wider than typical rows.
        repartition_by_size(tiled_df, 3 * step_count, "item", "tile")
        .withColumn("step", expr("explode(sequence(first_step, last_step))"))
        .withColumn(
            "second", expr("if(step = 0, 0L, items[int(shareable - rest + step)])")
        )
        .withColumn("rest", expr("rest - greatest(step - 1, 0)"))
        # Group by a hash because it sorts fastest. Collisions only add extra candidates.
        .groupBy(expr("xxhash64(item, tile, second)"), "item", "tile")
        .agg(
            expr(f"collect_list({set_struct_sql}) FILTER (WHERE seeks) AS seekers"),
            expr(f"collect_list({set_struct_sql}) FILTER (WHERE offered) AS others"),
        )
        .selectExpr("others", "inline(seekers)")
        .selectExpr(*_SET_COLUMNS, "explode(others) AS other")
        .selectExpr(
            *_SET_COLUMNS, *(f"other.{name} AS other_{name}" for name in _SET_COLUMNS)
        )
    )


def _assign_tiles(df: DataFrame, hot_items_df: DataFrame) -> DataFrame:
    """Hash each hot item's unmatched sets into grid rows and all its sets into grid columns, one ``tile`` per cell."""
    grid_dimensions = {
        "lines": expr(f"coalesce(ceil(seekers / {_TILE_SETS}), 1)"),
        "columns": expr(f"coalesce(ceil(sets / {_TILE_SETS}), 1)"),
    }
    grid_row = "pmod(xxhash64(owner), lines)"
    grid_column = "pmod(xxhash64(owner), columns)"
    column_tiles = f"sequence({grid_column}, lines * columns - 1, columns)"
    row_tiles = f"sequence({grid_row} * columns, ({grid_row} + 1) * columns - 1)"
    return (
        df.join(hot_items_df, "item", "left")
        .withColumns(grid_dimensions)
        .filter("lines > 0")
        .withColumn(
            "tile",
            expr(
                f"explode(if(seeks, array_union({column_tiles}, {row_tiles}), {column_tiles}))"
            ),
        )
        .withColumn("seeks", expr(f"seeks AND tile div columns = {grid_row}"))
        .selectExpr(*df.columns, "tile", f"tile % columns = {grid_column} AS offered")
    )


def _compute_slice_bounds(set_count: int, first_slice_sets: int) -> list[int]:
    """Return the upper hash bounds that split the sets into geometrically growing slices."""
    bounds = [1]
    while bounds[-1] * _SLICE_GROWTH_FACTOR * first_slice_sets <= set_count:
        bounds.append(bounds[-1] * _SLICE_GROWTH_FACTOR)
    return bounds


def _slice_index_sql(owner_column: str, bounds: list[int]) -> str:
    """Return SQL for a set's zero-based slice index."""
    return " + ".join(
        f"int(pmod(xxhash64({owner_column}), {bounds[-1]}) >= {bound})"
        for bound in bounds
    )


def _similar_pairs(
    meetings: DataFrame,
    long_sets: DataFrame,
    threshold: Fraction,
    turn: str | None = None,
) -> DataFrame:
    """Verify the candidate pairs in ``meetings`` and return ``(owner, partner, similarity)`` for the matches.

    ``turn`` is an optional SQL expression for a pair's search round. An owner's search stops at the
    first round with a match, so its pairs from later rounds may be omitted.
    """
    min_overlap = _min_overlap_sql("size", "other_size", threshold)
    # Each differing mask bit implies at least one item that is in only one of the two sets.
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _MASK_COLUMNS
    )
    array_overlap = f"if(greatest(size, other_size) <= {_LIST_ITEMS}, size(array_intersect(items, other_items)), NULL)"
    candidates_df = (
        meetings.filter(f"least(rest, other_rest) >= {min_overlap}")
        .filter(
            f"shareable + other_shareable - ({hamming_distance}) >= 2 * {min_overlap} AND owner != other_owner"
        )
        .selectExpr(
            "owner",
            "other_owner AS partner",
            "size",
            "other_size",
            f"{array_overlap} AS shared",
        )
        .filter(f"coalesce(shared, size) >= {min_overlap}")
    )
    if turn:
        round_window = Window.partitionBy(
            "owner", expr("if(shared IS NULL, partner, NULL)")
        ).orderBy(expr(turn))
        candidates_df = (
            candidates_df.withColumn("turn", rank().over(round_window))
            .filter("turn = 1")
            .drop("turn")
        )
    candidates_df = materialize(candidates_df.distinct(), "candidates")
    verified_df = candidates_df.filter("shared IS NOT NULL")
    long_pairs_df = candidates_df.filter("shared IS NULL").drop("shared")
    if not long_pairs_df.isEmpty():
        # Compute the overlap of long sets with a row-level join, so no set has to fit in one task.
        long_overlaps_df = (
            long_pairs_df.join(long_sets, "owner")
            .join(long_sets.toDF("partner", "item"), ["partner", "item"], "left_semi")
            .groupBy(long_pairs_df.columns)
            .agg(expr("count(*) AS shared"))
        )
        verified_df = verified_df.unionByName(
            materialize(
                long_overlaps_df.filter(f"shared >= {min_overlap}"), "long-pairs"
            )
        )
    return verified_df.selectExpr(
        "owner", "partner", "shared / (size + other_size - shared) AS similarity"
    )


def _symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr(
        "stack(2, owner, partner, partner, owner) AS (owner, partner)", "similarity"
    )


def _select_best_match(pairs_df: DataFrame) -> DataFrame:
    best_match = expr("max(struct(similarity, partner)) AS best")
    return (
        pairs_df.groupBy("owner")
        .agg(best_match)
        .select("owner", "best.partner", "best.similarity")
    )
