"""Minimum-cost repair of conversations with missing, blank, duplicate, truncated or mislabelled turns.

Spark detects the defects and rebuilds the turns. The parser receives one terminal per row, never the text.
"""

import hashlib
import itertools
import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    expr,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.llm import repair_grammar as grammar
from tallymill.llm.repair_grammar import EditCosts
from tallymill.llm.workers import prepare_workers, sanitize_text
from tallymill.operators.joins import join_nullable_keys
from tallymill.operators.ordering import add_global_row_number
from tallymill.storage.scratch import materialize, materialize_and_count

ROWS_PER_PART = 512
COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = [".", "!", "?"]
_REPAIR_TYPE = "cost bigint, audit string, steps array<struct<row: int, role: string, edit: string>>"
_STEP_ARROW_TYPE = pa.struct(
    {"row": pa.int32(), "role": pa.string(), "edit": pa.string()}
)
_REPAIR_ARROW_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_ARROW_TYPE)}
)


def repair_structure(
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: EditCosts = EditCosts(),
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Repair the turn structure of each conversation at minimum edit cost.

    Returns ``(key, part, whole, gaps, blank, duplicate, truncated, illegal, cost, audit, messages)``.

    Each row is counted under its first matching defect: ``blank`` if it contains only whitespace,
    ``duplicate`` if the same role and text appeared earlier, or ``truncated`` if it lacks a sentence
    terminator at the end. ``gaps`` counts missing turn numbers (null on 64-bit overflow), and
    ``illegal`` counts invalid role transitions between adjacent rows.

    ``audit`` is the minimum-cost edit sequence, with ties broken in ASCII order: Keep, Rerole, Delete
    (required for blank and duplicate rows) and Insert (an empty turn). ``messages`` holds the repaired
    turns, each with its original ``turn`` number, ``role``, ``text`` and ``edit``.

    A conversation of up to ``part_rows`` rows is returned as one row with ``whole`` set. A longer one is
    split into parts of ``part_rows`` rows or the square root of its length, whichever is larger. Summing
    the parts' counts and concatenating their audits and messages gives exactly the unsplit result.
    Each part's texts must fit in a task's memory.

    Rows are sorted by the integer column ``order`` (nulls first), then by role and text. Repeated rows
    count as duplicates. A null text or role is treated as empty, and roles are classified by their first
    letter only. Null keys form one conversation, other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(turns.sparkSession)
    rows = turns.select(
        col(key).alias("key"),
        col(order).cast("bigint").alias("turn"),
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    long_keys, long_count = materialize_and_count(
        rows.groupBy("key").count().where(f"count > {part_rows}"), "long-chats"
    )

    duplicate_window = Window.partitionBy("key", "role", "text").orderBy("turn")
    short_rows = join_nullable_keys(rows, long_keys, ["key"], "left_anti").repartition(
        "key"
    )
    parts = _collect_turns(
        short_rows.withColumn("seen", row_number().over(duplicate_window) > 1), "key"
    ).selectExpr(
        "*",
        "0L AS part",
        "true AS whole",
        "int(NULL) AS goal",
        "bigint(NULL) AS turn_before",
        "'' AS initial_before",
    )
    if long_count:
        parts = parts.unionByName(
            _split_long_conversations(
                join_nullable_keys(rows, long_keys, ["key"], "left_semi"),
                costs,
                part_rows,
            )
        )

    def repair_batch(terminals: pa.Array, goals: pa.Array) -> pa.Array:
        parser = grammar.shared_parser(costs)
        return pa.array(
            map(partial(_repair, parser), terminals.to_pylist(), goals.to_pylist()),
            _REPAIR_ARROW_TYPE,
        )

    repaired = parts.withColumns(
        {
            "repair": arrow_udf(repair_batch, _REPAIR_TYPE)("terminals", "goal"),
            "turns": expr(
                "array_distinct(array_compact(array_prepend(said.turn, turn_before)))"
            ),
        }
    )
    invalid_pair_pattern = f"(?=..)(?!{'|'.join(grammar.VALID_ROLE_PAIRS)})."
    message_sql = """struct(said[step.row].turn AS turn, coalesce(step.role, said[step.row].role) AS role,
                        coalesce(said[step.row].text, '') AS text, step.edit AS edit)"""
    return repaired.selectExpr(
        f"key AS `{key}`",
        "part",
        "whole",
        "if(size(turns) = 0, 0, try_subtract(array_max(turns), array_min(turns)) - (size(turns) - 1)) AS gaps",
        *("blank", "duplicate", "truncated"),
        f"bigint(regexp_count(initial_before || concat_ws('', said.initial), '{invalid_pair_pattern}')) AS illegal",
        *("repair.cost", "repair.audit"),
        f"transform(repair.steps, step -> {message_sql}) AS messages",
    )


def explode_repaired_turns(parts: DataFrame, key: str = "conv_id") -> DataFrame:
    """Explode the messages from :func:`repair_structure` into rows; ``part`` and ``position`` give their order."""
    messages = parts.select(
        key, "part", posexplode("messages").alias("position", "message")
    )
    return messages.select(key, "part", "position", "message.*")


def summarize_repairs(
    parts: DataFrame, expected: DataFrame | None = None, key: str = "conv_id"
) -> DataFrame:
    """Return one row per conversation with its counts, ``audit`` and ``repaired_sha256``.

    ``repaired_sha256`` is the digest of the messages formatted as ``role:text`` and joined by newlines.
    Keys in ``expected`` that have no rows get zero counts, an empty audit and the digest of the empty string.

    Per-part digests cannot be combined, so the parts of a long conversation are streamed through a
    single task, which buffers only the audit.
    """
    lines = expr(
        "transform(messages, message -> concat(message.role, ':', message.text))"
    ).alias("lines")
    keyed_parts = parts.select(
        col(key).alias("key"), "part", "whole", *COUNT_COLUMNS, "audit", lines
    )
    digest = sha2(concat_ws("\n", "lines"), 256).alias("repaired_sha256")
    summary = keyed_parts.where("whole").select("key", *COUNT_COLUMNS, "audit", digest)

    schema = summary.schema.toNullable()
    sorted_parts = (
        keyed_parts.where("NOT whole")
        .repartition("key")
        .sortWithinPartitions("key", "part")
    )
    summary = summary.union(
        sorted_parts.mapInArrow(
            partial(_merge_parts, schema=to_arrow_schema(schema)), schema
        )
    )
    if expected is not None:
        missing_keys = expected.select(col(key).alias("key")).distinct()
        missing_keys = join_nullable_keys(
            missing_keys,
            keyed_parts.where("part = 0").select("key"),
            ["key"],
            "left_anti",
        )
        summary = summary.union(
            missing_keys.selectExpr(
                "key", *["0L"] * len(COUNT_COLUMNS), "''", "sha2('', 256)"
            )
        )
    return summary.withColumnRenamed("key", key)


def _collect_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each group into its sorted turns (``said``), their ``terminals`` and a count per defect type."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    defect = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_char.isin(_SENTENCE_TERMINATORS), "truncated")
    )
    role_initial = expr(
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{grammar.OTHER_ROLE}')"
    )
    terminal_sql = f"if(fault IS NULL, initial, if(fault = 'truncated', upper(initial), '{grammar.MUST_GO}')) AS terminal"
    return (
        rows.withColumns({"fault": defect, "initial": role_initial})
        .groupBy(*keys)
        .agg(
            expr(
                f"sort_array(collect_list(struct(turn, role, text, seen, initial, {terminal_sql}))) AS said"
            ),
            *(
                count_if(col("fault") == name).alias(name)
                for name in ("blank", "duplicate", "truncated")
            ),
        )
        .withColumn("terminals", concat_ws("", "said.terminal"))
    )


def _split_long_conversations(
    rows: DataFrame, costs: EditCosts, part_rows: int
) -> DataFrame:
    """Split long conversations into parts.

    Each part carries the previous part's last turn number and role initial, and the goal nonterminal
    it must derive.
    """
    numbered = add_global_row_number(rows, ["key", "turn", "role", "text"], "number")
    first_occurrences = numbered.groupBy("key", "role", sha2("text", 256)).agg(
        F.min("number").alias("number")
    )
    row_ranges = numbered.groupBy("key").agg(
        F.min("number").alias("first"), count("*").alias("count")
    )
    part_size_sql = f"greatest({part_rows}, ceil(sqrt(count)))"
    rows_with_part = (
        join_nullable_keys(numbered, row_ranges, ["key"])
        .join(first_occurrences.selectExpr("number", "false AS seen"), "number", "left")
        .selectExpr(
            "key",
            "turn",
            "role",
            "text",
            "coalesce(seen, true) AS seen",
            "first",
            "count",
            "number",
        )
        .selectExpr(
            "*",
            f"(number - first) div {part_size_sql} AS part",
            f"(count - 1) div {part_size_sql} AS last_part",
        )
    )
    parts = materialize(
        _collect_turns(rows_with_part, "key", "part", "last_part"), "chat-parts"
    )

    def build_compact_cells(terminals: pa.Array, is_last: pa.Array) -> pa.Array:
        cells = map(grammar.shared_parser(costs).parse, terminals.to_pylist())
        return pa.array(
            map(json.dumps, map(grammar.abridged, cells, is_last.to_pylist())),
            pa.string(),
        )

    def assign_goals(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        cells = [json.loads(cell) for cell in group["cell"].to_pylist()]
        _, _, goals = grammar.min_cost_entry(grammar.merge_spans(cells))
        return group.drop_columns(["goal"]).append_column(
            "goal", pa.array(map(int, goals), pa.int32())
        )

    part_summaries = parts.select(
        "key",
        "part",
        arrow_udf(build_compact_cells, "string")(
            "terminals", expr("part = last_part")
        ).alias("cell"),
        *(_last_of_previous_part(name) for name in ("turn", "initial")),
        expr("int(NULL) AS goal"),
    )
    part_goals = (
        part_summaries.groupBy("key")
        .applyInArrow(assign_goals, part_summaries.schema)
        .drop("cell")
        .fillna("", ["initial_before"])
    )
    return join_nullable_keys(
        parts.drop("last_part"), part_goals, ["key", "part"]
    ).withColumn("whole", lit(False))


def _last_of_previous_part(field_name: str) -> Column:
    part_window = Window.partitionBy("key").orderBy("part")
    return (
        lag(element_at(col("said")[field_name], -1))
        .over(part_window)
        .alias(f"{field_name}_before")
    )


def _repair(
    parser: grammar.RepairParser, terminals: str, goal: int | None
) -> tuple[int, str, list[tuple]]:
    """Return the cost, the audit and one ``(row, role, edit)`` step per output message.

    ``row`` is None for inserted turns, and ``role`` is None if it is unchanged.
    """
    goals = grammar.START_SYMBOLS if goal is None else [grammar.NONTERMINALS[goal]]
    cost, audit, initials = grammar.min_cost_entry(parser.parse(terminals), goals)
    row_indices = itertools.count()
    edits = [
        (None if edit == "I" else next(row_indices), initial, edit)
        for edit, initial in zip(audit, initials)
    ]
    steps = [
        (row, None if edit == "K" else grammar.ROLES[role], edit)
        for row, role, edit in edits
        if edit != "D"
    ]
    return cost, audit, steps


def _merge_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for key, conversation_parts in itertools.groupby(parts, lambda part: part["key"]):
        totals = dict.fromkeys(COUNT_COLUMNS, 0)
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for part in conversation_parts:
            for name, total in totals.items():
                fits_int64 = (
                    None not in (total, part[name]) and total + part[name] < 2**63
                )
                totals[name] = total + part[name] if fits_int64 else None
            audits.append(part["audit"])
            for line in part["lines"]:
                digest.update(separator + line.encode())
                separator = b"\n"
        summary = {
            "key": key,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([summary], schema)
