"""Repair invalid role sequences in conversations and render them with a chat template.

A state machine defines the allowed role transitions. Dynamic programming finds the minimum-cost
edits that make a conversation valid: merging a turn into the previous message, relabeling its role,
or inserting empty messages. Text is never dropped or reordered, and special tokens are escaped so
that message content cannot inject a turn.
"""

import functools
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.workers import prepare_workers, sanitize_text
from tallymill.operators.joins import join_nullable_keys
from tallymill.operators.ordering import add_global_row_number
from tallymill.storage.scratch import materialize_and_count

# The state is the role of the last message. A conversation must end with an assistant message.
ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL, START = STATES = range(5)
UNKNOWN_ROLE = len(ROLES)
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
# Alternative role names found in chat logs.
ROLE_ALIASES = {
    "developer": SYSTEM,
    "human": USER,
    "ai": ASSISTANT,
    "bot": ASSISTANT,
    "gpt": ASSISTANT,
    "function": TOOL,
}

TURNS_PER_PART = 128
_RENDERED_SCHEMA = (
    "part bigint, turns int, repair_cost bigint, actions array<string>, insertions int, roles array<string>, "
    "text string, assistant_spans array<struct<start: bigint, end: bigint>>, escapes int"
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation.

    Relabeling costs the most because it attributes text to a different speaker. ``name`` is the cost
    of assigning a role to a turn whose role is unknown.
    """

    merge: int = 2
    insert: int = 4
    relabel: int = 7
    name: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Format used to render messages.

    Its special tokens are the part of ``opening`` before the role, ``closing`` and the ``reserved``
    tokens, each stripped of surrounding whitespace.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def escape(self, texts: Sequence[str]) -> tuple[str, int]:
        """Join the texts and HTML-escape each special token's first character. Return the text and escape count."""
        return self._markers.subn(
            lambda match: f"&#{ord(match[0])};", self.between_merged.join(texts)
        )

    @functools.cached_property
    def _markers(self) -> re.Pattern:
        special_tokens = (
            token.strip()
            for token in (
                self.opening.partition("{role}")[0],
                self.closing,
                *self.reserved,
            )
        )
        return re.compile(
            f"(?={'|'.join(map(re.escape, filter(None, special_tokens))) or '(?!)'})."
        )


class RepairStep(NamedTuple):
    """Repair for one turn: the empty messages inserted before it, its final role, and any merge or relabel."""

    cost: int
    role: int
    inserted: tuple[int, ...]
    merged: bool
    relabelled: bool

    @property
    def action(self) -> str:
        return (
            "+".join(["relabel"] * self.relabelled + ["merge"] * self.merged) or "keep"
        )


def format_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation and ``part``, with its repaired and rendered ``text``.

    ``actions`` lists the repair applied to each turn, ``roles`` lists the roles of the messages started
    in the part, and ``assistant_spans`` gives the code point ranges to train on. Special tokens inside
    a text are escaped (``<|im_end|>`` becomes ``&#60;|im_end|>``) and counted in ``escapes``.

    A conversation of up to ``part_turns`` turns has a single part, numbered 0. Longer ones are split
    into parts of ``max(part_turns, ceil(sqrt(length)))`` turns. The repair is still globally optimal,
    and concatenating the texts of the parts gives the full transcript.

    Turns are sorted by ``order`` with nulls last, then by role and text. Duplicate rows are separate
    turns. Roles are trimmed and case-insensitive; a null or unknown role is assigned the lowest-cost
    one. Null text is treated as empty, and null keys are grouped into one conversation. Other columns
    are ignored, empty input gives empty output, and each part's texts must fit in a task's memory.
    """
    prepare_workers(turns.sparkSession)
    turn_struct = struct(
        isnull(order).alias("last"),
        col(order).alias("order"),
        _encode_role(role),
        sanitize_text(text).alias("text"),
    )
    keyed_turns = turns.select(col(key).alias("key"), turn_struct.alias("said"))
    long_conversations, long_count = materialize_and_count(
        keyed_turns.groupBy("key").count().where(col("count") > part_turns),
        "long-chats",
    )
    sorted_turns = sort_array(collect_list("said")).alias("said")

    parts = (
        join_nullable_keys(keyed_turns, long_conversations, ["key"], "left_anti")
        .groupBy("key")
        .agg(sorted_turns)
        .selectExpr(
            "key",
            "0L AS part",
            "said",
            f"{START} AS entry",
            "CAST(NULL AS int) AS exit",
        )
    )
    if long_count:
        split_turns = _split_into_parts(
            join_nullable_keys(keyed_turns, long_conversations, ["key"], "left_semi"),
            part_turns,
        )
        long_parts = split_turns.groupBy("key", "part").agg(sorted_turns)
        parts = parts.unionByName(
            join_nullable_keys(
                long_parts,
                _compute_boundary_states(split_turns, costs),
                ["key", "part"],
            )
        )

    schema = StructType(
        [keyed_turns.schema["key"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    render = functools.partial(
        _render_parts, costs=costs, template=template, schema=to_arrow_schema(schema)
    )
    flattened_parts = parts.selectExpr(
        "key", "part", "said.role AS roles", "said.text AS texts", "entry", "exit"
    )
    return flattened_parts.mapInArrow(render, schema).withColumnRenamed("key", key)


@functools.lru_cache(maxsize=10_000)
def cheapest_repairs(
    roles: tuple[int, ...], entry: int, costs: RepairCosts
) -> dict[int, tuple[int, tuple[RepairStep, ...]]]:
    """Return the minimum cost and its repair steps for each final state reachable from ``entry``."""
    total_costs, backpointers = {entry: 0}, []
    for observed in roles:
        best_by_state: dict[int, tuple[int, int, RepairStep]] = {}
        for state, total in total_costs.items():
            for step in _candidate_steps(state, observed, costs):
                if (
                    step.role not in best_by_state
                    or total + step.cost < best_by_state[step.role][0]
                ):
                    best_by_state[step.role] = (total + step.cost, state, step)
        total_costs = {state: best[0] for state, best in best_by_state.items()}
        backpointers.append(best_by_state)

    def backtrack(state: int) -> tuple[RepairStep, ...]:
        steps = []
        for best_by_state in reversed(backpointers):
            _, state, step = best_by_state[state]
            steps.append(step)
        return tuple(reversed(steps))

    return {state: (total, backtrack(state)) for state, total in total_costs.items()}


@functools.cache
def _candidate_steps(state: int, observed: int, costs: RepairCosts) -> list[RepairStep]:
    """Return a turn's lowest-cost repair step for each role reachable from ``state``."""
    steps = []
    for role in range(len(ROLES)):
        relabel_cost = (
            0
            if role == observed
            else costs.name if observed == UNKNOWN_ROLE else costs.relabel
        )
        candidates = [
            RepairStep(relabel_cost + costs.merge, role, (), True, role != observed)
        ] * (role == state)
        if path := _shortest_role_path(state, role):
            candidates.append(
                RepairStep(
                    relabel_cost + costs.insert * (len(path) - 1),
                    role,
                    path[:-1],
                    False,
                    role != observed,
                )
            )
        steps += sorted(candidates, key=lambda step: step.cost)[:1]
    return steps


@functools.cache
def _shortest_role_path(state: int, role: int) -> tuple[int, ...]:
    """Return the shortest role sequence from ``state`` to a new ``role`` message, or ``()`` if unreachable."""
    paths = [(next_role,) for next_role in ALLOWED_TRANSITIONS[state]]
    for path in paths:
        if path[-1] == role:
            return path
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return ()


def _closing_roles(state: int) -> tuple[int, ...]:
    return () if state == ASSISTANT else _shortest_role_path(state, ASSISTANT)


def _best_final_state(total_costs: dict[int, int], costs: RepairCosts) -> int:
    return min(
        total_costs,
        key=lambda state: total_costs[state]
        + costs.insert * len(_closing_roles(state)),
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    costs: RepairCosts,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {
                "key": key,
                "part": part,
                **_render_part(tuple(roles), texts, entry, exit, costs, template),
            }
            for key, part, roles, texts, entry, exit in zip(
                *(column.to_pylist() for column in batch.columns)
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _render_part(
    roles: tuple[int, ...],
    texts: Sequence[str],
    entry: int,
    exit: int | None,
    costs: RepairCosts,
    template: ChatTemplate,
) -> dict:
    """Repair and render one part, leaving its last message open unless it is the final part (``exit`` is None)."""
    repairs = cheapest_repairs(roles, entry, costs)
    is_last = exit is None
    if is_last:
        exit = _best_final_state(
            {state: total for state, (total, _) in repairs.items()}, costs
        )
    cost, steps = repairs[exit]
    fragments, message_roles, spans, offset, state = [], [], [], 0, entry

    def write(fragment: str, is_assistant: bool = False) -> None:
        nonlocal offset
        if is_assistant and spans and spans[-1]["end"] == offset:
            spans[-1]["end"] += len(fragment)
        elif is_assistant and fragment:
            spans.append({"start": offset, "end": offset + len(fragment)})
        fragments.append(fragment)
        offset += len(fragment)

    def close_and_insert(inserted_roles: tuple[int, ...]) -> None:
        if state != START:
            write(template.closing, state == ASSISTANT)
        for role in inserted_roles:
            write(template.opening.format(role=ROLES[role]) + template.closing)
        message_roles.extend(inserted_roles)

    total_escapes, message_starts = 0, [
        index for index, step in enumerate(steps) if not index or not step.merged
    ]
    for start, end in zip(message_starts, [*message_starts[1:], None]):
        step, (text, escape_count) = steps[start], template.escape(texts[start:end])
        total_escapes += escape_count
        if step.merged:
            write(template.between_merged, state == ASSISTANT)
        else:
            close_and_insert(step.inserted)
            write(template.opening.format(role=ROLES[step.role]))
            message_roles.append(step.role)
        state = step.role
        write(text, state == ASSISTANT)
    closing_roles = _closing_roles(exit) if is_last else ()
    if is_last:
        close_and_insert(closing_roles)
    return {
        "turns": len(steps),
        "repair_cost": cost + costs.insert * len(closing_roles),
        "actions": [step.action for step in steps],
        "insertions": sum(len(step.inserted) for step in steps) + len(closing_roles),
        "roles": [ROLES[role] for role in message_roles],
        "text": "".join(fragments),
        "assistant_spans": spans,
        "escapes": total_escapes,
    }


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    numbered_turns = add_global_row_number(turns, ["key", "said"], "number")
    row_ranges = numbered_turns.groupBy("key").agg(
        F.min("number").alias("first"), count("*").alias("count")
    )
    return join_nullable_keys(numbered_turns, row_ranges, ["key"]).selectExpr(
        "key",
        "said",
        f"(number - first) DIV greatest({part_turns}, ceil(sqrt(count))) AS part",
    )


def _compute_boundary_states(split_turns: DataFrame, costs: RepairCosts) -> DataFrame:
    """Return the optimal ``(key, part, entry, exit)`` rows, computed from each part's state-to-state cost matrix."""

    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        repair_tables = (
            [cheapest_repairs(tuple(part_roles), entry, costs) for entry in STATES]
            for part_roles in roles.to_pylist()
        )
        matrices = [
            [[repairs.get(end, (math.inf,))[0] for end in STATES] for repairs in table]
            for table in repair_tables
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def find_min_cost_path(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        total_costs, backpointers = {START: 0}, []
        for matrix in parts["transfers"].to_pylist():
            best_by_state = {
                end: min(
                    (total + matrix[state][end], state)
                    for state, total in total_costs.items()
                )
                for end in STATES
            }
            total_costs = {
                end: total
                for end, (total, _) in best_by_state.items()
                if total < math.inf
            }
            backpointers.append(best_by_state)
        states = [_best_final_state(total_costs, costs)]
        for best_by_state in reversed(backpointers):
            states.append(best_by_state[states[-1]][1])
        entry_states = states[:0:-1]
        boundary_columns = {
            "entry": pa.array(entry_states, pa.int32()),
            "exit": pa.array([*entry_states[1:], None], pa.int32()),
        }
        return pa.table(
            {"key": parts["key"], "part": parts["part"], **boundary_columns}
        )

    roles = sort_array(collect_list(col("said").dropFields("text")))["role"]
    roles_by_part = split_turns.groupBy("key", "part").agg(roles.alias("roles"))
    return (
        roles_by_part.select(
            "key",
            "part",
            arrow_udf(compute_cost_matrices, "array<array<double>>")("roles").alias(
                "transfers"
            ),
        )
        .groupBy("key")
        .applyInArrow(
            find_min_cost_path,
            f"key {split_turns.schema['key'].dataType.simpleString()}, part bigint, entry int, exit int",
        )
    )


def _encode_role(role: str) -> Column:
    role_ids = {name: role_id for role_id, name in enumerate(ROLES)} | ROLE_ALIASES
    role_map = create_map(*(lit(item) for pair in role_ids.items() for item in pair))
    return coalesce(
        try_element_at(role_map, lower(trim(role))), lit(UNKNOWN_ROLE)
    ).alias("role")
