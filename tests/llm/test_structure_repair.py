"""All chat turns here are synthetic, and most are deliberately malformed."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallymill.llm import queries
from tallymill.llm.repair_grammar import (
    NONTERMINALS,
    EditCosts,
    RepairParser,
    abridged,
    min_cost_entry,
    merge_spans,
)
from tallymill.llm.structure_repair import (
    repair_structure,
    explode_repaired_turns,
    summarize_repairs,
)
from tests.llm.corpus import with_extra_columns
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = queries.SCHEMAS["conversations"]
ROLE_NAMES = {"u": "user", "a": "assistant"}
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def brute_force_edit_script(terminals: str, costs: EditCosts) -> tuple[int, str]:
    """Find the minimum-cost edit script by trying every row edit, with up to two insertions per position."""
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for terminal in terminals:
        penalty = costs.truncated * terminal.isupper()
        keep_edits = [
            (penalty, "K", terminal.lower()),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *keep_edits * (terminal != "-")],
            insertions,
        ]
    scripts = (tuple(zip(*script)) for script in itertools.product(*choices))
    return min(
        (sum(step_costs), "".join(audit))
        for step_costs, audit, roles in scripts
        if VALID_ROLE_PATTERN.fullmatch("".join(roles))
    )


def compute_reference_report(rows: list[tuple]) -> tuple:
    """Compute the expected report for one conversation's ``(turn, role, text)`` rows.

    Uses dynamic programming, keeping the minimum-cost edit script for each final role.
    """
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row))
    faults, seen, best = [], set(), {"": (0, "", ())}

    def apply_edits(edits: list[tuple]) -> dict:
        next_best = {}
        for (last_role, (cost, audit, lines)), (
            edit_cost,
            edit_code,
            role,
            text,
        ) in itertools.product(best.items(), edits):
            if role is None or role and role[0] in ROLE_TRANSITIONS[last_role]:
                state, new_lines = (
                    (last_role, ()) if role is None else (role[0], (f"{role}:{text}",))
                )
                script = (cost + edit_cost, audit + edit_code, lines + new_lines)
                next_best[state] = min(script, next_best.get(state, script))
        return next_best

    insertions = [
        (0, "", None, None),
        *((5, "I", name, "") for name in ROLE_NAMES.values()),
    ]
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "" if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
        faults.append(fault)
        penalty = 5 * (fault == "truncated")
        keep_edits = [
            (penalty, "K", role, text),
            *((penalty + 1, "R", name, text) for name in ROLE_NAMES.values()),
        ]
        for edits in (
            insertions,
            insertions,
            [(2, "D", None, None), *keep_edits * (fault in ("", "truncated"))],
        ):
            best = apply_edits(edits)
    for _ in range(2):
        best = apply_edits(insertions)
    cost, audit, lines = min(best[""], best["a"])
    turns = {turn for turn, _, _ in rows} - {None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in itertools.pairwise(rows)
        ),
        *(cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()),
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=1)]
)
def test_parser_finds_min_cost_edit_script(costs):
    parser = RepairParser(costs)
    rng = random.Random(0)
    short_inputs = [
        "".join(rows)
        for length in range(3)
        for rows in itertools.product("suaxU-", repeat=length)
    ]
    for terminals in short_inputs + [
        "".join(rng.choices("suaxSUA-", k=3)) for _ in range(6)
    ]:
        assert min_cost_entry(parser.parse(terminals))[:2] == brute_force_edit_script(
            terminals, costs
        )


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(0, 0, 1, 0), EditCosts(2, 4, 2, 0)],
)
def test_single_split_and_abridged_cells_match_full_chart(costs):
    rng = random.Random(1)
    full_parser = RepairParser(costs, chart_rows=99)
    split_parser = RepairParser(costs, chart_rows=2)
    for _ in range(60):
        terminals = "".join(
            rng.choices(["ua", "ua", "uauaua", *"suaxUA-"], k=rng.randint(1, 9))
        )
        expected = min_cost_entry(full_parser.parse(terminals))
        assert min_cost_entry(split_parser.parse(terminals)) == expected
        cells = [
            split_parser.parse(terminals[start : start + 3])
            for start in range(0, len(terminals), 3)
        ]
        _, _, goals = min_cost_entry(
            merge_spans(
                [abridged(cell, n == len(cells)) for n, cell in enumerate(cells, 1)]
            )
        )
        assert (
            "".join(
                cell[NONTERMINALS[int(goal)]][1] for cell, goal in zip(cells, goals)
            )
            == expected[1]
        )


def test_reports_each_fault_and_edit_type(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", " \n"),
        *[(2, "user", "Hi! ")] * 2,
        (5, "user", "Hello."),
    ]
    rows += [
        (6, "user", "And"),
        *((7 + n, ROLE_NAMES["ua"[n % 2]], f"{n}.") for n in range(12)),
    ]
    parts_df = repair_structure(make_df(spark, [(1, *row) for row in rows], SCHEMA))
    assert collect_rows(parts_df.drop("messages")) == [
        (1, 0, True, 2, 1, 1, 1, 5, 7, "KDKDRD" + "K" * 12)
    ]
    assert collect_rows(
        explode_repaired_turns(parts_df).select("turn", "role", "text", "edit")
    )[:3] == [
        (0, "system", "Be brief.", "K"),
        (2, "user", "Hi! ", "K"),
        (5, "assistant", "Hello.", "R"),
    ]
    single_turn_df = repair_structure(
        make_df(spark, [(1, 3, "agent", "Yes.")], SCHEMA), costs=EditCosts(insert=1)
    )
    assert collect_rows(explode_repaired_turns(single_turn_df)) == [
        (1, 0, 0, None, "user", "", "I"),
        (1, 0, 1, 3, "agent", "Yes.", "K"),
    ]


@pytest.mark.parametrize("part_rows", [512, 3])
def test_whole_and_split_conversations_with_malformed_rows_match_reference(
    spark, as_if_large, part_rows
):
    rng, rows = random.Random(2), []
    roles = ["user", "assistant"] * 9 + ["system", "tool", "User", "", None]
    for conv_id, length in [
        (None, 30),
        (-1, 300),
        *((conv_id, rng.randint(1, 14)) for conv_id in range(60)),
    ]:
        for index in range(length):
            turn = rng.choice([index] * 12 + [None, index + 3])
            role = rng.choice([roles[index % 2]] * 3 + [rng.choice(roles)])
            text = rng.choice(
                [f"Turn {index}é!"] * 12
                + [None, "", "\t", "Again?\r\n", f"cut {index}", "No.\xa0"]
            )
            rows += [(conv_id, turn, role, text)] * rng.choice([1] * 9 + [0, 2])
    rows += [
        (70, None, "user", "x" * 2_000_000 + "."),
        (70, None, "assistant", "Long."),
    ]
    turns_df = with_extra_columns(
        make_df(spark, rows, SCHEMA),
        "key",
        "part",
        "said",
        "count",
        "seen",
        "number",
        "cost",
    )
    expected_ids_df = make_df(spark, [(99,), (99,), (None,), (-1,)], "conv_id bigint")
    conv_ids = {99, *(row[0] for row in rows)}
    assert_same_rows(
        summarize_repairs(
            repair_structure(turns_df, part_rows=part_rows), expected_ids_df
        ),
        [
            (
                conv_id,
                *compute_reference_report(
                    [row[1:] for row in rows if row[0] == conv_id]
                ),
            )
            for conv_id in conv_ids
        ],
    )


def test_long_conversation_is_repaired_across_multiple_tasks(spark, as_if_large):
    turns_df = spark.range(40_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role"
    )
    parts_df = repair_structure(
        turns_df.filter("turn != 20001").withColumn("text", expr("turn || '.'"))
    )
    sums = map(expr, ["sum(length(audit))", "sum(cost)", "sum(gaps)"])
    per_task = collect_rows(parts_df.groupBy(spark_partition_id()).agg(*sums))
    assert [sum(column) for column in zip(*per_task)][1:] == [39_999, 2, 1] and max(
        row[1] for row in per_task
    ) < 20_000


def test_empty_input_gives_empty_report_and_zero_insert_cost_is_rejected(spark):
    assert collect_rows(queries.build_repair_report(make_df(spark, [], SCHEMA))) == []
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
