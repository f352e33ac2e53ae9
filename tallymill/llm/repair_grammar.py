"""Find the minimum-cost edits that make a conversation valid, using weighted CYK parsing.

A valid conversation is either empty or has an optional system turn followed by user/assistant
turn pairs. The grammar is in Chomsky normal form. Each nonterminal represents a valid sequence of
turns and is named by the initials of its first and last roles; the empty name (``EPSILON``) derives
deleted rows. Concatenation is associative, so the cell for two adjacent spans can be computed from
their two cells alone.
"""

import functools
import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

ROLES = {"u": "user", "a": "assistant"}
VALID_ROLE_PAIRS = ("su", "ua", "au")

EPSILON = ""
NONTERMINALS = (EPSILON, "ss", "su", "sa", "uu", "ua", "au", "aa")
START_SYMBOLS = (EPSILON, "ua", "sa")
BINARY_RULES = [
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left, right in itertools.product(NONTERMINALS, repeat=2)
    if EPSILON in (left, right) or left[1] + right[0] in VALID_ROLE_PAIRS
]

# Each row maps to one terminal: its role initial (uppercase if the text is truncated), or one of
# these markers for an unknown role and for a row that must be deleted.
OTHER_ROLE, MUST_GO = "x", "-"

# (cost, audit string, resulting role initial for each edit in the audit string)
Entry = tuple[int, str, str]
Cell = dict[str, Entry]

_CELL_CACHE_SIZE = 20_000


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. ``truncated`` is a penalty for each truncated row that is retained."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


class RepairParser:
    """Weighted CYK parser. A cell maps each nonterminal to its minimum ``(cost, audit)`` over a span of rows.

    An audit string lists the edits in order: Keep, Rerole, Delete and Insert. Two equal-cost audits
    of the same span are never prefixes of each other, so concatenating the minimum audits of two
    spans gives the minimum audit of the combined span.
    """

    def __init__(self, costs: EditCosts = EditCosts(), chart_rows: int = 10):
        self._costs, self._chart_rows = costs, chart_rows
        self._insertions = {role * 2: (costs.insert, "I", role) for role in ROLES}
        # A cell depends only on the terminals in its span, so the cache is shared across conversations.
        self._cells: dict[str, Cell] = {}

    def parse(self, terminals: str) -> Cell:
        """Return the cell for the full sequence. Spans up to ``chart_rows`` try every split; longer ones need only one."""
        starts = range(0, len(terminals), self._chart_rows)
        return merge_spans(
            [
                self._chart(terminals[start : start + self._chart_rows])
                for start in starts
            ]
        )

    def _chart(self, terminals: str) -> Cell:
        cells = self._cells
        if terminals in cells:
            return cells[terminals]
        if len(cells) > _CELL_CACHE_SIZE:
            cells.clear()
        for terminal in set(terminals) - cells.keys():
            cells[terminal] = self._closed(self._lexical(terminal))
        for length in range(2, len(terminals) + 1):
            for start in range(len(terminals) - length + 1):
                if (span := terminals[start : start + length]) not in cells:
                    splits = (
                        (cells[span[:split]], cells[span[split:]])
                        for split in range(1, length)
                    )
                    cells[span] = self._closed(_combine_cells(splits))
        return cells[terminals]

    def _lexical(self, terminal: str) -> Cell:
        cell = {EPSILON: (self._costs.delete, "D", MUST_GO)}
        if terminal != MUST_GO:
            role = terminal.lower()
            penalty = self._costs.truncated * terminal.isupper()
            cell |= {
                new_role * 2: (self._costs.rerole + penalty, "R", new_role)
                for new_role in ROLES
            }
            if role != OTHER_ROLE:
                cell[role * 2] = (penalty, "K", role)
        return cell

    def _closed(self, cell: Cell) -> Cell:
        """Apply insertion rules, where one child is an inserted turn spanning no rows, until a fixed point."""
        while (
            updated := _combine_cells(
                [(self._insertions, cell), (cell, self._insertions)], cell
            )
        ) != cell:
            cell = updated
        return cell


@functools.cache
def shared_parser(costs: EditCosts) -> RepairParser:
    """Return the per-process parser for ``costs``, so its cell cache is reused across tasks."""
    return RepairParser(costs)


def merge_spans(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans into a single cell by pairwise tree reduction."""
    while len(cells) > 1:
        cells = [
            *(_combine_cells([pair]) for pair in zip(cells[::2], cells[1::2])),
            *cells[len(cells) // 2 * 2 :],
        ]
    return cells[0] if cells else {EPSILON: (0, "", "")}


def min_cost_entry(cell: Cell, goals: Iterable[str] = START_SYMBOLS) -> Entry:
    return min(cell[goal] for goal in goals if goal in cell)


def abridged(cell: Cell, is_last: bool) -> Cell:
    """Return a compact cell that merges like ``cell``, with each audit's rank and nonterminal index as digits.

    Turns inserted at the boundary between two spans are assigned to the second span. As a result, no
    audit of the first span is a prefix of another, so their sort order is independent of what follows.
    """
    entries = {
        head: entry
        for head, entry in cell.items()
        if is_last or not entry[1].endswith("I")
    }
    audits = sorted({audit for _, audit, _ in entries.values()})
    return {
        head: (cost, str(audits.index(audit)), str(NONTERMINALS.index(head)))
        for head, (cost, audit, _) in entries.items()
    }


def _combine_cells(
    splits: Iterable[tuple[Cell, Cell]], base_cell: Cell | None = None
) -> Cell:
    cell = dict(base_cell or {})
    for left_cell, right_cell in splits:
        for head, left_symbol, right_symbol in BINARY_RULES:
            if (left := left_cell.get(left_symbol)) and (
                right := right_cell.get(right_symbol)
            ):
                cost, best = left[0] + right[0], cell.get(head)
                if best is None or cost <= best[0]:
                    entry = (cost, left[1] + right[1], left[2] + right[2])
                    cell[head] = min(entry, best or entry)
    return cell
