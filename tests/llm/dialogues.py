"""Row-by-row reference implementation of conversation repair. All chat turns in the tests are synthetic."""

import re
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
_VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def detect_faults(rows: list[tuple]) -> list[str | None]:
    """Return the first fault detected in each `(turn, role, text)` row, or None if it has none."""
    faults, seen = [], set()
    for _, role, text in rows:
        stripped_text = text.strip(" \t\n\v\f\r")
        truncation_fault = (
            "truncated" if stripped_text[-1:] not in tuple(".!?") else None
        )
        faults.append(
            "blank"
            if not stripped_text
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))
    return faults


def reference_repair(rows: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Repair one conversation and return its report metrics and repaired `(role, text)` pairs."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    faults = detect_faults(rows)

    def encode_roles(turns) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def prune_repairs(repairs) -> list[tuple]:
        """Keep the cheapest valid prefix for each final role; no other can extend to the optimal repair."""
        best_by_last_role = {}
        for repair in sorted(repairs, reverse=True):
            if _VALID_PREFIX_PATTERN.fullmatch(roles := encode_roles(repair[2])):
                best_by_last_role[roles[-1:]] = repair
        return list(best_by_last_role.values())

    def with_insertions(repairs) -> list[tuple]:
        insertions = [
            (),
            ("user",),
            ("assistant",),
            ("user", "assistant"),
            ("assistant", "user"),
        ]
        return [
            (
                cost + 2 * len(new_roles),
                audit + "I" * len(new_roles),
                turns + [(role, "") for role in new_roles],
            )
            for cost, audit, turns in repairs
            for new_roles in insertions
        ]

    repairs = [(0, "", [])]
    for (_, role, text), fault in zip(rows, faults):
        edits = [(3, "D", [])]
        if fault in (None, "truncated"):
            edits += [(bool(fault), "K", [(role, text)])]
            edits += [
                (2 + bool(fault), "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        candidates = [
            (c + cost, a + edit, t + turn)
            for c, a, t in with_insertions(repairs)
            for cost, edit, turn in edits
        ]
        repairs = prune_repairs(candidates)
    cost, audit, turns = min(
        r
        for r in with_insertions(repairs)
        if VALID_ROLE_PATTERN.fullmatch(encode_roles(r[2]))
    )

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise(encode_roles(row[1:] for row in rows))
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), turns
