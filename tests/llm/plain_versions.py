"""Naive reference implementations of the conversation and periodic-run operators, independent of the library code."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import groupby, pairwise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# DFA transitions for the role pattern (s?(ua)+)?. The state is the initial of the previous role.
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows: Iterable[tuple]) -> dict:
    """Map each conversation ID to its sorted ``(turn, role, text)`` tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        for key, turns in grouped.items()
    }


def expected_chat_summary(turns: list[tuple]) -> tuple:
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for _, role, text in turns)),
        len(loss_text),
        sha256(loss_text),
    )


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        words = re.findall(WORD_PATTERN, text)
        if not words:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_optimal_repair(turns: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the minimum cost, edit script and repaired turns, using backward dynamic programming."""
    best = _with_insertions({"": (0, "", []), "a": (0, "", [])})
    for (_, role, text), fault in reversed(
        list(zip(turns, detect_faults(turns), strict=True))
    ):
        candidates = {
            state: [_prepend_edit(best[state], 2, "D")] for state in ROLE_TRANSITIONS
        }
        penalty = 5 if fault else 0
        for state, initials in (
            ROLE_TRANSITIONS.items() if fault in (None, "truncated") else ()
        ):
            for initial in initials:
                if role[:1] == initial:
                    candidates[state].append(
                        _prepend_edit(best[initial], penalty, "K", (role, text))
                    )
                if initial in ROLES:
                    candidates[state].append(
                        _prepend_edit(
                            best[initial], penalty + 1, "R", (ROLES[initial], text)
                        )
                    )
        best = _with_insertions(
            {state: min(repairs) for state, repairs in candidates.items()}
        )
    return best[""]


def expected_repair_report(turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, *_ in turns} - {None}
    faults = detect_faults(turns)
    cost, edit_script, repaired = find_optimal_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        edit_script,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def runs_of(words: list, min_length: int = 24) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every periodic run, by brute force over all periods and offsets."""
    periods = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_length, 3 * period):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_periodic_runs(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def expected_run_report(words: list[str]) -> tuple:
    runs = runs_of(words)
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(collapse_periodic_runs(words, runs)),
    )


def _prepend_edit(suffix: tuple, cost: int, edit: str, *output_turns: tuple) -> tuple:
    return cost + suffix[0], edit + suffix[1], [*output_turns, *suffix[2]]


def _with_insertions(best: dict) -> dict:
    for state in [*ROLE_TRANSITIONS] * 3:
        next_state = ROLE_TRANSITIONS[state][-1]
        if next_state in best:
            candidate = _prepend_edit(best[next_state], 5, "I", (ROLES[next_state], ""))
            best[state] = min(best.get(state, candidate), candidate)
    return best
