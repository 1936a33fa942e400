"""Row-by-row reference implementation of conversation repair on full strings, used to verify the run-length version."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

from searchlens.llm.turn_edits import EditCosts

WHITESPACE = " \t\n\v\f\r"


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(rows, costs=EditCosts()):
    """Return the minimum-cost (cost, audit, turns) for ordered (turn, role, text) rows.

    Only the last role of a prefix affects later edits, so it serves as the dynamic programming state.
    """

    def update_best_path(best_paths, path, cost, edit, *turn):
        turns = path[2] + [(*turn[:2], edit, turn[2])] if turn else path[2]
        last_roles = "".join(role[:1] or "?" for role, *_ in turns[-2:])
        if re.fullmatch("|s|u|su|ua|au", last_roles):
            candidate = (path[0] + cost, path[1] + edit, turns)
            best_paths[last_roles[-1:]] = min(
                candidate,
                best_paths.get(last_roles[-1:], candidate),
                key=lambda x: x[:2],
            )

    def expand_with_insertions(path):
        yield path
        if not path[1].endswith("II"):
            extended_paths = {}
            for role in ("user", "assistant"):
                update_best_path(
                    extended_paths, path, costs.insert, "I", role, "", None
                )
            for extended in extended_paths.values():
                yield from expand_with_insertions(extended)

    best_paths = {"": (0, "", [])}
    for (turn, role, text), fault in zip(rows, detect_faults(rows)):
        paths, best_paths = [
            extended
            for path in best_paths.values()
            for extended in expand_with_insertions(path)
        ], {}
        for path in paths:
            update_best_path(best_paths, path, costs.delete, "D")
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                update_best_path(best_paths, path, penalty, "K", role, text, turn)
                for new_role in ("user", "assistant"):
                    update_best_path(
                        best_paths,
                        path,
                        penalty + costs.rerole,
                        "R",
                        new_role,
                        text,
                        turn,
                    )
    final_paths = [
        extended
        for path in best_paths.values()
        for extended in expand_with_insertions(path)
    ]
    return min(
        (path for path in final_paths if not path[2] or path[2][-1][0][0] == "a"),
        key=lambda path: path[:2],
    )


def repair_table(table, costs=EditCosts()):
    """Repair (conv_id, turn, role, text) rows and return the report and the repaired turns."""
    conversations = defaultdict(list)
    report = []
    repaired = []
    for conv_id, turn, role, text in table:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turn_numbers, faults = {row[0] for row in rows} - {None}, list(
            detect_faults(rows)
        )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, turns = find_min_cost_repair(rows, costs)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text, *_ in turns).encode()
        ).hexdigest()
        fault_counts = [
            faults.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        report.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, audit, digest)
        )
        repaired += [(conv_id, position, *turn) for position, turn in enumerate(turns)]
    return report, repaired
