"""Conversation repair against all possible edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from sojourn.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit string"
TEXTS = ["Yes.", "No!", "cut off", " \t", "", "Why?  \n", None, "Yes."]
PATTERN = re.compile("(s?(ua)+)?")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    found = []
    for conversation in range(300):
        for _ in range(draw.randrange(1, 5)):
            turn = draw.choice([None, 0, 1, 2, 3, 4, 7])
            role = draw.choice(["user", "assistant", "system", "user", "assistant", "tool", None])
            found.append((conversation, turn, role, draw.choice(TEXTS), "x", "y"))
    found += [(None, 1, "user", "Hi.", "", ""), (1000, 1, "user", "Ab.", "", "")] * 2
    return found


def by_all_edits(turns):
    """Summary of one conversation from trying every edit of every turn."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns),
                   key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    gaps = [("", "I", "II")] * (len(turns) + 1)
    for edits in itertools.product(*["KRD"] * len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        for inserted in itertools.product(*gaps):
            audit = "".join(i + e for i, e in zip(inserted, [*edits, ""]))
            cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in audit)
            cost += 3 * sum(e != "D" and f == "truncated" for e, f in zip(edits, faults))
            if best is not None and (cost, audit) >= best[:2]:
                continue
            left, result = iter(turns), []
            for edit in audit:
                _, role, text = next(left) if edit != "I" else (0, "", "")
                if edit in "RI":
                    role = "assistant" if result and result[-1][0][:1] == "u" else "user"
                if edit != "D":
                    result.append((role, text))
            if PATTERN.fullmatch("".join(role[:1] or "-" for role, _ in result)):
                best = (cost, audit, "\n".join(f"{r}:{x}" for r, x in result))
    numbers = [t for t, _, _ in turns if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns)]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in conversations.FAULTS),
            sum(p not in ("su", "ua", "au") for p in pairs), *best[:2],
            hashlib.sha256(best[2].encode()).hexdigest())


def test_report_equals_the_best_of_all_edits(spark, rows):
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for conversation, *turn in rows:
        groups.setdefault(conversation, []).append(turn[:3])
    assert {tuple(r) for r in found} == {(c, *by_all_edits(t)) for c, t in groups.items()}
    assert len(found) == len(groups)


def test_edits_are_emitted_early():
    repair, given, out = conversations.Repair(), "ua" * 5000, []
    for number, initial in enumerate(given):
        out += repair.take(initial, None)
        assert number - len(out) < 4
    out += repair.finish()
    assert "".join(out) == "K" * len(given)


def test_long_conversation_of_one_role(spark):
    turns = [(1, i, "user", f"{i}.", "", "") for i in range(20001)]
    (found,) = conversations.repair_report(spark.createDataFrame(turns, SCHEMA)).collect()
    assert (found.cost, found.illegal, len(found.audit)) == (30003, 20000, 20002)


def test_no_conversations(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
