"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from fairvalue.llm.conversations import audit_conversations, plan_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_edits(rows):
    """Least cost and ASCII-least edits by uniform-cost search over (cost, edits), without backward costs."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            if re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(queue, (cost + 2, edits + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, roles, out))
            if fault not in (1, 2):
                extra = int(fault == 3)
                for edit, price, new in (("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")):
                    if re.fullmatch("s?(ua)*u?", roles + (new[:1] or "-")):
                        heapq.heappush(queue, (cost + price + extra, edits + edit, at + 1, roles + new[:1], (*out, (new, text))))


def expected(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv_id, rows in conversations.items():
        rows.sort()
        marked, seen, counts = [], set(), [0] * 4
        for _, _, role, text in rows:
            body = text.strip(" \t\n\v\f\r")
            fault = 1 if not body else 2 if (role, text) in seen else 3 if body[-1] not in ".!?" else 0
            seen.add((role, text))
            counts[fault] += 1
            marked.append((role, text, fault))
        numbers = {turn for known, turn, *_ in rows if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, edits, out = cheapest_edits(marked)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        yield conv_id, gaps, *counts[1:], illegal, cost, edits, digest


def random_turns(conversations, most, seed):
    luck = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "so", "é. \n", " \t", "", None, "Well, " * 20 + "a.", "So, " * 30 + "b."]
    return [(conv, luck.choice([*range(most), None]), luck.choice(roles), luck.choice(texts))
            for conv in range(conversations) for _ in range(luck.randrange(1, most))]


def test_repairs_match_a_search_through_all_edits(spark):
    turns = random_turns(150, 7, 3)
    got = {tuple(r) for r in audit_conversations(spark.createDataFrame(turns, SCHEMA).repartition(5)).collect()}
    assert got == set(expected(turns))


def test_rows_of_the_repair(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"),
             (1, 4, "user", "Bye."), (None, 0, "tool", "42.")]
    rows = repair_conversations(spark.createDataFrame(turns, SCHEMA).selectExpr("*", "1 AS place", "2 AS edit")).collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.place):
        found[row.conv_id].append((row.edit, row.role, row.text))
    assert found[1] == [("K", "system", "Be kind."), ("K", "user", "Hi."), ("D", "user", "Hi."), ("K", "assistant", "Hello"),
                        ("K", "user", "Bye."), ("I", "assistant", "")]
    assert [x[0] for x in found[None]] == ["D"]


def test_long_conversations_use_checkpoints():
    luck = random.Random(5)
    marks = [(luck.choice("suat"), luck.choice((0, 0, 0, 1, 2, 3))) for _ in range(5000)]
    cost, plan = plan_edits(marks)
    state, spent = "", 0
    for edits, (initial, fault) in zip(plan, [*marks, ("", 0)]):
        for edit in edits:
            wanted = "a" if state == "u" else "u"
            spent += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and fault == 3)
            assert edit in "DI" or fault not in (1, 2)
            assert edit != "K" or initial == wanted or (initial, state) == ("s", "")
            state = state if edit == "D" else initial if edit == "K" else wanted
    assert (spent, state) == (cost, "a")


def test_no_turns(spark):
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
