"""The conversations are made up; their faults are deliberate."""

import random
from collections import defaultdict
from heapq import heappop, heappush

from rentlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        if not text.strip(" \t\n\r\x0b\x0c"):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("none" if text.strip(" \t\n\r\x0b\x0c")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """Search all series of edits by cost, then by letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, kept = heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        for initial, name in (("u", "user"), ("a", "assistant")):
            if initial in AFTER[last]:
                heappush(heap, (cost + 2, audit + "I", at, initial, (*kept, (name, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, last, kept))
            if faults[at] in ("none", "truncated"):
                more = faults[at] == "truncated"
                if role[:1] in AFTER[last]:
                    heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*kept, (role, text))))
                for initial, name in (("u", "user"), ("a", "assistant")):
                    if initial in AFTER[last]:
                        heappush(heap, (cost + 2 + more, audit + "R", at + 1, initial, (*kept, (name, text))))


def made_up(seed, sizes):
    rng = random.Random(seed)
    rows = []
    for conv, size in enumerate(sizes):
        for turn in range(size):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            role = rng.choice(["system", "tool", "", None, "agent"]) if rng.random() < 0.15 else role
            text = rng.choice(["", " \n", None, "yes.", "no", "well?\n", "Ö!\n x"]) if rng.random() < 0.4 else f"answer {rng.random()}."
            rows.append((conv if conv else None, turn if rng.random() < 0.9 else rng.choice([None, 0, 3]), role, text))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


def check(frame, rows):
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    turns = conversations.find_faults(frame(rows, SCHEMA).selectExpr("*", "1 as place", "2 as fault"))
    plan = conversations.plan_repairs(turns)
    report = {r.conv_id: r for r in conversations.structure_report(turns, plan).collect()}
    repaired = defaultdict(list)
    for r in sorted(conversations.apply_repairs(turns, plan).collect(), key=lambda r: (r.place, r.part)):
        repaired[r.conv_id].append((r.role, r.text))
    assert report.keys() == by_conv.keys()
    for conv, said in by_conv.items():
        said.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        faults = faults_of(said)
        cost, audit, kept = cheapest(said, faults)
        numbers = {turn for turn, *_ in said if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        expected = (conv, gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit)
        assert tuple(report[conv]) == expected
        assert repaired[conv] == list(kept)


def test_repairs_equal_a_search_over_all_edits(frame):
    rng = random.Random(5)
    check(frame, made_up(1, [rng.randint(1, 9) for _ in range(300)]))


def test_conversations_longer_than_a_block(frame, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 8)
    rows = made_up(2, [3, 100, 41, 300]) + [(9, 5, "user", "again.")] * 30
    check(frame, rows)


def test_rules_shorten_frequent_patterns(frame):
    symbols = frame([("uauaua",)] * 50 + [("suaUa",)] * 3 + [("",), ("s",)], "symbols string")
    rules = conversations.learn_rules(symbols, "symbols", at_once=1)
    assert rules[0] in ("ua", "au")
    packed = {r[0] for r in symbols.select(conversations.apply_rules(symbols["symbols"], rules)).collect()}
    assert max(map(len, packed)) == 1


def test_an_empty_table(frame):
    assert conversations.repair_conversations(frame([], SCHEMA)).collect() == []
