"""The conversations are made up; some texts imitate control strings of chat templates."""

import hashlib
import random
from collections import defaultdict

from rentlens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|>", r"[\\INST] \ <", "<<SYS>> <</SYS>>", "<<|im_sep|>", "|", "é\n\n<s>", "", None]


def made_up(seed=1):
    rng = random.Random(seed)
    rows = []
    for conv in range(40):
        turns = rng.randint(1, 30)
        for turn in range(turns):
            role = "system" if turn == 0 and conv % 2 else ["user", "assistant"][turn % 2]
            text = rng.choice(TRICKY) if rng.random() < 0.2 else " ".join(rng.choices("abcdef", k=rng.choice([3, 20, 60])))
            rows.append((conv, turn, role, text))
    return rows


def parse(text):
    unescape = lambda t: __import__("re").sub(r"([<\[])\\(\\*)" + chat.CONTROL, r"\1\2", t)
    turns = [t.removeprefix(chat.START).split(chat.SEPARATOR, 1) for t in text.split(chat.END)[:-1]]
    return [(unescape(r), unescape(t)) for r, t in turns]


def tokens(text):
    return len(text.split()) + 4


def test_windows_hold_whole_turns_within_the_budget(frame):
    rows = made_up()
    by_conv = defaultdict(list)
    for conv, _, role, text in rows:
        by_conv[conv].append((role, text or ""))
    windows = defaultdict(list)
    for w in sorted(chat.format_conversations(frame(rows, SCHEMA), budget=200, history=50).collect(), key=lambda w: w.window):
        windows[w.conv_id].append(w)
    assert windows.keys() == by_conv.keys()
    assert sum(len(w) for w in windows.values()) > 2 * len(windows)
    for conv, turns in by_conv.items():
        seen = []
        for w in windows[conv]:
            said = parse(w.text)
            context, fresh = said[: w.repeated], said[w.repeated :]
            assert sum(tokens(t) for _, t in said) <= 200
            if seen and turns[0][0] == "system":
                assert context[0] == turns[0]
                context = context[1:]
            assert context == (seen[-len(context) :] if context else [])
            assert sum(tokens(t) for _, t in context) <= 50
            # one more turn of history would not have fitted, or there is none
            rest = seen[turns[0][0] == "system" : len(seen) - len(context)]
            assert not rest or sum(tokens(t) for _, t in [*context, rest[-1]]) > 50
            trained = [w.text[s.start : s.start + s.length] for s in w.loss_spans]
            assert parse("".join(f"{chat.START}x{chat.SEPARATOR}{t}{chat.END}" for t in trained)) == [("x", t) for r, t in fresh if r == "assistant"]
            seen += fresh
        assert seen == turns


def test_digests_match_the_input(frame):
    rows = made_up(2) + [(-7, 0, "user", TRICKY[0]), (-7, 1, "assistant", TRICKY[0]), (None, None, None, None), (None, 3, "assistant", "x"), (-8, 1, "assistant", "twice"), (-8, 1, "assistant", "twice")]
    docs = frame(rows, SCHEMA).selectExpr("*", "1 as tokens", "2 as window")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(docs, budget=120, history=30)).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0)):
        expected[conv].append((role or "", text or ""))
    assert got.keys() == expected.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in expected.items():
        trained = "".join(t for r, t in turns if r == "assistant")
        assert tuple(got[conv])[1:5] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained))


def test_a_long_turn_and_an_empty_table(frame):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "q"), (1, 2, "assistant", "w " * 100_000), (1, 3, "user", "q")]
    windows = chat.format_conversations(frame(rows, SCHEMA)).orderBy("window").collect()
    assert [len(parse(w.text)) - w.repeated for w in windows] == [2, 1, 1]
    assert chat.conversation_digests(chat.format_conversations(frame([], SCHEMA))).collect() == []
