"""Repair and formatting of conversations. All messages are made up for these tests; many are damaged on purpose."""

import random
import re
from hashlib import sha256

import pytest

from salesmarts.llm import chats, repair

MESSAGES = "conv_id long, turn long, role string, text string"
EVENTS = "conv_id long, seq long, kind string, message long, role string, text string"


def cheapest(messages):
    """(cost, edits) by trying all edits message by message, for (role initial, fault) pairs."""
    best = {0: (0, "")}

    def add(table, place, cost, edits):
        table[place] = min(table.get(place, (9**9, "")), (cost, edits))

    def with_inserts(table):
        for _ in range(3):
            for place, (cost, edits) in list(table.items()):
                add(table, 3 if place == 2 else 2, cost + 5, edits + "I")
        return table

    follows = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    for initial, fault in messages:
        after = {}
        for place, (cost, edits) in with_inserts(best).items():
            add(after, place, cost + 2, edits + "D")
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                add(after, 3 if place == 2 else 2, cost + 1 + extra, edits + "R")
                if (place, initial) in follows:
                    add(after, follows[place, initial], cost + extra, edits + "K")
        best = after
    return min(end for place, end in with_inserts(best).items() if place in (0, 3))


@pytest.mark.parametrize("stretch", [1, 3, repair.STRETCH])
def test_edits_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(1500):
        roles = rng.choices(["user", "assistant", "system", "", "tool"], [5, 5, 2, 1, 1], k=rng.randint(0, 40 if stretch > 3 else 12))
        messages = [(None, role, rng.choice(["so.", "so", "", " ", "so?\n"]), rng.random() < 0.1) for role in roles]
        found = list(repair.repair(messages))
        wanted = cheapest([(role[:1], repair.fault_of(text, seen)) for _, role, text, seen in messages])
        assert (sum(e[-1] for e in found), "".join(e[0] for e in found)) == wanted
        assert re.fullmatch("(s?(ua)+)?", "".join(e[5][0] for e in found if e[5]))


def test_repair_of_single_faults(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."),
        (2, 0, "user", "Hi."), (2, 1, "user", "Yes."),
        (3, 0, "user", "Hi."), (3, 0, "user", "Hi."), (3, 3, "assistant", "Yes."),
        (4, None, None, None),
        (5, 0, "user", "Hi."), (5, 1, "assistant", "Ye"), (5, 2, "user", "What?"), (5, 3, "assistant", "Yes."),
        (None, 1, "assistant", "Yes."), (None, 0, "user", "Hi."),
    ]
    messages = spark.createDataFrame([(*row, "clash") for row in rows], MESSAGES + ", audit string")
    found = {r.conv_id: r for r in repair.repair_report(messages).collect()}
    said = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    whole = said("user:Hi.", "assistant:Yes.")
    assert tuple(found[1]) == (1, 0, 0, 0, 0, 0, 0, "KK", whole)
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 1, 1, "KR", whole)
    assert tuple(found[3]) == (3, 2, 0, 1, 0, 1, 2, "KDK", whole)
    assert tuple(found[4]) == (4, 0, 1, 0, 0, 0, 2, "D", said())
    assert tuple(found[5]) == (5, 0, 0, 0, 1, 0, 4, "DDKK", said("user:What?", "assistant:Yes."))
    assert tuple(found[None]) == (None, *tuple(found[1])[1:])
    assert repair.repair_report(messages.limit(0)).count() == 0


def test_long_conversation_is_repaired_as_a_stream():
    # ten thousand deletions in a row, then a sound end
    messages = ((i, "user", "" if i < 10_000 else "Hi.", False) for i in range(10_001))
    found = "".join(e[0] for e in repair.repair(messages))
    assert found == "D" * 10_001 and len(repair.search([("u", "blank")] * 16, {0: (0, "")}, False)) <= 4


LOG = [
    (1, 0, "message", 0, "user", "Waht"),
    (1, 1, "message", 1, "assistant", "Par"),
    (1, 2, "delta", 1, "assistant", "don?"),
    (1, 3, "edit", 0, "user", "What"),  # takes back the answer
    (1, 4, "delta", 0, "user", "?"),
    (1, 5, "message", 1, "assistant", "Thi"),
    (1, 6, "regenerate", 1, "assistant", None),
    (1, 7, "delta", 1, "assistant", "Th"),
    (1, 8, "delta", 1, "assistant", "at."),
    (2, 0, "message", 0, None, None),
]


def test_events_are_folded(spark):
    log = spark.createDataFrame(LOG, EVENTS).orderBy("text")
    found = sorted(tuple(r) for r in chats.fold_events(log).collect())
    assert found == [(1, 0, "user", "What?"), (1, 1, "assistant", "That."), (2, 0, None, "")]
    chat = {r.conv_id: r for r in chats.format_chats(log).collect()}
    assert chat[1].text == "<turn>user\nWhat?</turn>\n<turn>assistant\nThat.</turn>\n"
    assert [chat[1].text[s.start : s.end] for s in chat[1].loss] == ["That."]
    assert chats.format_chats(log.limit(0)).count() == 0


def test_any_text_is_read_back(spark, monkeypatch):
    monkeypatch.setattr(chats, "PART_CHARS", 60)
    rng = random.Random(7)
    pieces = ["<turn>", "</turn>", "</turn>\n", "<\\turn>", "<\\\\/turn>", "\\", "<", "\n", "turn>", "é漢", "𝄞", "a b"]
    said = [["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(8)] for _ in range(60)]
    log = [(i, j, "message", j, ("user", "assistant")[j % 2], text) for i, texts in enumerate(said) for j, text in enumerate(texts)]
    formatted = chats.format_chats(spark.createDataFrame(log, EVENTS).repartition(5))
    parts = sorted(tuple(r) for r in formatted.collect())
    assert len(parts) > 60
    for i, texts in enumerate(said):
        own = [part for part in parts if part[0] == i]
        assert [turn for part in own for turn in chats.read_turns(part[2])] == [(("user", "assistant")[j % 2], t) for j, t in enumerate(texts)]
        trained = [chats.unescape(text[s.start : s.end]) for _, _, text, loss in own for s in loss]
        assert trained == texts[1::2]
    report = {r.conv_id: r for r in chats.chat_report(formatted).collect()}
    assert all(report[i].loss_sha256 == sha256("".join(texts[1::2]).encode()).hexdigest() and report[i].n_turns == 8 for i, texts in enumerate(said))
