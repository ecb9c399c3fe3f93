"""Conversation repair against a search that tries every edit.  All turns are made up here."""

import hashlib
import heapq
import itertools
import random
import re

from knitgraph.llm import conversation_repair
from knitgraph.llm.conversation_repair import repair_conversations, repair_reports

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Lowest cost and, among its ways, the first in the alphabet: every edit is tried, cheapest first."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return faults, cost, audit, "\n".join(lines)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(3, "I", at, new, "") for new in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            steps.append((4, "D", at + 1, None, ""))
            if faults[at] not in ("blank", "duplicate"):
                stays = 3 * (faults[at] == "truncated")
                steps += [(stays, "K", at + 1, role, text)]
                steps += [(3 + stays, "R", at + 1, new, text) for new in ("user", "assistant")]
        for price, letter, then, role, text in steps:
            now = roles if role is None else roles + (role[:1] or " ")
            if re.fullmatch(r"s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, audit + letter, then, now, lines if role is None else (*lines, f"{role}:{text}")))


def test_repairs_are_the_cheapest_with_ties_in_letter_order(spark, monkeypatch):
    rng = random.Random(5)
    texts = ["Hello there.", "Why?", "cut sho", "", " \n", "Fine!", "Yes. \t"]
    talks = {n: [(rng.choice(["user", "assistant", "system", "tool", "user", "assistant", ""]), rng.choice(texts))
                 for _ in range(rng.randint(1, 9))] for n in range(150)}
    rows = [(n, i, *turn) for n, turns in talks.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == len(talks)
    for n, turns in talks.items():
        faults, cost, audit, text = cheapest(turns)
        row = found[n]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_a_long_conversation_is_read_back_from_its_file_in_order(spark):
    turns = 3 * conversation_repair._TURNS_HELD + 7
    long = spark.range(turns).selectExpr("'a' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    rows = repair_conversations(long.where("turn != 40001"))
    assert rows.where("edit = 'K'").count() == turns - 1
    kept = rows.where("edit != 'D'").orderBy("place").collect()
    assert [r.new_role for r in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert [r.turn for r in kept if r.turn is not None] == sorted(r.turn for r in kept if r.turn is not None)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (7, 5, "user", "Hi."), (7, 5, "user", "Hi."),
            (7, None, "system", "Be kind."), (7, 9, "assistant", "Hello."), (2**62, 2**61, "user", "Now?")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    found = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert found[7].audit == "KKDK" and found[7].gaps == 3 and found[7].duplicate == 1
    assert found[None].audit == "DKI" and found[None].blank == 1
    assert found[2**62].audit in ("KI", "D") and found[2**62].cost == 3
    assert {r.turn for r in repair_conversations(turns).where("conv_id = 4611686018427387904").collect()} == {2**61, None}
    assert repair_reports(turns.limit(0)).count() == 0
