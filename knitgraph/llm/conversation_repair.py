"""Repairs conversations whose turns are missing, doubled, blank, cut short or out of order.

A sound conversation may open with a system turn; then user and assistant take turns and the
assistant has the last word.  Among all ways to get there, each conversation is repaired at
the lowest total cost: a turn is kept, given the other role, deleted, or a turn without text
is inserted.

Each conversation's turns reach one task in order, last turn first.  The search carries the
cost of finishing from each of four states, so it needs no more memory for a conversation of
a million turns than for one of ten: turns and the choices made for them, one byte each, are
laid down in a temporary file when a conversation is long, and read back first turn first.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}  # delete, insert, keep, change the role
UNFINISHED = 3  # for every turn that stays although its text is cut short

# States are the initial of the last role so far.  Where two roles may follow, an inserted or
# changed turn becomes the user's.
_STATES = ("", "s", "u", "a")
_MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
_MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_AT_THE_END = (0, 6, 3, 0)  # what it costs to finish from each state when no turn is left
_TURNS_HELD = 20_000


def _choices(later: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs of finishing from each state before a turn, less the lowest, from those after it;
    and the first edit of the cheapest ways, two bits a state.  Ties go to the edit whose
    letter comes first, which settles the rest of the way too."""
    def edits(state: str) -> Iterator[tuple[int, str]]:
        yield COSTS["D"] + later[_STATES.index(state)], "D"
        if fault not in ("blank", "duplicate"):
            stays = UNFINISHED if fault == "truncated" else 0
            yield COSTS["R"] + stays + later[_STATES.index(_MADE[state])], "R"
            if initial and initial in _MAY_FOLLOW[state]:
                yield COSTS["K"] + stays + later[_STATES.index(initial)], "K"

    best = {state: min(edits(state)) for state in _STATES}
    for _ in _STATES:  # as many insertions in a row as could pay
        best = {state: min(found, (COSTS["I"] + best[_MADE[state]][0], "I")) for state, found in best.items()}
    lowest = min(cost for cost, _ in best.values())
    code = sum("DIKR".index(best[state][1]) << 2 * i for i, state in enumerate(_STATES))
    return tuple(best[state][0] - lowest for state in _STATES), code


class _Pile:
    """Items laid down one by one and taken up last first; many turns go to a file."""

    def __init__(self):
        self.top, self.turns, self.file, self.starts = [], 0, None, []

    def put(self, item: tuple, turns: int) -> None:
        self.top.append(item)
        self.turns += turns
        if self.turns > _TURNS_HELD:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.top, self.file)
            self.top, self.turns = [], 0

    def take(self) -> Iterator[tuple]:
        yield from reversed(self.top)
        for start in reversed(self.starts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """``(conversation, turn, role, text, fault, edit, new role)`` of every turn, first turn first,
    with the inserted ones in their places.  ``batches`` hold the last turn first."""
    known: dict[tuple, tuple] = {}

    def replay(conversation: str | None, pile: _Pile) -> Iterator[tuple]:
        state = ""

        def inserted() -> tuple:
            return conversation, None, None, "", None, "I", _NAMES[state]

        for turns, codes in pile.take():
            for (turn, role, text, fault), code in zip(reversed(turns), reversed(codes), strict=True):
                while (edit := "DIKR"[code >> 2 * _STATES.index(state) & 3]) == "I":
                    state = _MADE[state]
                    yield inserted()
                new_role = role
                if edit == "D":
                    new_role = None
                elif edit == "R":
                    state = _MADE[state]
                    new_role = _NAMES[state]
                else:
                    state = role[0]
                yield conversation, turn, role, text, fault, edit, new_role
        while state in ("s", "u"):
            state = _MADE[state]
            yield inserted()

    current, pile, costs = None, None, _AT_THE_END
    for batch in batches:
        ids = batch["conversation"]
        new = ids.ne(ids.shift()) & ~(ids.isna() & ids.shift().isna())
        starts = [0, *[i for i in new.to_numpy().nonzero()[0].tolist() if i], len(ids)]
        rows = list(zip(batch["turn"], batch["role"], batch["text"], batch["fault"], strict=True))
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if pile is None or ids.iat[start] != current:
                if pile is not None:
                    yield from replay(current, pile)
                current, pile, costs = ids.iat[start], _Pile(), _AT_THE_END
            codes = bytearray()
            for _, role, _, fault in rows[start:end]:
                key = costs, role[:1] if role else "", fault
                if key not in known:
                    known[key] = _choices(*key)
                costs, code = known[key]
                codes.append(code)
            pile.put((rows[start:end], bytes(codes)), end - start)
    if pile is not None:
        yield from replay(current, pile)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conversation", "place", "turn", "role", "text", "fault", "edit", "new_role"]
    rows, chars, place, before = [], 0, 0, object()
    for conversation, *turn in _edited(batches):
        place = place + 1 if conversation == before else 1
        before = conversation
        rows.append((conversation, place, *turn))
        chars += len(turn[2])
        if len(rows) == 10_000 or chars > 1 << 24:
            yield pd.DataFrame(rows, columns=names, dtype=object)
            rows, chars = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=names, dtype=object)


class _Report:
    """What is counted and hashed of one conversation while its turns go by."""

    FAULTS = ("blank", "duplicate", "truncated")
    COLUMNS = ("conversation", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256")

    def __init__(self, conversation: str | None):
        self.conversation = conversation
        self.faults = dict.fromkeys(self.FAULTS, 0)
        self.gaps = self.illegal = self.cost = 0
        self.last_turn = self.last_role = None
        self.edits, self.text, self.between = [], hashlib.sha256(), ""

    def add(self, turn: str | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += UNFINISHED if fault == "truncated" and edit != "D" else 0
            if self.last_role is not None and self.last_role + (role or "")[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = (role or "")[:1]
            if turn is not None:
                if self.last_turn is not None:
                    self.gaps += max(int(turn) - self.last_turn - 1, 0)
                self.last_turn = int(turn)
        if edit != "D":
            self.text.update(f"{self.between}{new_role}:{text}".encode("utf-8", "replace"))
            self.between = "\n"

    def row(self) -> tuple:
        return (self.conversation, self.gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits),
                self.text.hexdigest())


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    report, rows = None, []
    for conversation, *turn in _edited(batches):
        if report is None or report.conversation != conversation:
            if report is not None:
                rows.append(report.row())
            report = _Report(conversation)
            if len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=_Report.COLUMNS)
                rows = []
        report.add(*turn)
    if report is not None:
        rows.append(report.row())
        yield pd.DataFrame(rows, columns=_Report.COLUMNS)


def _by_conversation(turns: DataFrame, work: Callable, schema: str, conv_col: str, turn_col: str, role_col: str,
                     text_col: str) -> DataFrame:
    """``work`` over all turns, those of a conversation together and the last first."""
    rows = turns.select(F.col(conv_col).alias("id"), F.col(turn_col).cast("long").alias("number"),
                        F.col(role_col).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).repartition("id")
    # Equal texts meet by two hashes; the rows stay in the partition of their conversation.
    same = Window.partitionBy("id", F.xxhash64("role", "text"), F.hash("text", "role")).orderBy("number")
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(trimmed == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    marked = rows.withColumn("fault", fault)
    kind = marked.schema["id"].dataType.simpleString()
    # Ids and numbers travel as text: pandas has no whole numbers with NULL among them.
    last_first = marked.sortWithinPartitions("id", F.desc("number"), F.desc("role"), F.desc("text"),
                                            F.expr("fault <=> 'duplicate'").desc()).select(
        F.col("id").cast("string").alias("conversation"), F.col("number").cast("string").alias("turn"),
        "role", "text", "fault")
    return last_first.mapInPandas(work, schema).withColumn("conversation", F.col("conversation").cast(kind))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Every turn with its fault and its edit, and the turns that the repair inserts.

    Columns: the conversation, ``place`` (from 1), ``turn``, ``role``, ``text``, ``fault`` (blank,
    duplicate, truncated or NULL), ``edit`` (K, R, D or I) and ``new_role``.  The repaired
    conversation is the rows whose ``edit`` isn't D, with ``new_role`` as their role.

    Turns are taken by number, those without one first, equal numbers by role and text.  A NULL
    text is blank; a turn without a known role gets one or goes; turns without a conversation
    form one of their own.  An empty table gives an empty one.
    """
    schema = ("conversation string, place long, turn string, role string, text string, fault string, edit string, "
              "new_role string")
    found = _by_conversation(turns, _repaired, schema, conv_col, turn_col, role_col, text_col)
    return found.withColumn("turn", F.col("turn").cast("long")).withColumnRenamed("conversation", conv_col)


def repair_reports(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row a conversation about what :func:`repair_conversations` finds and does.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` the neighbours whose roles may not
    follow each other; ``cost`` is that of all edits, ``audit`` has their letters in order and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    schema = ("conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    return (_by_conversation(turns, _reports, schema, conv_col, turn_col, role_col, text_col)
            .withColumnRenamed("conversation", conv_col))
