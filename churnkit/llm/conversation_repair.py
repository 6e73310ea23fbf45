"""Repair the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns can be kept (K, free), get the role user or assistant (R, 2),
or be deleted (D, 3; a must for blank and repeated ones); empty turns of these two roles
can be inserted anywhere (I, 2).  A turn that stays although its text is cut off costs 1
more.  Of equally cheap repairs the one whose letters sort first is taken.

Conversations are parsed by weighted CYK.  The grammar is in Chomsky normal form: a
nonterminal (p, q) stands for turns that lead from state p of a conversation to state q,
and (p, q) -> (p, r) (r, q) for every r.  Each span of turns has a cell with the cheapest
(cost, letters) of every nonterminal, closed under insertions on both sides.  Cells are
combined bottom-up by span length.  As there is a nonterminal for each pair of states, every
way to divide a span gives the same cell, and one is enough: neighbours are joined until
one span is left.  So a conversation of any length takes a number of steps in proportion,
and parts of a long one are parsed in different tasks.

Turns are ordered by their number, those without one first, equal ones by role and
the first 32 characters of the text.  Null roles and texts count as empty.  Columns other than conv_id,
turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.components import stored

SPACE = " \t\n\x0b\f\r"
#: Where a turn of each role leads from the start (0), a system (1), user (2) or assistant turn (3).
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
COMPLETE = (0, 3)
LEGAL = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
NAMES = {0: "user", 1: "user", 2: "assistant", 3: "user"}

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    found: Cell = {}
    for (p, r), (cost, letters) in left.items():
        for (other, q), (more, following) in right.items():
            if r == other and ((p, q) not in found or (cost + more, letters + following) < found[p, q]):
                found[p, q] = cost + more, letters + following
    return found


def insertions() -> Cell:
    """The cell of a span without turns."""
    one = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    return joined(one, one)


@lru_cache(maxsize=None)
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, from its role's initial and its fault: blank (b), repeated
    (r), cut off (c) or none."""
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault not in "br":
        extra = CUT_OFF if fault == "c" else 0
        edits += [((p, q), (REROLE + extra, "R")) for (p, other), q in STEPS.items() if other != "s"]
        edits += [((p, q), (KEEP + extra, "K")) for (p, own), q in STEPS.items() if own == role]
    cell: Cell = {}
    for pair, edit in edits:
        cell[pair] = min(edit, cell.get(pair, edit))
    return joined(joined(insertions(), cell), insertions())


def together(cells: list[Cell]) -> Cell:
    """The cell of all spans, joined bottom-up."""
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else insertions()


def parse(turns: str) -> Cell:
    """The cell of turns given as two characters each (see ``turn_cell``)."""
    return together([turn_cell(*turns[i : i + 2]) for i in range(0, len(turns), 2)])


@lru_cache(maxsize=100_000)
def short_parse(turns: str) -> Cell:
    return parse(turns)


def cheapest(cell: Cell) -> tuple[int, str]:
    return min(cell[0, q] for q in COMPLETE if (0, q) in cell)


def state_after(state: int, turns: str, letters: str) -> int:
    """The state that repaired ``turns`` lead to."""
    stay = len(letters) - letters.count("D")
    if state == 0 and stay and (first := re.search("[^D]", letters))[0] == "K" and turns[2 * first.start()] == "s":
        state, stay = 1, stay - 1
    return state if stay == 0 else 3 - stay % 2 if state != 2 else 2 + stay % 2


def repaired_turns(state: int, turns: str, letters: str) -> list[tuple[str, int | None, str | None]]:
    """Letter, index of the turn (None for a new one) and new role of every turn that stays."""
    out, at = [], 0
    for letter in letters:
        if letter != "D":
            out.append((letter, None if letter == "I" else at, None if letter == "K" else NAMES[state]))
            state = 1 if state == 0 and letter == "K" and turns[2 * at] == "s" else STEPS[state, NAMES[state][0]]
        at += letter != "I"
    return out


def parts_of(letters: str, counts: list[int]) -> list[str]:
    """Cut the letters of a conversation into those of its parts, by their number of turns."""
    if len(counts) == 1:
        return [letters]
    ends = np.flatnonzero(np.frombuffer(letters.encode(), np.uint8) != ord("I")) + 1
    cuts = [0, *(int(ends[n - 1]) for n in np.cumsum(counts[:-1])), len(letters)]
    return [letters[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


class Repairs(NamedTuple):
    """``report`` has one row per conversation: gaps in the numbers of its turns, how many
    turns are blank, repeated (duplicate) and truncated, how many neighbours have roles that can't
    follow each other (illegal), and the cost and letters (audit) of its repair.  ``turns``
    are the repaired conversations: conv_id, position, role, text and the letter (edit)."""

    report: DataFrame
    turns: DataFrame


CELLS = "array<struct<first:int,last:int,cost:bigint,letters:string>>"
PART = f"place long, turns string, contents array<binary>, numbers long, low long, high long, cell {CELLS}"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def marked_turns(turns: DataFrame) -> DataFrame:
    """What the parser needs of each turn, without its text: two characters, and a hash of
    conversation, role and text (content).  Stored, as rows are told apart by a number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    shown = F.rtrim(text, F.lit(SPACE))
    fault = F.when(shown == "", "b").when(~F.right(shown, F.lit(1)).isin(*".!?"), "c").otherwise("o")
    initial = F.when(F.left(role, F.lit(1)).isin(*"sua"), F.left(role, F.lit(1))).otherwise("x")
    marked = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), content().alias("content"), initial.alias("initial"), fault.alias("fault"), F.left(text, F.lit(32)).alias("start"))
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "turns")
    first = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "row"))["row"]
    repeated = marked.groupBy("content").agg(first.alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = F.when((F.col("fault") != "b") & (F.col("row") != F.col("first")), "r").otherwise(F.col("fault"))
    return marked.join(repeated, "content", "left").select("conv_id", "turn", "role", "start", "content", "row", F.concat("initial", again).alias("marks"))


def content() -> F.Column:
    role = F.coalesce("role", F.lit(""))
    whole = F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.lit(" "), F.char_length(role).cast("string"), F.lit(" "), role, F.coalesce("text", F.lit("")))
    return F.unhex(F.md5(whole))


def repair_conversations(turns: DataFrame) -> Repairs:
    """Repair conversations given as one row per turn (conv_id, turn, role, text)."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = marked_turns(turns).orderBy("conv_id", "turn", "role", "start", "content", "row").select("conv_id", "turn", "content", "marks", F.monotonically_increasing_id().alias("place"))

    def parse_parts(batches):
        for batch in batches:
            ids, numbers, marks = (batch.column(n).to_pylist() for n in ("conv_id", "turn", "marks"))
            cuts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]] + [len(ids)]
            rows = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                own, known = "".join(marks[a:b]), [n for n in numbers[a:b] if n is not None]
                cell = (short_parse if b - a <= 32 else parse)(own)
                rows.append((own, len(set(known)), known[0] if known else None, known[-1] if known else None, [(p, q, c, s) for (p, q), (c, s) in cell.items()]))
            starts = pa.array(cuts[:-1])
            contents = pa.ListArray.from_arrays(pa.array(cuts if ids else [0], pa.int32()), batch.column("content"))
            own, count, low, high, cells = zip(*rows, strict=True) if rows else ((),) * 5
            columns = [batch.column("conv_id").take(starts), batch.column("place").take(starts), pa.array(own, pa.string()), contents]
            columns += [*(pa.array(c, pa.int64()) for c in (count, low, high)), pa.array(cells, ARROW_CELLS)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "turns", "contents", "numbers", "low", "high", "cell"])

    parts = stored(ordered.mapInArrow(parse_parts, f"conv_id {kind}, {PART}"), "parts")
    held = F.sort_array(F.collect_list(F.struct("place", "turns", "numbers", "low", "high", "cell")))

    def join_parts(batches):
        for batch in batches:
            rows = [conversation(own) for own in batch.column("parts").to_pylist()]
            columns = [pa.array([r[n] for r in rows], pa.int64()) for n in COUNTS]
            columns += [pa.array([r["audit"] for r in rows], pa.string()), pa.array([r["pieces"] for r in rows], ARROW_PIECES)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *COUNTS, "audit", "pieces"])

    whole = parts.groupBy("conv_id").agg(held.alias("parts"))
    counts = ", ".join(f"{n} long" for n in COUNTS)
    pieces = "pieces array<struct<place:bigint,state:int,position:bigint,letters:string>>"
    parsed = stored(whole.mapInArrow(join_parts, f"conv_id {kind}, {counts}, audit string, {pieces}"), "conversations")

    def edit(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                for i, (letter, at, role) in enumerate(repaired_turns(r["state"], r["turns"], r["letters"])):
                    rows.append((r["conv_id"], r["position"] + i, letter, role, None if at is None else r["contents"][at]))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv_id", "position", "edit", "new_role", "content"])

    edits = parsed.select(F.explode("pieces").alias("piece")).select("piece.*").join(parts.select("conv_id", "place", "turns", "contents"), "place")
    edits = edits.mapInArrow(edit, f"conv_id {kind}, position long, edit string, new_role string, content binary")
    texts = turns.select(content().alias("content"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.dropDuplicates(["content"])
    kept = edits.where("content is not null").join(texts, "content").withColumn("role", F.coalesce("new_role", "role"))
    new = edits.where("content is null").withColumn("text", F.lit("")).withColumnRenamed("new_role", "role")
    columns = ["conv_id", "position", "role", "text", "edit"]
    return Repairs(parsed.drop("pieces"), kept.select(columns).union(new.select(columns)))


ARROW_CELLS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
ARROW_PIECES = pa.list_(pa.struct([("place", pa.int64()), ("state", pa.int32()), ("position", pa.int64()), ("letters", pa.string())]))


def conversation(parts: list[dict]) -> dict:
    """The report of a conversation from its parts in order, and each part's share of the repair."""
    cells = [{(c["first"], c["last"]): (c["cost"], c["letters"]) for c in part["cell"]} for part in parts]
    cost, letters = cheapest(together(cells))
    found = dict.fromkeys(COUNTS, 0) | {"cost": cost, "audit": letters, "pieces": []}
    distinct, low, high, before = 0, None, None, ""
    state = position = 0
    for part, own in zip(parts, parts_of(letters, [len(p["turns"]) // 2 for p in parts]), strict=True):
        turns = part["turns"]
        roles, faults = before + turns[::2], turns[1::2]
        for name, mark in (("blank", "b"), ("duplicate", "r"), ("truncated", "c")):
            found[name] += faults.count(mark)
        found["illegal"] += sum(roles[i : i + 2] not in LEGAL for i in range(len(roles) - 1))
        if part["numbers"]:
            distinct += part["numbers"] - (part["low"] == high)
            low, high = part["low"] if low is None else low, part["high"]
        found["pieces"].append({"place": part["place"], "state": state, "position": position, "letters": own})
        state, before = state_after(state, turns, own), roles[-1]
        position += len(own) - own.count("D")
    found["gaps"] = high - low + 1 - distinct if distinct else 0
    return found


def transcript_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every conversation's lines ``role:text``, from rows like those of
    ``Repairs.turns``.  A conversation is read in order, a few turns at a time."""
    kind = turns.schema["conv_id"]
    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def digest(batches):
        current, held, names = None, None, ["conv_id", "sha256"]
        for batch in batches:
            done = []
            for own, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if held is None or own != current:
                    if held:
                        done.append((current, held.hexdigest()))
                    current, held = own, hashlib.sha256(line.encode())
                else:
                    held.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())]))
        if held:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": held.hexdigest()}], pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())]))

    return lines.mapInArrow(digest, T.StructType([kind, T.StructField("sha256", T.StringType())]))
