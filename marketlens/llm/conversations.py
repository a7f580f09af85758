"""Repair of conversations whose turns are blank, repeated or in the wrong role.

A sound conversation has the roles `(s?(ua)+)?`: an optional system message, then user and assistant in turn. Faulty
ones get the cheapest edits that make them so. Their turns are aligned to every feasible length of that alternating
string (Wagner-Fischer), within the band of cells that a path as cheap as the best one so far can reach (Ukkonen). Of
equally cheap edits, the audit that comes first in the alphabet counts.

Long conversations are aligned in blocks of turns, from every role that could go before a block to every role that it
could end on, and the blocks are joined in pairs. So the work grows with the number of turns, not with its square.

A turn is one byte until its edit is known. Texts are read once more after that, in order, and never held together:
what a task keeps of a conversation is its audit, which is part of the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marketlens.llm.graph import store
from marketlens.session import new_run_folder

#: Costs of edits. An undeleted turn that breaks off costs 1 more.
DELETE, INSERT, REROLE, BROKEN_OFF = 3, 2, 2, 1
#: Conversations of up to so many turns are aligned whole, longer ones in blocks.
WHOLE, BLOCK = 16, 8
#: White space, and the marks that end a sentence.
SPACE, STOPS = " \t\n\x0b\x0c\r", ".!?"
ROLES = {"u": "user", "a": "assistant"}
#: What can go before a turn: nothing, a system message, a user or an assistant turn. A sound end is "" or "a".
BEFORE = ("", "s", "u", "a")

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _edits(turn: str, wanted: str) -> tuple[tuple[str, int], ...]:
    """Edits other than deletion that turn a turn into the wanted role, with their costs.

    A turn is s, u, a or x (any other role), upper-case if it breaks off, or - if it must go.
    """
    if turn == "-":
        return ()
    more = BROKEN_OFF if turn.isupper() else 0
    if turn.lower() == wanted:
        return (("K", more),)
    return (("R", REROLE + more),) if wanted in ROLES else ()


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that give the turns the roles `target`: cost and audit, none if they cost over `limit`."""
    n, m = len(turns), len(target)
    far = limit + 1
    cost = [[far] * (m + 2) for _ in range(n + 2)]

    def least(excess: int) -> int:
        return excess * INSERT if excess > 0 else -excess * DELETE

    for i in range(n, -1, -1):
        # Beyond the band, evening out the lengths before and after a cell costs more than the limit.
        for j in range(min(m, i + limit // INSERT), max(-1, i - limit // DELETE - 1), -1):
            if least(j - i) + least(m - j - (n - i)) > limit:
                continue
            if i == n and j == m:
                cost[i][j] = 0
                continue
            best = cost[i + 1][j] + DELETE if i < n else far
            if j < m and target[j] in ROLES:
                best = min(best, cost[i][j + 1] + INSERT)
            if i < n and j < m:
                for _, price in _edits(turns[i], target[j]):
                    best = min(best, cost[i + 1][j + 1] + price)
            cost[i][j] = min(best, far)
    if cost[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:  # D, I, K, R: the first that is on a cheapest path
        left = cost[i][j]
        if i < n and cost[i + 1][j] + DELETE == left:
            edit = "D"
        elif j < m and target[j] in ROLES and cost[i][j + 1] + INSERT == left:
            edit = "I"
        else:
            edit = next(e for e, price in _edits(turns[i], target[j]) if cost[i + 1][j + 1] + price == left)
        audit.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return cost[0][0], "".join(audit)


def _targets(before: str, length: int) -> Iterator[str]:
    """Role strings of a length that may follow `before`."""
    alternating = "au" * length if before == "u" else "ua" * length
    yield alternating[:length]
    if before == "" and length:
        yield ("s" + alternating)[:length]


def _ends_within(turns: str, before: str, limit: int) -> dict[str, tuple[int, str]]:
    """Cheapest cost and audit of a block for each role that it can end on for at most `limit`."""
    found: dict[str, tuple[int, str]] = {}
    n = len(turns)
    for off in range(limit // INSERT + 1):
        for length, price in {(n - off, DELETE), (n + off, INSERT)} if off else {(n, 0)}:
            for target in _targets(before, length) if length >= 0 else ():
                end = target[-1:] or before
                incumbent = found[end][0] if end in found else limit
                aligned = align(turns, target, incumbent) if price * off <= incumbent else None
                if aligned:
                    found[end] = min(found.get(end, aligned), aligned)
    return found


@lru_cache(maxsize=1 << 16)
def _align_whole(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair."""
    limit = 4
    while True:
        found = _ends_within(turns, "", limit)
        if sound := [found[end] for end in ("", "a") if end in found]:
            return min(sound)
        limit *= 2


@lru_cache(maxsize=1 << 16)
def _align_block(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The ends of a block that can be part of a cheapest repair.

    From any end, two inserted turns or an inserted turn and a deleted system message lead to what another end could
    go on to. So an end that costs more than that over the cheapest is never worth it.
    """
    limit = 4
    while not (found := _ends_within(turns, before, limit)):
        limit *= 2
    return _ends_within(turns, before, min(found.values())[0] + INSERT + DELETE)


Table = dict[str, dict[str, tuple[int, str]]]


def _join(left: Table, right: Table) -> Table:
    joined: Table = {}
    for before, ends in left.items():
        best: dict[str, tuple[int, str]] = {}
        for middle, (cost, audit) in ends.items():
            for end, (more, rest) in right[middle].items():
                both = (cost + more, audit + rest)
                best[end] = min(best.get(end, both), both)
        joined[before] = best
    return joined


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the repair of a whole conversation."""
    if len(turns) <= WHOLE:
        return _align_whole(turns)
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
    tables = [{b: _align_block(block, b) for b in (BEFORE if k else BEFORE[:1])} for k, block in enumerate(blocks)]
    while len(tables) > 1:
        pairs = [_join(a, b) for a, b in zip(tables[::2], tables[1::2], strict=False)]
        tables = pairs + tables[2 * len(pairs) :]
    return min(tables[0][""][end] for end in ("", "a") if end in tables[0][""])


def _judge(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts, cost and audit of each conversation, from its turns in order. A row without an initial only names it."""
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        codes, faults, illegal, previous = bytearray(), dict.fromkeys("bdt", 0), 0, None
        first = last = None
        distinct = 0
        for _, turn, initial, fault in turns:
            if initial is None:
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            if fault:
                faults[fault] += 1
            code = initial if initial in ("s", "u", "a") else "x"
            codes += ("-" if fault in ("b", "d") else code.upper() if fault == "t" else code).encode()
        gaps = last - first + 1 - distinct if distinct else 0
        yield conversation, gaps, *faults.values(), illegal, *cheapest_edits(codes.decode())


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns, from each conversation's audit and then its turns in order."""
    conversation, audit, at, before, place = None, "", 0, "", 0
    for row in rows:
        if row[3] is not None:
            (conversation, _, _, audit), at, before, place = row, 0, "", 0
        else:
            _, role, text, _ = row
            edit = audit[at]
            at += 1
            if edit == "R":
                role = ROLES["a" if before == "u" else "u"]
            if edit != "D":
                yield conversation, place, role, text, edit
                before, place = role[0], place + 1
        while audit[at : at + 1] == "I":
            before = "a" if before == "u" else "u"
            yield conversation, place, ROLES[before], "", "I"
            at, place = at + 1, place + 1


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """SHA-256 of each conversation's lines `role:text`."""
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, role, text in turns:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()


def _stream(
    df: DataFrame, columns: list[str], work: Callable[[Iterator[tuple]], Iterator[tuple]], found: str
) -> DataFrame:
    """Run `work` over the rows of each partition one by one. The result has the conversation and the columns `found`."""
    schema = T.StructType([df.schema["conversation"], *T.StructType.fromDDL(found)])
    types = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out = work(rows)
        while some := list(islice(out, 1024)):
            arrays = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return df.select("conversation", *columns).mapInArrow(run, schema)


def _in_order(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """All rows of a conversation one after another: the one that heads it, then its turns (nulls first)."""
    both = heads.withColumn("is_turn", F.lit(False)).unionByName(rows.withColumn("is_turn", F.lit(True)), True)
    return both.repartition("conversation").sortWithinPartitions(
        "conversation", "is_turn", "turn", "role", "head", "key", "key2"
    )


class Repair:
    """Repaired conversations: `turns` and `conversations`, two DataFrames.

    `rows` has a turn per row; rows of one conversation are taken by `turn_col` (nulls first), tied ones by role and
    text. A null role or text reads as one space. Each turn counts with its first fault: blank (no text but white
    space), duplicate (role and text seen earlier in the conversation) or truncated (it doesn't end on . ! or ?).
    Blank and duplicate turns are always deleted.

    * `conversations`: conv_col, gaps (turn numbers missing between the first and the last), blank, duplicate,
      truncated, illegal (neighbours that can't follow each other), cost and audit: the edits in order, K for keep,
      R for another role, D for delete and I for an inserted turn without text.
    * `turns`: conv_col, place (from 0), role, text and edit of every turn that is left or new.

    `every` names conversations that must have a result though they may have no rows: it is all zeros then. A null
    conversation is one like any other; an empty table gives empty results. Other columns don't matter. The counts
    are stored below spark.checkpoint.dir.
    """

    def __init__(
        self,
        rows: DataFrame,
        conv_col: str = "conv_id",
        turn_col: str = "turn",
        role_col: str = "role",
        text_col: str = "text",
        every: DataFrame | None = None,
    ):
        columns = {"conversation": conv_col, "turn": turn_col, "role": role_col, "text": text_col}
        rows = rows.select(*[F.col(f"`{name}`").alias(plain) for plain, name in columns.items()])
        rows = rows.withColumns({c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")}).withColumns(
            # Two hashes tell messages apart; the head puts tied turns into the order of their texts.
            {"head": F.substring("text", 1, 32), "key": F.xxhash64("role", "text"), "key2": F.xxhash64("text", "role")}
        )
        self._rows, self._name = rows, conv_col
        heads = (every if every is not None else rows.select("conversation").limit(0)).toDF("conversation").distinct()

        said = F.rtrim("text", F.lit(SPACE))
        same = Window.partitionBy("conversation", "key", "key2").orderBy("turn")
        ends = F.substring(said, -1, 1)
        light = rows.select(
            "conversation", "turn", "role", "head", "key", "key2", F.substring("role", 1, 1).alias("initial"), ends.alias("end")
        ).withColumn("times", F.row_number().over(same))
        fault = F.when(F.col("end") == "", "b").when(F.col("times") > 1, "d").when(~F.col("end").isin(*STOPS), "t")
        judged = _stream(
            _in_order(light.withColumn("fault", fault), heads),
            ["turn", "initial", "fault"],
            _judge,
            ", ".join(f"{c} long" for c in COUNTS) + ", audit string",
        )
        self._judged = store(judged, new_run_folder(rows.sparkSession, "conversations") + "/audits")
        self._turns = _stream(
            _in_order(rows, self._judged.select("conversation", "audit")),
            ["role", "text", "audit"],
            _apply,
            "place long, role string, text string, edit string",
        )

    @property
    def conversations(self) -> DataFrame:
        return self._judged.withColumnRenamed("conversation", self._name)

    @property
    def turns(self) -> DataFrame:
        return self._turns.withColumnRenamed("conversation", self._name)

    def digests(self) -> DataFrame:
        """`conversations` with repaired_sha256, the SHA-256 of the repaired lines `role:text`."""
        found = _stream(self._turns, ["place", "role", "text"], _digest, "repaired_sha256 string")
        found = found.withColumnRenamed("conversation", "of")
        joined = self._judged.join(found, F.col("conversation").eqNullSafe(F.col("of")), "left").drop("of")
        none = F.lit(hashlib.sha256().hexdigest())
        return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", none)).withColumnRenamed(
            "conversation", self._name
        )
