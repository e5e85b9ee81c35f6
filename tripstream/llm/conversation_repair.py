"""Repair of chat conversations whose turns are missing, repeated or cut short.

A sound conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn.  The cheapest edits that make it so are found by
iterative-deepening A*: a depth-first search that tries edits in ASCII order under
a rising cost bound, with a table of what each failed state is known to need at
least.  The first path that ends well is therefore the cheapest, and of equally
cheap ones the first in ASCII order.

Long conversations are cut into blocks of some dozen turns, which are searched
by different tasks.  A block first gives the cost from each state in which it may
begin to each in which it may end.  Going backwards over the few numbers of each
block gives what is still to pay behind it; with that the edits of every block are
those of the whole conversation's cheapest repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.session import checkpoint

#: What each edit costs.  A turn that is cut short and not deleted costs more.
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
CUT_SHORT = 5

#: What a conversation may end with so far: nothing, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)

#: The turn that may follow in each state, besides a system turn at the start.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Turns inserted behind the last one, by state, and their cost.
TAILS = ("", "II", "I", "")
TAIL_COSTS = tuple(INSERT * len(tail) for tail in TAILS)

#: Up to two to the power of this many turns are searched at once.
BLOCK_BITS = 6

#: More than any repair costs.
NEVER = 1 << 50

#: Code of a turn that must be deleted.  Others have the initial of their role, in
#: upper case if the turn is cut short.
VOID = "-"

SPACES = " \t\n\u000b\f\r"


def after_keeping(state: int, role: str) -> int | None:
    """The state after a turn whose role begins with ``role``; None if it can't follow."""
    if role == "s":
        return SYSTEM if state == NOTHING else None
    after = {"u": USER, "a": ASSISTANT}.get(role)
    return after if after == FOLLOWS[state] else None


class Search:
    """Cheapest edits of the turns ``codes``, with ``ends`` still to pay behind
    them in each state."""

    def __init__(self, codes: str, ends: Sequence[int]):
        self.codes = codes
        #: The least cost that each place and state is known to need.
        self.needs = [list(ends)]
        forced = min(ends)
        for code in reversed(codes):
            forced += DELETE if code == VOID or code.isupper() else 0
            self.needs.append([forced] * 4)
        self.needs.reverse()

    def _edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost, next place and next state of each edit, in ASCII order."""
        code, follows = self.codes[at], FOLLOWS[state]
        yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, follows
        if code != VOID:
            extra = CUT_SHORT if code.isupper() else 0
            kept = after_keeping(state, code.lower())
            if kept is not None:
                yield "K", KEEP + extra, at + 1, kept
            yield "R", REROLE + extra, at + 1, follows

    def _within(self, budget: int, at: int, state: int) -> str | None:
        """The first edits from here on that cost at most ``budget``."""
        if at == len(self.codes):
            return ""
        least = NEVER
        for letter, cost, to, then in self._edits(at, state):
            if cost + self.needs[to][then] <= budget:
                rest = self._within(budget - cost, to, then)
                if rest is not None:
                    return letter + rest
            least = min(least, cost + self.needs[to][then])
        self.needs[at][state] = least
        return None

    def cheapest(self, state: int) -> tuple[int, str]:
        """The least cost from ``state`` on, and its first edits."""
        while True:
            bound = self.needs[0][state]
            edits = self._within(bound, 0, state)
            if edits is not None:
                return bound, edits


@lru_cache(maxsize=50_000)
def costs_between(codes: str) -> tuple[int, ...]:
    """The cost from each state before ``codes`` to each state behind them."""
    costs = []
    for end in STATES:
        search = Search(codes, [0 if state == end else NEVER for state in STATES])
        for state in STATES:
            # Nothing leads back to the start, and only a turn kept there to a system turn.
            first = end == NOTHING and state != NOTHING
            system = end == SYSTEM and state != SYSTEM and (state != NOTHING or "s" not in codes.lower())
            costs.append(NEVER if first or system else search.cheapest(state)[0])
    return tuple(costs[end * 4 + state] for state in STATES for end in STATES)


@lru_cache(maxsize=50_000)
def edits_from(codes: str, ends: tuple[int, ...]) -> tuple[str, ...]:
    """The first cheapest edits of ``codes`` from each state before them."""
    search = Search(codes, ends)
    return tuple(search.cheapest(state)[1] for state in STATES)


def apply_edits(codes: str, edits: str, state: int) -> tuple[list[tuple[str, str | None]], int]:
    """For each turn the letters of the edits up to its own and its new role (None
    if it keeps its own or goes), and the state behind them."""
    found, letters = [], ""
    for letter in edits:
        letters += letter
        if letter == "I":
            state = FOLLOWS[state]
            continue
        code, role = codes[len(found)], None
        if letter == "K":
            state = after_keeping(state, code.lower())
        elif letter == "R":
            state = FOLLOWS[state]
            role = ROLES[state]
        found.append((letters, role))
        letters = ""
    return found, state


def order_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their ``place`` in one order over
    all conversations: by turn, nulls first, equal ones by role and text.

    The turns are dealt out by ranges, so a very long conversation is spread over
    several tasks.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return checkpoint(ordered.withColumn("place", F.monotonically_increasing_id()))


def find_faults(ordered: DataFrame) -> DataFrame:
    """Per ``place`` of ordered turns: conv_id, the role's ``initial`` and the first
    ``fault`` of blank, duplicate (role and text seen earlier) and truncated."""
    said = F.rtrim("text", F.lit(SPACES))
    rows = ordered.select(
        "conv_id", "place", "role", F.sha2("text", 256).alias("digest"),
        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    marked = rows.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return marked.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def _code(initial: Column, fault: Column) -> Column:
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), VOID).when(fault == "truncated", F.upper(known)).otherwise(known)


def _with_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(costs=[list(costs_between(codes)) for codes in batch["codes"]])


def _with_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks, the last of a conversation first, with what is to pay behind them."""
    last, ends = None, TAIL_COSTS
    for batch in batches:
        found = []
        for group, costs in zip(batch["conversation"], batch["costs"], strict=True):
            ends = ends if group == last else TAIL_COSTS
            last = group
            found.append(list(ends))
            ends = tuple(min(costs[state * 4 + end] + ends[end] for end in STATES) for state in STATES)
        yield batch.drop(columns="costs").assign(ends=found)


def _with_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [list(edits_from(codes, tuple(ends))) for codes, ends in zip(batch["codes"], batch["ends"], strict=True)]
        yield batch.drop(columns="ends").assign(edits=found)


def _chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of every turn, from blocks in order."""
    last, state = None, NOTHING
    for batch in batches:
        rows = []
        for group, places, codes, edits, closes in batch[["conversation", "places", "codes", "edits", "closes"]].itertuples(index=False):
            state = state if group == last else NOTHING
            last = group
            found, state = apply_edits(codes, edits[state], state)
            rows += [(place, *edit, "") for place, edit in zip(places, found, strict=True)]
            if closes:
                rows[-1] = (*rows[-1][:3], TAILS[state])
        yield pd.DataFrame(rows, columns=["place", "edits", "new_role", "tail"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text) with its ``place`` in
    order, its ``fault`` if any, and the cheapest repair: ``edits`` ends with D, K or
    R for a turn that is deleted, kept or given the role ``new_role``, after an I for
    each turn without text that is inserted before it; ``tail`` has an I for each one
    inserted behind the last turn.

    Null roles and texts count as one space.  Turns without a number come first,
    turns that share one are ordered by role and text.  Blank and repeated turns are
    always deleted.  An empty table gives no rows.
    """
    ordered = order_turns(turns)
    faults = checkpoint(find_faults(ordered))
    # A conversation's first place tells it from others, also where it has no id.
    ids = faults.groupBy(F.col("conv_id").alias("id"))
    begins = ids.agg(F.min("place").alias("conversation"), F.max("place").alias("end"))
    turn = F.struct("place", _code(F.col("initial"), F.col("fault")).alias("code"))
    block = F.shiftright("place", BLOCK_BITS).alias("block")
    blocks = faults.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    named = blocks.join(begins, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conversation", "block", F.col("turns.place").alias("places"), F.array_join("turns.code", "").alias("codes"),
        (F.element_at("turns.place", -1) == F.col("end")).alias("closes"),
    )
    columns = "conversation long, block long, places array<long>, codes string, closes boolean"
    costs = named.mapInPandas(_with_costs, f"{columns}, costs array<long>")
    backwards = costs.repartition("conversation").sortWithinPartitions("conversation", F.desc("block"))
    # Dealt out anew, so that the blocks of a long conversation are searched side by side.
    spread = backwards.mapInPandas(_with_ends, f"{columns}, ends array<long>").repartition("conversation", "block")
    edits = spread.mapInPandas(_with_edits, f"{columns}, edits array<string>")
    forwards = edits.repartition("conversation").sortWithinPartitions("conversation", "block")
    chosen = forwards.mapInPandas(_chosen, "place long, edits string, new_role string, tail string")
    return ordered.join(faults.select("place", "fault"), "place").join(chosen, "place")


class _Report:
    """Figures of one conversation, added up turn by turn."""

    def __init__(self, place: int):
        self.place, self.counts = place, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first, self.last = 0, None, None
        self.illegal, self.cost, self.initial = 0, 0, None
        self.audit, self.digest, self.state, self.lines = [], hashlib.sha256(), NOTHING, 0

    def _line(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def _insert(self, letters: str) -> None:
        for _ in letters:
            self.state = FOLLOWS[self.state]
            self._line(ROLES[self.state], "")
            self.cost += INSERT

    def add(self, turn, role: str, text: str, fault: str | None, edits: str, new_role: str | None, tail: str) -> None:
        if not pd.isna(turn) and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        if fault:
            self.counts[fault] += 1
        self._insert(edits[:-1])
        self.cost += {"D": DELETE, "K": KEEP, "R": REROLE}[edits[-1]]
        if edits[-1] != "D":
            self.cost += CUT_SHORT if fault == "truncated" else 0
            self.state = after_keeping(self.state, role[:1]) if new_role is None else FOLLOWS[self.state]
            self._line(new_role or role, text)
        self._insert(tail)
        self.audit.append(edits + tail)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.last - self.first) + 1 - self.turns
        return (self.place, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: missing turn
    numbers (``gaps``), turns with each fault, neighbours whose roles can't follow
    each other (``illegal``), the repair's ``cost``, all its edits (``audit``) and the
    SHA-256 of the repaired ``role:text`` lines.

    A digest covers the conversation from its first turn to its last, so one task
    reads it, but as a stream: it holds no more than the audit.
    """
    columns = ["place", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = f"{', '.join(f'{c} long' for c in columns[:7])}, audit string, repaired_sha256 string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        report = None
        for batch in batches:
            done = []
            for place, starts, *turn in batch.itertuples(index=False):
                if starts:
                    if report:
                        done.append(report.row())
                    report = _Report(place)
                report.add(*turn)
            yield pd.DataFrame(done, columns=columns)
        if report:
            yield pd.DataFrame([report.row()], columns=columns)

    begins = repaired.groupBy("conv_id").agg(F.min("place").alias("place"))
    rows = repaired.join(begins.select("place", F.lit(True).alias("starts")), "place", "left").select(
        "conv_id", "place", F.coalesce("starts", F.lit(False)).alias("starts"),
        "turn", "role", "text", "fault", "edits", "new_role", "tail",
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("conv_id")
    return begins.join(ordered.mapInPandas(read, schema), "place").drop("place")
