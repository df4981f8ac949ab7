"""Packing tokenised documents into as few fixed-length training sequences as possible.

Pieces are dealt out at random to groups of bounded size and each group is packed by bin completion:
the largest piece left opens a sequence, the undominated ways to fill its room are enumerated, best
fit first, and branches that waste more than a better solution could afford are cut. Best-fit
decreasing gives the first solution to beat. Random groups of thousands of pieces mix all lengths, so
the groups together lose at most about one sequence each against packing everything at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.llm.byte_pairs import tokenize
from routefold.session import materialize

CAPACITY = 2048
GROUP_PIECES = 20_000
SEARCH_STEPS = 50_000


class _Stock:
    """How many pieces of each size are left, with bit sets that answer size questions at once."""

    def __init__(self, sizes: list[int], capacity: int, steps: int):
        self.capacity, self.count, self.bits, self.mirror = capacity, [0] * (capacity + 1), 0, 0
        self.steps = steps
        for s in sizes:
            self.put(s)

    def put(self, size: int) -> None:
        self.count[size] += 1
        if self.count[size] == 1:
            self.bits |= 1 << size
            self.mirror |= 1 << self.capacity - size

    def take(self, size: int) -> None:
        self.count[size] -= 1
        if not self.count[size]:
            self.bits ^= 1 << size
            self.mirror ^= 1 << self.capacity - size

    def fillings(self, room: int, most: int, waste: int) -> Iterator[tuple[int, ...]]:
        """Ways to fill ``room`` with pieces of at most ``most``, leaving at most ``waste``; best fit first.

        Only maximal fillings count, and one piece that fits exactly dominates every other filling.
        The stock must be as it was when the next filling is asked for. Ends when ``steps`` run out.
        """
        self.steps -= 1
        if room <= most and self.bits >> room & 1 or not room:
            yield (room,) if room else ()
            return
        fits = self.bits & (2 << min(room, most)) - 1
        if not fits:
            if room <= waste:
                yield ()
            return
        both = fits & self.mirror >> self.capacity - room  # sizes whose partner for an exact fit is there
        while both:
            a = both.bit_length() - 1
            b = room - a
            if b > a:
                break
            if a != b or self.count[a] > 1:
                yield a, b
            both ^= 1 << a
        while fits and self.steps > 0:
            a = fits.bit_length() - 1
            self.take(a)
            for rest in self.fillings(room - a, a, waste):
                self.put(a)
                yield a, *rest
                self.take(a)
            self.put(a)
            fits ^= 1 << a


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each piece joins the fullest sequence that still has room for it."""
    rooms: dict[int, list[list[int]]] = {}
    bits, out = 0, []
    for size in sorted(sizes, reverse=True):
        fits = bits >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            sequence = rooms[room].pop()
            if not rooms[room]:
                bits ^= 1 << room
        else:
            room = capacity
            out.append(sequence := [])
        sequence.append(size)
        rooms.setdefault(room - size, []).append(sequence)
        bits |= 1 << room - size
    return out


def complete_bins(sizes: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Sequences, as lists of sizes, that hold all pieces; the best found within a number of search steps.

    ``steps`` bounds the work spent on doing better than best-fit decreasing; pieces are never left out. The search ends early once no packing can be shorter.
    """
    total = sum(sizes)
    fewest = -(-total // capacity)
    best = best_fit(sizes, capacity)
    stock, chosen, open_, wasted = _Stock(sizes, capacity, steps + 2 * len(sizes)), [], [], 0

    def undo() -> int:
        """Reopen the sequence filled last; returns its waste."""
        for s in chosen[-1][1:]:
            stock.put(s)
        return capacity - sum(chosen.pop())

    while len(best) > fewest and stock.steps > 0:
        spare = (len(best) - 1) * capacity - total  # what a solution with one sequence less may waste
        stock.steps -= 1
        if not stock.bits and len(open_) == len(chosen):
            best = [list(c) for c in chosen]
            wasted -= undo()
            continue
        if len(open_) == len(chosen):  # a new sequence, opened by the largest piece left
            largest = stock.bits.bit_length() - 1
            stock.take(largest)
            open_.append((largest, stock.fillings(capacity - largest, largest, spare - wasted)))
        largest, fillings = open_[-1]
        filling = next(fillings, None)
        if filling is None:
            open_.pop()
            stock.put(largest)
            if not chosen:
                break
            wasted -= undo()
        elif wasted + capacity - largest - sum(filling) <= spare:
            for s in filling:
                stock.take(s)
            chosen.append((largest, *filling))
            wasted += capacity - sum(chosen[-1])
    return best


def cut_documents(docs: DataFrame, vocabulary: Broadcast, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, tokens of every document, tokenised and ended by ``end_id``.

    Documents longer than ``capacity`` are cut into pieces of that length, the first of which may be
    shorter. A null or empty text is a single piece with only ``end_id``.
    """
    n = (F.length("tokens") / 4).cast("long")
    head = F.pmod(n - 1, F.lit(capacity)) + 1
    cuts = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / capacity))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("head") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("head")).otherwise(capacity)
    return (tokenize(docs, vocabulary, end_id=end_id)
            .select("doc_id", "tokens", head.alias("head"), F.explode(cuts).alias("piece"))
            .select("doc_id", F.col("piece").cast("int"), start.cast("long").alias("start"), length.cast("long").alias("length"),
                    F.substring("tokens", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("tokens")))


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``capacity``) with sequence_id and offset.

    The pieces are written to the checkpoint folder first, so they are made once; input columns named
    sequence_id or offset are replaced. An empty table gives an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="packing_group")
        by_size = {s: list(i) for s, i in rows.groupby("length").indices.items()}
        order, sequence, offset = [], [], []
        for k, sizes in enumerate(complete_bins(rows["length"].tolist(), capacity)):
            at = 0
            for s in sizes:
                order.append(by_size[s].pop())
                sequence.append(key[0] << 32 | k)
                offset.append(at)
                at += s
        return rows.iloc[order].assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    group = F.pmod(F.xxhash64(*[c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"], F.lit(7)), F.lit(groups))
    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInPandas(run, schema)
