"""Packing documents into training sequences by vector best fit.

A sequence has room for so many tokens, documents and so much attention cost (the sum of the
squared lengths of its pieces). Pieces are taken by falling length; each goes to the open
sequence that it leaves with the least weighted norm of free room, among those that it fits in
every respect.

Pieces of one length are interchangeable, and so are sequences with equal room. So the plan is
made from the number of pieces of each length alone, for whole ranges of sequences at once: its
size follows the longest sequence, not the corpus. Each piece then looks up its place by its
rank among those of its length.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.stretches import ByteLevelEncoder, KnownStretches, stretch_pattern
from dockcast.llm.tables import runs_of_text, stored

TEXTS_AT_ONCE = 1_000_000  # bytes
WEIGHTS = (1.0, 0.01, 0.01)


@dataclass(frozen=True)
class Room:
    """What one sequence holds at most."""

    tokens: int
    documents: int
    attention: int

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


@dataclass
class Plan:
    """Places of all pieces, by rising length and rank; an entry holds until the next one.

    The pieces of an entry fill one sequence after the other, ``per_sequence`` in each.
    """

    length: np.ndarray
    rank: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence of each piece, and the tokens before it there."""
        at = np.searchsorted(self.length << 44 | self.rank, length << 44 | rank, side="right") - 1
        among = rank - self.rank[at]
        return self.sequence[at] + among // self.per_sequence[at], self.offset[at] + among % self.per_sequence[at] * length


def plan_sequences(counts: dict[int, int], room: Room, weights: tuple[float, float, float] = WEIGHTS) -> Plan:
    """Best fit of ``counts[length]`` pieces of each length, by falling length.

    A piece that fits best somewhere leaves even less room there, so the next one of its length
    follows it until no more fit. That places a whole range of equal sequences in one step.
    """
    whole = np.array([room.tokens, room.documents, room.attention], float)
    scale = np.array(weights) / whole**2
    free, ranges = np.zeros((0, 3)), np.zeros((0, 2), np.int64)  # room in each sequence of a range; its first sequence and their number
    entries, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, rank, left = np.array([length, 1, length**2], float), 0, counts[length]
        while left:
            after = free - need
            norms = np.where((after >= 0).all(axis=1), after**2 @ scale, np.inf)
            best = int(norms.argmin()) if len(norms) else -1
            if best < 0 or norms[best] == np.inf:
                per = int((whole // need).min())
                best, free, ranges = len(free), np.vstack([free, whole]), np.vstack([ranges, [opened, -(-left // per)]])
                opened += -(-left // per)
            had, (first, number) = free[best], ranges[best].tolist()
            per = int((had // need).min())
            placed = min(left, per * number)
            entries.append((length, rank, per, first, room.tokens - int(had[0])))
            filled, more = divmod(placed, per)
            parts = [(had - per * need, first, filled), (had - more * need, first + filled, int(more > 0))]
            parts.append((had, first + filled + (more > 0), number - filled - (more > 0)))
            parts = [part for part in parts if part[2] and (part[0] >= 1).all()]
            free = np.vstack([np.delete(free, best, axis=0), *(part[0] for part in parts)])
            ranges = np.vstack([np.delete(ranges, best, axis=0), *(part[1:] for part in parts)]).astype(np.int64)
            rank, left = rank + placed, left - placed
    entries.sort()
    return Plan(*np.array(entries, np.int64).reshape(-1, 5).T)


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, task, task_rank`` of every document.

    A document's ids end with ``end_id``. Only those with more than ``longest`` are cut, so that
    all pieces but the first are full. ``task_rank`` counts the pieces of one length in a task.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = ByteLevelEncoder(tokenizer_json), Counter(), TaskContext.get().partitionId()
        known = KnownStretches(lambda stretch: array("I", encoder(stretch)).tobytes(), stretch_pattern())
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for first, last in runs_of_text(batch.column("text"), TEXTS_AT_ONCE):
                rows = []
                for doc_id, text in zip(*(batch.column(c).slice(first, last - first).to_pylist() for c in ("doc_id", "text"))):
                    ids = b"".join([*known.of(text or ""), end])
                    tokens = len(ids) // 4
                    cuts = [0, *range((tokens - 1) % longest + 1, tokens + 1, longest)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], schema.replace(",", "").split()[::2])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, schema)


PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def packed_sequences(docs: DataFrame, tokenizer_json: str, end_id: int, room: Room, weights: tuple[float, float, float] = WEIGHTS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` of every piece.

    ``start`` counts the ids of the document before the piece, ``offset`` those before it in its
    sequence. Null and empty texts hold the end id alone. Rows are packed one by one, also those
    that share an id or have none. Very long texts become many full pieces; a text without
    spaces is encoded in one go, which takes memory in proportion to it. An empty table has no
    pieces; other columns are ignored.

    The pieces are written without their ids. The driver gets one number for each length.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, end_id, room.longest_piece), "sequence-pieces")
    of_tasks = stored(pieces.groupBy("length", "task").count(), "piece-counts")
    counts = {r["length"]: r["pieces"] for r in of_tasks.groupBy("length").agg(F.sum("count").alias("pieces")).collect()}
    plan = plan_sequences(counts, room, weights)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = of_tasks.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(bases, ["length", "task"]).select(*kept, (F.col("base") + F.col("task_rank")).alias("rank"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = plan.places(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, places)], [*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(of_batches, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
