"""Document fingerprints from closed syncmers.

A k-mer (``SPAN`` code points) is chosen when the smallest hash among its inner substrings
(``INNER`` code points) is that of its first or last one. The choice depends on the k-mer
alone, so the same passage gives the same anchors wherever it stands, and every run of 44 code
points holds one. Shorter texts without any have one anchor for their whole content.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.tables import task_count, with_following_row

SPAN, INNER = 24, 4
BUCKETS_PER_TASK = 4
_BASE = 0x9E3779B97F4A7C15


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of the substrings that join each left one to the right one ``gap`` further on."""
    return left[: len(right) - gap] * np.uint64(pow(_BASE, gap, 1 << 64)) + right[gap:]


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions (code points) and 32-bit hashes of the chosen k-mers, in text order.

    A text without a chosen k-mer has one anchor for its whole content, an empty text none.
    """
    at, hashes = _chosen(text) if len(text) >= SPAN else ([], [])
    if len(at):
        return at, hashes
    whole = [zlib.crc32(text.encode("utf-8", "surrogatepass"))] if text else []
    return np.zeros(len(whole), dtype=np.int64), np.array(whole, dtype=np.uint32)


def _chosen(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The chosen k-mers of a text that holds at least one k-mer."""
    one = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    by_length = {1: one}
    for half in (1, 2, 4, 8):
        by_length[2 * half] = _joined(by_length[half], by_length[half], half)
    spans = _joined(by_length[16], by_length[SPAN - 16], 16)
    inner = _mixed(by_length[INNER])
    window = SPAN - INNER + 1
    least, width = inner, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = window - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[window - 1 :] == least))
    return at, (_mixed(spans[at]) >> np.uint64(32)).astype(np.uint32)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of distinct anchors in common, 0 to 1; two empty texts are alike."""
    left, right = np.unique(left), np.unique(right)
    if not len(left) + len(right):
        return 1.0
    return 2 * len(np.intersect1d(left, right, assume_unique=True)) / (len(left) + len(right))


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def document_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, positions, hashes`` of every text, for positional matching; null texts have none."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text or "") for text in batch.column("text").to_pylist()]
            arrays = [batch.column("doc_id"), pa.array([p for p, _ in found], pa.list_(pa.int64())), pa.array([h.astype(np.int64) for _, h in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "positions", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, positions array<long>, hashes array<long>")


_EDIT_COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind]) for name, kind in (c.split() for c in _EDIT_COLUMNS.split(", "))])
    held, rows = None, []
    for batch in batches:
        for echo, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("echo", "doc_id", "text"))):
            text = text or ""
            own = anchors(text)[1]
            if held:
                before_id, before, hashes = held
                swapped = len(before) // 2
                edited = before[: len(before) - swapped] + text[:swapped]
                edited_hashes = anchors(edited)[1]
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append((before_id, len(before), digest, as_text(hashes), as_text(edited_hashes), likeness(hashes, edited_hashes), likeness(hashes, own)))
            held = None if echo else (doc_id, text, own)
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are.

    The edit replaces the last half of a text by the start of the next document's, in
    descending ``doc_id``, and after the last document by that of the first. ``near_edited``
    and ``near_next`` compare the text with its edited copy and with the next document. Null
    texts count as empty, a lone document is its own successor, and rows that share an id
    follow each other by text. Texts are shuffled once.
    """
    tasks = task_count(docs.sparkSession)
    placed = with_following_row(docs.select(F.col("doc_id").cast("long"), "text"), BUCKETS_PER_TASK * tasks)
    placed = placed.repartition(tasks, "bucket").sortWithinPartitions("bucket", "echo", F.desc("doc_id"), "text")
    return placed.select("echo", "doc_id", "text").mapInArrow(_edits, _EDIT_COLUMNS)
