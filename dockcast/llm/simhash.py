"""SimHash near-duplicates, found with covering masks so that no close pair is missed.

Each bit position gets a non-zero vector of ``radius + 1`` bits; each non-zero vector ``v`` of
that length gives a mask of the positions whose vector has an odd overlap with ``v``. Any
``radius`` positions leave some ``v`` that overlaps none of theirs oddly. So two fingerprints
that differ in ``radius`` bits or fewer agree on all bits of at least one mask, and meet in
the bucket for its value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockcast.llm.components import components
from dockcast.llm.tables import stored, task_count

BITS = 64
LARGEST_BUCKET = 20_000
LEVELS = 3
SMALL_RUN = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set if it is in over half of the shingles' hashes.

    A-Z are lower-cased; ASCII white space parts words. A shorter text is one shingle; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins, last)], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` of each whole text, the 64 bits as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, fingerprint long")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The masks of one level; each level spreads the bit positions anew."""
    vectors = np.arange(BITS) % (2 ** (radius + 1) - 1) + 1
    if level:
        vectors = np.random.default_rng(level).permutation(vectors)
    odd = lambda v: sum(1 << i for i, x in enumerate(vectors.tolist()) if (x & v).bit_count() % 2)
    return sorted({odd(v) for v in range(1, 2 ** (radius + 1))})


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _stars(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the members of a bucket as all its close pairs would, one per member."""
    left = values
    while len(left) > 1:
        first, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= radius
            found, left = left[near], left[~near]
            queue.extend(found)
            for one in found:
                yield first, one


def _bucket_links(radius: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_bucket, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def linked(bucket: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
            sizes = np.diff(cuts)
            left, right = [], []
            size = np.repeat(sizes, sizes)
            for gap in range(1, SMALL_RUN):  # short runs all at once
                at = np.flatnonzero((bucket[:-gap] == bucket[gap:]) & (size[gap:] <= SMALL_RUN)) if len(bucket) > gap else np.zeros(0, np.int64)
                at = at[np.bitwise_count(values[at] ^ values[at + gap]) <= radius]
                left.append(values[at])
                right.append(values[at + gap])
            for k in np.flatnonzero(sizes > SMALL_RUN):
                stars = np.array([*_stars(values[cuts[k] : cuts[k + 1]], radius)], np.uint64).reshape(-1, 2)
                left.append(stars[:, 0])
                right.append(stars[:, 1])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], schema=schema)

        for batch in batches:
            bucket = np.concatenate([held_bucket, batch.column("bucket").to_numpy()])
            values = np.concatenate([held, batch.column("value").to_numpy().view(np.uint64)])
            if len(bucket):  # the last bucket may go on in the next batch
                whole = int(np.searchsorted(bucket, bucket[-1]))
                if whole:
                    yield linked(bucket[:whole], values[:whole])
                held_bucket, held = bucket[whole:], values[whole:]
        if len(held):
            yield linked(held_bucket, held)

    return of_batches


def close_links(values: DataFrame, radius: int, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """Links ``a, b`` that join distinct 64-bit ``value``s as all pairs within ``radius`` would.

    Values meet in the buckets of the covering masks. Each bucket's close pairs are checked
    and reduced to one link per member. A bucket beyond ``largest_bucket`` is dealt out once
    more by the next level's masks on top of the bits already agreed on. This keeps every
    close pair, and halves the free bits each time, which bounds the buckets of the last level.
    """
    spark = values.sparkSession
    rest, links = values.select("value", F.lit(0).cast("long").alias("known")), None
    for level in range(LEVELS):
        masks = F.array(*[F.lit(_signed(m)).cast("long") for m in covering_masks(radius, level)])
        keyed = rest.select("value", F.explode(F.transform(masks, lambda m: m.bitwiseOR(F.col("known")))).alias("mask"))
        keyed = keyed.select("value", "mask", F.xxhash64("mask", F.col("value").bitwiseAND(F.col("mask"))).alias("bucket"))
        sizes = stored(keyed.groupBy("bucket").count().where("count > 1"), "bucket-sizes")
        last = level == LEVELS - 1 or sizes.where(F.col("count") > largest_bucket).isEmpty()
        shared = keyed.join(sizes, "bucket")
        fitting = shared if last else shared.where(F.col("count") <= largest_bucket)
        fitting = fitting.select("bucket", "value").repartition(task_count(spark), "bucket").sortWithinPartitions("bucket", "value")
        found = fitting.mapInArrow(_bucket_links(radius), "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            return links
        rest = stored(shared.where(F.col("count") > largest_bucket).select("value", F.col("mask").alias("known")).distinct(), "large-buckets")
    return links


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.
    Texts without words (null and empty ones too) all have fingerprint zero. Null ids are
    never the smallest unless a component has no other.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = hashed.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first_id"))
    first = stored(first, "distinct-fingerprints")
    roots = components(close_links(first.select("value"), radius)).withColumnRenamed("node", "value")
    grouped = first.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = grouped.join(smallest, "root").select(F.col("value").alias("fingerprint"), "component_id")
    return hashed.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one of smallest id.

    Columns stay as they are. Rows that share an id count as one document: one row stays,
    provided that one of them has the smallest id of its component. Rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words, radius).where("doc_id is not null")
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    ids = stored(found.groupBy("doc_id").agg(stays.alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1"), "duplicate-ids")
    kept = docs.join(ids.where("not stays"), "doc_id", "left_anti")
    repeated = ids.where("stays").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
