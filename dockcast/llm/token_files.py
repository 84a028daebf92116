"""Token ids in flat binary files with 64-bit document offsets.

``write_tokens`` leaves, for each bucket of ascending ``doc_id``, a file of unsigned ids and
one of document ends. Bucket bases are prefix sums of the buckets' lengths, so a document's
place in the whole sequence is its bucket's base plus its start there. The files are made to
be memory-mapped: the folder has to be mounted under one path on every machine.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.tables import new_folder, ordered_buckets, stored, task_count

NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id
WORDS_AT_ONCE, WORDS_KEPT = 20_000, 500_000
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
MARKS = string.punctuation
ROWS_AT_ONCE = 2_000


class WordwiseEncoder:
    """Encodes texts with a tokenizer whose tokens never hold or depend on white space.

    For such a tokenizer the ids of a text are those of its words in turn, so a distinct word
    is encoded once. Most words are letters with a few marks after them. The tokenizer's
    normalizer and splitter treat such letters one by one and part them from the marks, so
    its model is asked for the letters alone.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        letters = [chr(c) for c in range(0x100) if LETTERS.fullmatch(chr(c))]
        self.letters = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0] for c in letters})
        self.known: dict[str, list[int]] = {}
        self.marks: dict[str, list[int]] = {"": []}

    def _encoded(self, words: list[str]) -> list[list[int]]:
        found, others = [], []
        model, known, marks = self.tokenizer.model, self.known, self.marks
        for word in words:
            stem = word.rstrip(MARKS)
            ids = known.get(stem)
            if ids is None:
                if not LETTERS.fullmatch(stem):
                    others.append(len(found))
                    found.append(word)
                    continue
                ids = known[stem] = [token.id for token in model.tokenize(stem.translate(self.letters))]
            tail = word[len(stem) :]
            if tail not in marks:
                marks[tail] = self.tokenizer.encode(tail, add_special_tokens=False).ids
            found.append(ids + marks[tail] if tail else ids)
        whole = self.tokenizer.encode_batch_fast([found[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, whole):
            found[i] = encoding.ids
        if len(known) > WORDS_KEPT:
            known.clear()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        row = pc.list_parent_indices(split).to_numpy()
        words = pc.list_flatten(split).dictionary_encode()
        lengths, ids = [], [np.zeros(0, self.dtype)]
        for at in range(0, len(words.dictionary), WORDS_AT_ONCE):
            some = self._encoded(words.dictionary[at : at + WORDS_AT_ONCE].to_pylist())
            lengths += map(len, some)
            ids.append(np.array(list(chain.from_iterable(some)), self.dtype))
        lengths = np.array(lengths, np.int64)
        begins = np.cumsum(lengths) - lengths
        word = words.indices.to_numpy()
        per_word = lengths[word]
        ends = np.cumsum(per_word)
        places = np.arange(per_word.sum()) + np.repeat(begins[word] - ends + per_word, per_word)
        return np.concatenate(ids)[places], np.bincount(row, per_word, minlength=len(texts)).astype(np.int64)


def _local(path: str) -> str:
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"token files need a mounted folder to be memory-mapped, not {path}")
    return "/" + rest.lstrip("/") if colon else path


def _file(folder: str, bucket: int, kind: str) -> str:
    return os.path.join(folder, f"{bucket:07d}.{kind}")


class _BucketFiles:
    """Writes one bucket under passing names; a task that runs again replaces whole files."""

    def __init__(self, folder: str, bucket: int):
        self.kinds = ("ids", "docs")
        self.names = [_file(folder, bucket, kind) for kind in self.kinds]
        self.passing = [f"{name}.{uuid.uuid4().hex}" for name in self.names]
        self.files = [open(name, "wb") for name in self.passing]
        self.bucket, self.docs, self.tokens = bucket, 0, 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        ends = self.tokens + np.cumsum(lengths)
        self.files[0].write(ids.tobytes())
        self.files[1].write(np.stack([doc_ids, ends], axis=1).astype("<i8").tobytes())
        self.docs, self.tokens = self.docs + len(doc_ids), self.tokens + len(ids)

    def close(self) -> tuple[int, int, int]:
        for file, passing, name in zip(self.files, self.passing, self.names):
            file.close()
            os.replace(passing, name)
        return self.bucket, self.docs, self.tokens


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None) -> tuple[str, DataFrame]:
    """Writes the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Returns the folder and its index: ``bucket, n_docs, n_tokens, base, id_bytes``, one row per
    bucket. Null texts count as empty and hold the end id alone; null ids come first; rows
    with the same id are ordered by text. An empty table leaves an empty index.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    local, tasks = _local(folder), task_count(spark)
    os.makedirs(local, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files, done = WordwiseEncoder(tokenizer_json), None, []
        for batch in batches:
            ids, lengths = encoder.encode(batch.column("text"))
            last = np.cumsum(lengths)
            ids, lengths = np.insert(ids, last, end_id), lengths + 1
            ends = np.concatenate([[0], np.cumsum(lengths)])
            doc_ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            bucket = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if files is None or files.bucket != bucket[a]:
                    done += [files.close()] if files else []
                    files = _BucketFiles(local, int(bucket[a]))
                files.add(doc_ids[a:b], ids[ends[a] : ends[b]], lengths[a:b])
        done += [files.close()] if files else []
        for one in done:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*one, encoder.dtype.itemsize)], ["bucket", "n_docs", "n_tokens", "id_bytes"])

    placed = ordered_buckets(docs.select(F.col("doc_id").cast("long"), "text"), tasks).repartition(tasks, "bucket")
    placed = placed.sortWithinPartitions("bucket", "doc_id", "text")
    index = stored(placed.mapInArrow(write, "bucket long, n_docs long, n_tokens long, id_bytes long"), "token-index")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    return folder, index.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(folder: str, index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the mapped files alone.

    ``start`` counts the ids of all documents before it; the checksum is that of its ids as
    little-endian unsigned 32-bit integers.
    """
    local = _local(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = np.memmap(_file(local, part["bucket"], "ids"), dtype=f"<u{part['id_bytes']}", mode="r")
            docs = np.memmap(_file(local, part["bucket"], "docs"), dtype="<i8", mode="r").reshape(-1, 2)
            for at in range(0, len(docs), ROWS_AT_ONCE):
                doc_ids, ends = docs[at : at + ROWS_AT_ONCE].T
                starts = np.concatenate([[docs[at - 1, 1] if at else 0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                columns = [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(part["base"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = index.repartition(task_count(index.sparkSession), "bucket")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
