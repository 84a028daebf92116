"""Alignment of two tokenizers' tokens over the same text.

Where a token of both ends at one byte, the text has a shared cut. Between two neighbouring cuts
lies a group: the fewest tokens of each that cover the same bytes. The cuts are found by
dividing: look for a shared end near the middle, part the tokens there and go on with both
halves; a stretch without a shared end inside is a group.

Both tokenizers part a text at its spaces, which are cuts at once. So the text is divided there
first, and each distinct stretch is encoded and aligned once.

Of two tokens that end together, one is the end of the other. The vocabularies thus bound the
pairs that can ever be linked, and with them the table of link counts that all tasks get: half a
million pairs for two usual vocabularies, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.stretches import LETTERS, MARKS, ByteLevelEncoder, KnownStretches, byte_characters, stretch_pattern
from dockcast.llm.tables import runs_of_text, stored

TEXTS_AT_ONCE = 1_000_000  # bytes
ROWS_AT_ONCE = 500
SPACE = "▁"


def shared_cuts(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """Positions in both rising lists of each value that they share."""
    cuts, parts = [], [(0, len(a_ends), 0, len(b_ends))]
    while parts:
        a_low, a_high, b_low, b_high = parts.pop()
        middle = (a_low + a_high) // 2
        for step in range(a_high - a_low):  # the middle, then outwards on either side in turn
            a = middle + (step + 1) // 2 * (-1 if step % 2 else 1)
            b = bisect_left(b_ends, a_ends[a], b_low, b_high)
            if b < b_high and b_ends[b] == a_ends[a]:
                cuts.append((a, b))
                if a_low < a and b_low < b:
                    parts.append((a_low, a, b_low, b))
                if a + 1 < a_high and b + 1 < b_high:
                    parts.append((a + 1, a_high, b + 1, b_high))
                break
    cuts.sort()
    return cuts


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary."""
    byte_of = {written: b for b, written in byte_characters().items()}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        tokens[i] = bytes(byte_of[c] for c in token)
    return tokens


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of each piece of a SentencePiece model; control and unknown pieces have none."""
    tokens = []
    for i in range(pieces.vocab_size()):
        written = pieces.id_to_piece(i)
        silent = pieces.is_control(i) or pieces.is_unknown(i)
        tokens.append(b"" if silent else bytes([int(written[3:5], 16)]) if pieces.is_byte(i) else written.replace(SPACE, " ").encode())
    return tokens


def possible_links(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs of which one token is the end of the other, as sorted ``a << 32 | b``."""
    by_bytes = defaultdict(list), defaultdict(list)
    for found, tokens in zip(by_bytes, (a_tokens, b_tokens)):
        for i, token in enumerate(tokens):
            if token:
                found[token].append(i)
    pairs = {a << 32 | b for token, own in by_bytes[0].items() for at in range(len(token)) for b in by_bytes[1].get(token[at:], ()) for a in own}
    pairs |= {a << 32 | b for token, own in by_bytes[1].items() for at in range(1, len(token)) for a in by_bytes[0].get(token[at:], ()) for b in own}
    return np.array(sorted(pairs), np.int64)


class Aligner:
    """Encodes and aligns the stretches of a text."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece

        self.a, self.b = ByteLevelEncoder(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a.tokenizer.encode_special_tokens = True
        self.a_tokens, self.b_tokens = byte_level_tokens(self.a.tokenizer), piece_tokens(self.b)
        self.a_sizes, self.b_sizes = ([*map(len, tokens)] for tokens in (self.a_tokens, self.b_tokens))
        self.space, self.line_start = self.b.piece_to_id(SPACE), len(self.b.encode("\n"))
        written = [self.b.id_to_piece(i) for i in range(self.b.vocab_size()) if not self.b.is_byte(i)]
        behind_letters = {m[1] for piece in written for m in re.finditer(f"[{LETTERS}](?=(.))", piece, re.DOTALL)}
        marks = "" if any("\n" in piece for piece in written) else "".join(c for c in MARKS if c not in behind_letters)
        self.pattern = stretch_pattern(marks)

    def encoded(self, stretch: str) -> tuple[list[int], list[int]]:
        """Both lists of ids. The piece model puts a space before what it encodes.

        A stretch without a space in front goes behind a line break, which no piece spans.
        """
        if stretch[0] == " ":
            b = self.b.encode(stretch[1:], num_threads=1) if len(stretch) > 1 else [self.space]
        else:
            b = self.b.encode("\n" + stretch, num_threads=1)[self.line_start :]
        return self.a(stretch), b

    def align(self, stretch: str) -> tuple[list[int], list[int], list[tuple[int, int]]] | None:
        """Both lists of ids and the places of the last tokens of each group in them.

        None if either tokenizer doesn't give the text back.
        """
        a, b = self.encoded(stretch)
        raw = stretch.encode()
        if b"".join([self.a_tokens[i] for i in a]) != raw or b"".join([self.b_tokens[i] for i in b]) != raw:
            return None
        if len(a) == 1 or len(b) == 1:
            return a, b, [(len(a) - 1, len(b) - 1)]
        return a, b, shared_cuts([*accumulate([self.a_sizes[i] for i in a])], [*accumulate([self.b_sizes[i] for i in b])])


def _digest(aligner: Aligner):
    """What a document's row needs of a stretch: three counts, the groups as text, the links."""

    def of_stretch(stretch: str) -> tuple[int, int, int, str, bytes] | None:
        aligned = aligner.align(stretch)
        if aligned is None:
            return None
        a, b, cuts = aligned
        a_names, b_names, groups, a_from, b_from = [*map(str, a)], [*map(str, b)], [], 0, 0
        for a_at, b_at in cuts:
            groups.append(f"{','.join(a_names[a_from : a_at + 1])}|{','.join(b_names[b_from : b_at + 1])}")
            a_from, b_from = a_at + 1, b_at + 1
        links = array("q", [a[i] << 32 | b[j] for i, j in cuts]).tobytes()
        return len(a), len(b), len(cuts), ";".join(groups), links

    return of_stretch


def _aligned(docs: DataFrame, tokenizer_json: str, piece_model: bytes, possible: np.ndarray) -> DataFrame:
    """Counts and digest of each text's groups, and its links as places in ``possible``."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
    nothing = (0, 0, 0, "", b"")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_json, piece_model)
        known = KnownStretches(_digest(aligner), aligner.pattern)

        def of_text(text: str | None) -> tuple[int, int, int, str, bytes]:
            found = known.of(f" {text}") if text else [None]
            if None in found:
                return nothing
            a, b, groups, texts, links = zip(*found)
            return sum(a), sum(b), sum(groups), hashlib.sha256(";".join(texts).encode()).hexdigest(), b"".join(links)

        for batch in batches:
            for first, last in runs_of_text(batch.column("text"), TEXTS_AT_ONCE):
                part = batch.slice(first, last - first)
                *counts, digests, links = zip(*map(of_text, part.column("text").to_pylist()))
                ends = np.cumsum([0, *(len(x) // 8 for x in links)])
                places = np.searchsorted(possible, np.frombuffer(b"".join(links), np.int64)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), lists], names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time: the numbers made from a row's links take many times their room."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def link_counts(links: DataFrame, possible: int) -> np.ndarray:
    """How often each of the ``possible`` pairs is linked in the corpus."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(possible, np.int64)
        for batch in _parts(batches):
            counts += np.bincount(pc.list_flatten(batch.column("links")).to_numpy(), minlength=possible)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    summed = links.select("links").mapInArrow(of_batches, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(possible, np.int64)
    counts[summed.column("pair").to_numpy()] = summed.column("n").to_numpy()
    return counts


def token_alignment(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every document.

    A is a byte-level tokenizer, which gets a space before the text; B is a SentencePiece model,
    which puts one there itself. A link joins the two tokens that end at a shared cut. ``count_sum``
    adds up how often each link's pair is linked in the whole corpus; ``n_best`` counts the links
    whose pair is the most frequent one of its B token. The digest is over the groups' ids, as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that either tokenizer doesn't give back exactly, have zeros
    and an empty digest. Repeated rows count each time; other columns are ignored; an empty table
    has no rows. A very long text is worked through stretch by stretch.
    """
    aligner = Aligner(tokenizer_json, piece_model)
    possible = possible_links(aligner.a_tokens, aligner.b_tokens)
    aligned = stored(_aligned(docs, tokenizer_json, piece_model, possible), "alignments")
    counts = link_counts(aligned, len(possible))
    b_token = possible & 0xFFFFFFFF
    highest = np.zeros(len(aligner.b_tokens), np.int64)
    np.maximum.at(highest, b_token, counts)
    best = counts == highest[b_token]
    kept = ["doc_id", "n_a", "n_b", "n_groups"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            links, lengths = pc.list_flatten(batch.column("links")).to_numpy(), pc.list_value_length(batch.column("links")).to_numpy()
            ends = np.cumsum(lengths)
            sums = [np.concatenate([[0], np.cumsum(values[links], dtype=np.int64)]) for values in (best, counts)]
            n_best, count_sum = (pa.array(s[ends] - s[ends - lengths]) for s in sums)
            columns = [*(batch.column(c) for c in kept), pa.array(lengths, pa.int64()), n_best, count_sum, batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(of_batches, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
