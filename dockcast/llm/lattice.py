"""Sampled SentencePiece segmentations: forward filtering, backward sampling.

For each word the lattice holds all ways to build it from pieces. The forward pass sums the
weight of all paths to each position; the backward pass draws the last piece by its share of
that sum, then the one before it, and so on, so a whole path comes up in proportion to its
weight. Draws depend on the row's key, the word's place and the step alone: a row has the
same segmentation in every run, whatever the partitions.

Spaces become word-start marks and no piece spans two words, so words are sampled alone and
the forward pass runs once for each distinct word of a batch. Very long words, as in texts
without spaces, are sampled one by one in parts: the forward pass keeps only the last sums of
each part, and the backward pass works out a part's lattice again when the path gets there.
Characters outside the vocabulary become byte pieces; decoding gives back every text exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
TEXTS_AT_ONCE = 3_000_000  # bytes
LATTICE_AT_ONCE = 20_000  # characters of distinct words, or of one long word
LONG_WORD = 300  # characters
UNKNOWN_WEIGHT = 1e-6
SMALL = 1e-200


def _random(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) that depend on seed and step alone."""
    x = seeds + (steps.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


class PieceLattice:
    """Samples and decodes piece ids of a serialized SentencePiece model.

    A BPE model stores merge ranks, not probabilities. A piece of rank ``r`` weighs
    ``(r + 10) ** -sharpness``, as word frequencies fall with their rank; the higher
    ``sharpness``, the more often the likeliest path is drawn.
    """

    def __init__(self, model: bytes, sharpness: float = 1.5):
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = loaded.vocab_size()
        ids = range(self.size)
        text = [loaded.id_to_piece(i) for i in ids]
        self.bytes = {int(text[i][3:5], 16): i for i in ids if loaded.is_byte(i)}
        kept = [i for i in ids if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i)) and WORD_START not in text[i][1:]]
        kept.sort(key=lambda i: (-loaded.get_score(i), i))
        raw = [b""] * self.size
        for value, i in self.bytes.items():
            raw[i] = bytes([value])
        # the trie: a node's children by character class, its piece and that piece's weight
        self.char_class = np.zeros(0x110000, np.int64)
        steps: dict[tuple[int, int], int] = {}
        piece_of, weight_of, classes = [-1], [0.0], 1
        for rank, i in enumerate(kept):
            # a space stands for the mark, as words hold none while a text may hold the mark itself
            written, node = text[i].replace(WORD_START, " "), 0
            raw[i] = written.encode()
            for code in map(ord, written):
                if not self.char_class[code]:
                    self.char_class[code], classes = classes, classes + 1
                step = (node, int(self.char_class[code]))
                if step not in steps:
                    steps[step] = len(piece_of)
                    piece_of.append(-1)
                    weight_of.append(0.0)
                node = steps[step]
            piece_of[node], weight_of[node] = i, (rank + 10.0) ** -sharpness
        self.classes = classes
        ordered = sorted((node * classes + kind, to) for (node, kind), to in steps.items())
        self.step_keys, self.step_to = np.array(ordered, np.int64).T.copy()
        self.first_steps = self.step_to[np.searchsorted(self.step_keys, np.arange(classes))]
        self.piece_of, self.weight_of = np.array(piece_of, np.int32), np.array(weight_of)
        self.longest = max(len(text[i]) for i in kept)
        self.raw_bytes, self.raw_widths = np.frombuffer(b"".join(raw), np.uint8), np.array([len(x) for x in raw])
        self.raw_begins = np.cumsum(self.raw_widths) - self.raw_widths

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts whose ids end at ``ends``; each starts with a mark that is no part of it."""
        widths = self.raw_widths[ids]
        after = np.concatenate([[0], np.cumsum(widths)])
        places = np.arange(after[-1]) + np.repeat(self.raw_begins[ids] - after[:-1], widths)
        joined = self.raw_bytes[places].tobytes()
        cuts = [0, *after[ends].tolist()]
        return [joined[a + 1 : b].decode("utf-8", "surrogatepass") for a, b in zip(cuts, cuts[1:])]

    def _pieces_by_end(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight and id of the piece that ends at each character, by length less one."""
        weights = np.zeros((len(codes), self.longest))
        pieces = np.full((len(codes), self.longest), -1, np.int32)
        kinds = self.char_class[codes]
        unknown = np.flatnonzero(kinds == 0)
        weights[unknown, 0], pieces[unknown, 0] = UNKNOWN_WEIGHT, self.size + codes[unknown]
        begin = np.flatnonzero(kinds)
        node = self.first_steps[kinds[begin]]  # every known character is a piece
        for length in range(self.longest):
            if length:
                inside = begin + length < len(codes)
                begin, node = begin[inside], node[inside]
                wanted = node * self.classes + kinds[begin + length]
                at = np.minimum(np.searchsorted(self.step_keys, wanted), len(self.step_keys) - 1)
                on = self.step_keys[at] == wanted
                begin, node = begin[on], self.step_to[at[on]]
            whole = self.piece_of[node] >= 0
            ends = begin[whole] + length
            weights[ends, length], pieces[ends, length] = self.weight_of[node[whole]], self.piece_of[node[whole]]
        return weights, pieces

    def _forward(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lattices of words laid end to end, each with a space before it.

        A path's node is the character that its last piece ends with. Returns for each edge
        its key (its end plus the summed share of the edges up to it), length and piece.
        """
        weights, pieces = self._pieces_by_end(codes)
        before = np.ones(len(codes) + 1)  # summed weight of the paths up to each character
        totals = np.zeros(len(codes))
        by_length = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[by_length], lengths[by_length]
        for place in range(int(lengths[0])):
            at = starts[: np.searchsorted(-lengths, -place, side="left")] + place
            reach = min(place + 1, self.longest)
            shares = before[at[:, None] - np.arange(reach)] * weights[at, :reach]
            weights[at, :reach] = shares
            totals[at] = total = shares.sum(axis=1)
            more = lengths[: len(at)] > place + 1
            before[at[more] + 1] = total[more]
            low = at[more & (total < SMALL)]
            for back in range(min(place + 2, self.longest) if len(low) else 0):  # only the ratios of the last few matter
                before[low + 1 - back] /= SMALL
        summed = np.cumsum(weights, axis=1) / totals[:, None]
        end, length = np.nonzero(pieces >= 0)
        keys = end + summed[end, length]
        keys[np.flatnonzero(np.diff(end, append=-1))] = np.arange(len(codes)) + 1.0
        return keys, (length + 1).astype(np.int16), pieces[end, length]

    def _part_sums(self, codes: np.ndarray, begin: int, end: int, before: list[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[float], list[float]]:
        """One part of a long word's lattice; ``before`` has the path sums of the characters up to it.

        Returns each edge's end, length and piece, the summed shares of its end's edges up to it,
        and the path sums of the last characters. Sums count only relative to each other.
        """
        first = max(0, begin - self.longest + 1)
        weights, pieces = (found[begin - first :] for found in self._pieces_by_end(codes[first:end].astype(np.int64)))
        at, length = np.nonzero(weights)
        sums, upto, total = list(before), [], 0.0
        last = np.diff(at, append=-1) != 0
        for start, weight, done in zip((at + self.longest - 1 - length).tolist(), weights[at, length].tolist(), last.tolist()):
            total += sums[start] * weight
            upto.append(total)
            if done:
                sums.append(total)
                if not SMALL < total < 1 / SMALL:
                    sums[-self.longest :] = [value / total for value in sums[-self.longest :]]
                total = 0.0
        return at, length + 1, pieces[at, length], upto, sums[-self.longest :]

    def _sample_long(self, word: str, seed: np.uint64) -> np.ndarray:
        """Sampled ids of one long word, with the space before it."""
        codes = np.frombuffer((" " + word).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = range(0, len(codes), max(LATTICE_AT_ONCE, self.longest))
        before = [[0.0] * (self.longest - 1) + [1.0]]
        for begin in begins[:-1]:
            before.append(self._part_sums(codes, begin, begin + begins.step, before[-1])[-1])
        left, drawn, parts = len(codes), 0, []
        for begin, sums in zip(reversed(begins), reversed(before)):
            at, sizes, pieces, upto, _ = self._part_sums(codes, begin, min(begin + begins.step, len(codes)), sums)
            ends = np.searchsorted(at, np.arange(left - begin + 1)).tolist()
            sizes, chances, taken = sizes.tolist(), _random(seed, np.arange(drawn, drawn + left - begin)).tolist(), []
            while left > begin:
                low, high = ends[left - begin - 1], ends[left - begin]
                edge = bisect_right(upto, chances[len(taken)] * upto[high - 1], low, high - 1)
                taken.append(edge)
                left -= sizes[edge]
            parts.append(pieces[taken][::-1])
            drawn += len(taken)
        return np.concatenate(parts[::-1])

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled ids of all texts in a row, and where each text's ids end."""
        split = pc.split_pattern(texts, " ")
        row = pc.list_parent_indices(split).to_numpy()
        words = pc.list_flatten(split).dictionary_encode()
        lengths = pc.utf8_length(words.dictionary).to_numpy().astype(np.int64) + 1
        is_long = lengths > LONG_WORD
        lengths[is_long] = 1  # these are sampled on their own
        ends = np.cumsum(lengths)
        short = pc.if_else(pa.array(is_long), "", words.dictionary).to_pylist()
        codes = np.frombuffer("".join(" " + w for w in short).encode("utf-32-le"), np.uint32).astype(np.int64)
        keys, sizes, pieces, first = [], [], [], 0
        while first < len(lengths):
            base = ends[first] - lengths[first]
            last = max(first + 1, int(np.searchsorted(ends, base + LATTICE_AT_ONCE, side="right")))
            part = self._forward(codes[base : ends[last - 1]], ends[first:last] - lengths[first:last] - base, lengths[first:last])
            for all_parts, one in zip((keys, sizes, pieces), (part[0] + base, *part[1:])):
                all_parts.append(one)
            first = last
        keys, sizes, pieces = map(np.concatenate, (keys, sizes, pieces))
        first_edge = np.searchsorted(keys, np.arange(len(codes)), side="right")

        word = words.indices.to_numpy()
        at, left = ends[word] - 1, lengths[word].copy()
        left[(pc.binary_length(texts).to_numpy() == 0)[row]] = 0
        firsts = np.searchsorted(row, np.arange(len(texts)))
        seed = seeds[row] ^ (np.arange(len(row)) - firsts[row]).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        alone = {i: self._sample_long(words.dictionary[word[i]].as_py(), seed[i]) for i in np.flatnonzero(is_long[word]).tolist()}
        left[list(alone)] = 0
        counts, drawn, active = np.zeros(len(at), np.int64), [], np.flatnonzero(left)
        while len(active):
            node = at[active]
            wanted, edge = node + _random(seed[active], np.array([len(drawn)])), first_edge[node]
            short = np.flatnonzero(keys[edge] <= wanted)
            while len(short):
                edge[short] += 1
                short = short[keys[edge[short]] <= wanted[short]]
            drawn.append((active, pieces[edge]))
            counts[active] += 1
            at[active] = node - sizes[edge]
            left[active] -= sizes[edge]
            active = active[left[active] > 0]
        counts[list(alone)] = [len(pieces) for pieces in alone.values()]
        word_ends = np.cumsum(counts)
        ids = np.zeros(counts.sum(), np.int64)
        for i, long_ids in alone.items():
            ids[word_ends[i] - counts[i] : word_ends[i]] = long_ids
        for step, (word, piece) in enumerate(drawn):
            ids[word_ends[word] - 1 - step] = piece
        text_ends = np.cumsum(np.bincount(row, counts, minlength=len(texts)).astype(np.int64))
        return self._with_bytes(ids, text_ends)

    def _with_bytes(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Puts byte pieces where characters outside the vocabulary stand."""
        at = np.flatnonzero(ids >= self.size)
        spelled = {code: [self.bytes[b] for b in chr(code - self.size).encode("utf-8", "surrogatepass")] for code in np.unique(ids[at]).tolist()}
        runs = [spelled[code] for code in ids[at].tolist()]
        widths = np.ones(len(ids), np.int64)
        widths[at] = [len(run) for run in runs]
        after = np.concatenate([[0], np.cumsum(widths)])
        full = np.repeat(ids, widths)
        full[np.repeat(ids >= self.size, widths)] = [i for run in runs for i in run]
        return full.astype(np.int32), after[ends]


def _copy_numbers(ids: np.ndarray, before: tuple[int, int] | None) -> np.ndarray:
    """How many rows right before each row have its id; ``before`` has the last id and number so far."""
    starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    numbers = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
    if before and len(ids) and ids[0] == before[0]:
        numbers[: [*starts, len(ids)][1]] += before[1] + 1
    return numbers


def sampled_pieces(docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.5, vary_copies: bool = False) -> DataFrame:
    """``doc_id, n_pieces, ids, lossless`` of each whole text.

    ``lossless`` tells whether decoding the ids gave the text back. Null and empty texts have
    no pieces, an empty table gives no rows, and texts may have any length. Null ids share one
    seed; repeated rows have equal segmentations. With ``vary_copies``, rows that follow
    others of their id get segmentations of their own: use it on a stored mixture, where the
    copies of a document stand together, so that each epoch shows the text cut differently.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, last = PieceLattice(model, sharpness), None
        for batch in batches:
            keys = pc.fill_null(batch.column("doc_id"), -1).to_numpy()
            copy = np.zeros(len(batch), np.int64)
            if vary_copies and len(batch):
                copy = _copy_numbers(keys, last)
                last = (keys[-1], copy[-1])
            all_seeds = keys.astype(np.uint64) * np.uint64(0xA24BAED4963EE407) + copy.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25) + np.uint64(seed)
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()) // TEXTS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    part = batch.slice(a, b - a)
                    texts = pc.fill_null(part.column("text"), "")
                    ids, ends = lattice.sample(texts, all_seeds[a:b])
                    arrays = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                    same = [decoded == text for decoded, text in zip(lattice.decode(ids, ends), texts.to_pylist())]
                    counts = np.diff(ends, prepend=0)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), arrays, pa.array(same)], ["doc_id", "n_pieces", "ids", "lossless"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, n_pieces long, ids array<int>, lossless boolean")
