"""Greedy word-piece counts from an automaton that never builds the pieces.

The vocabulary is a trie. A node's failure link leads to where matching goes on after the
longest pieces of its string are split off, and the node stores how many those are. One pass
over a word then sums these counts, in time linear in its length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT = 0
WORD_START = "▁"


def read_pieces(model_path: str) -> list[str]:
    """The text pieces of a SentencePiece model; byte and control pieces are left out."""
    import sentencepiece

    with open(model_path, "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    ids = range(model.vocab_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


class PieceCounter:
    """Counts the pieces of words under greedy longest match.

    A word is matched with the word-start mark before it. A character that no piece holds
    counts as one token for each of its UTF-8 bytes. Every character within a piece must be
    a piece itself, which the constructor sees to.
    """

    def __init__(self, pieces: list[str]):
        known = {p for p in pieces if p and WORD_START not in p[1:]}
        known |= {c for p in known for c in p}
        self.next: dict[tuple[int, str], int] = {}
        final, parent = [False], [(ROOT, "")]
        for piece in known:
            node = ROOT
            for char in piece:
                if (node, char) not in self.next:
                    self.next[node, char] = len(final)
                    parent.append((node, char))
                    final.append(False)
                node = self.next[node, char]
            final[node] = True
        self.fail, self.popped = [ROOT] * len(final), [0] * len(final)
        children: dict[int, list[int]] = {}
        for node, (above, _) in enumerate(parent[1:], 1):
            children.setdefault(above, []).append(node)
        queue = deque(children.get(ROOT, []))
        while queue:
            node = queue.popleft()
            queue.extend(children.get(node, []))
            if final[node]:
                self.popped[node] = 1
                continue
            above, char = parent[node]
            self.fail[node], self.popped[node] = self._step(self.fail[above], char, self.popped[above])

    def _step(self, node: int, char: str, count: int) -> tuple[int, int]:
        """Follows failure links from ``node`` until ``char`` fits, adding what they pop."""
        while (node, char) not in self.next:
            if node == ROOT:
                return ROOT, count + len(char.encode("utf-8", "surrogatepass"))
            count, node = count + self.popped[node], self.fail[node]
        return self.next[node, char], count

    def count(self, word: str) -> int:
        node, count = self._step(ROOT, WORD_START, 0)
        for char in word:
            if char == WORD_START:  # in a text it is no mark
                while node != ROOT:
                    count, node = count + self.popped[node], self.fail[node]
                count += len(char.encode())
            else:
                node, count = self._step(node, char, count)
        while node != ROOT:
            count, node = count + self.popped[node], self.fail[node]
        return count


def token_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of each whole text; null and empty texts have none.

    Words are what ASCII white space parts. Each task counts a distinct word once a batch.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for batch in batches:
            split = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            row = pc.list_parent_indices(split).to_numpy()
            words = pc.list_flatten(split).dictionary_encode()
            per_word = np.array([counter.count(w) if w else 0 for w in words.dictionary.to_pylist()], dtype=np.int64)
            tokens = per_word[words.indices.to_numpy()]
            sums = [np.bincount(row, x, minlength=len(batch)).astype(np.int64) for x in (tokens > 0, tokens)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums)], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, n_words long, n_tokens long")
