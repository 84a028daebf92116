"""Stretches of text that tokenizers encode alone, so that each distinct one is encoded once.

A stretch starts at a space that follows another character than white space. Byte-level
tokenizers start a token there, and so do SentencePiece models without pieces that hold a word
and a space after it. Most stretches are a word with marks behind it or a line break inside;
where no token spans those places either, they are cut there too. The tokens of a text are then
those of its stretches in turn.
"""

from __future__ import annotations

import os
import re
import string
from itertools import count

#: The characters that Unicode calls white space.
WHITE = r"\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(f" ?[{LETTERS}]+")
MARKS = string.punctuation + string.digits
LONGEST_KEPT, MOST_KEPT = 60, 120_000


def stretch_pattern(marks: str = MARKS) -> re.Pattern:
    """Matches one stretch after another; ``marks`` are those that no token holds behind a letter.

    Without marks, only spaces part the text.
    """
    to_space = rf"[{WHITE}]*+[^{WHITE}]+(?:(?! )[{WHITE}]+[^{WHITE}]*)*+|[{WHITE}]+"
    mark = re.escape(marks)
    return re.compile(rf" ?[{LETTERS}]++(?=[{mark} \n]|\Z)|[{mark}]++(?=[ \n]|\Z)|\n(?=[^{WHITE}])|{to_space}" if marks else to_space)


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for their own byte; the other bytes, in order, are written
    as the characters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    return {b: chr(b if b in own else next(others)) for b in range(256)}


class ByteLevelEncoder:
    """Ids of single stretches by a byte-level tokenizer without normalizer.

    Its splitter leaves a word whole, so the model is asked for words without it.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, written = self.tokenizer.model, byte_characters()
        self.letters = {c: "".join(written[b] for b in chr(c).encode()) for c in range(256) if c == 32 or re.match(f"[{LETTERS}]", chr(c))}

    def __call__(self, stretch: str) -> list[int]:
        if WORD.fullmatch(stretch):
            return [token.id for token in self.model.tokenize(stretch.translate(self.letters))]
        return self.tokenizer.encode(stretch, add_special_tokens=False).ids


class KnownStretches(dict):
    """What ``encode`` returns for each stretch seen of late; long ones are never kept.

    Once ``MOST_KEPT`` are known, they become the older half, which only those seen again outlast.
    """

    def __init__(self, encode, pattern: re.Pattern):
        super().__init__()
        self.encode, self.pattern, self.older = encode, pattern, {}

    def __missing__(self, stretch: str):
        if stretch in self.older:
            found = self.older[stretch]
        else:
            found = self.encode(stretch)
        if len(stretch) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.older = dict(self)
                self.clear()
            self[stretch] = found
        return found

    def of(self, text: str) -> list:
        """The results of all stretches of ``text`` in turn."""
        return [*map(self.__getitem__, self.pattern.findall(text))]
