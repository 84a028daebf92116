"""Sequence packing, spelling variants and token alignment against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dockcast.llm import alignment, sequence_packing, stretches, variants

SCHEMA = "doc_id long, text string, word string, n int, id string, task string, links int, length int, piece string"
WORDS = "harbour lantern meadow orchard pebble quarry ribbon saddle timber violet walnut yarrow".split()


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + ".," [rng.integers(2)] * int(rng.integers(2)) for i in rng.integers(0, len(WORDS), words))


TEXTS = [
    (1, prose(1, 50)), (2, prose(1, 50)), (2, prose(2, 70)), (2, prose(2, 70)), (None, "no id"), (3, None), (4, ""), (5, " "), (6, " \n\t  \r\n"), (7, prose(3, 3000)),
    (8, "Ünï ▁code 𝄞 x́"), (9, "don't <|endoftext|>  stop\x00　now\x85 "), (10, "a" * 3000), (11, "汉字和其他文字没有空格" * 40), (12, "line\nline\r\n line;\r x"), (13, "trailing  "),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, "y", "z", 2, 3, "p") for i, t in TEXTS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def odd_texts(count: int) -> list[str]:
    rng = np.random.default_rng(4)
    parts = [*" \n\t\r\x0b\x1c\x85\xa0　'stX1.,é-", "  ", "<|endoftext|>", " the", "ing", "\r\n", "é\n", "a>", "ł", "'t", "\n", ";\r", "汉", "𝄞", "\x00"]
    return ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(count)]


def one_by_one(lengths: list[int], room: sequence_packing.Room) -> list[tuple[int, int, int]]:
    """Vector best fit of single pieces; what each sequence has left."""
    whole = np.array([room.tokens, room.documents, room.attention], float)
    scale, open_ones = np.array(sequence_packing.WEIGHTS) / whole**2, []
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length**2])
        fitting = [(float((after**2) @ scale), k) for k, had in enumerate(open_ones) for after in [had - need] if (after >= 0).all()]
        if fitting:
            open_ones[min(fitting)[1]] -= need
        else:
            open_ones.append(whole - need)
    return sorted(tuple(int(x) for x in left) for left in open_ones)


@pytest.mark.parametrize("room", [sequence_packing.Room(100, 100, 10_000), sequence_packing.Room(100, 4, 10_000), sequence_packing.Room(100, 9, 3_000)])
def test_planned_sequences_are_those_of_single_placements(room):
    rng = np.random.default_rng(5)
    for _ in range(25):
        lengths = np.minimum(rng.lognormal(2.5, 1, rng.integers(1, 300)).astype(int) + 1, room.longest_piece)
        plan = sequence_packing.plan_sequences(Counter(lengths.tolist()), room)
        seen, ranks = Counter(), []
        for length in lengths.tolist():
            ranks.append(seen[length])
            seen[length] += 1
        sequence, offset = plan.places(lengths, np.array(ranks))
        left = []
        for number in range(sequence.max() + 1):
            inside = np.flatnonzero(sequence == number)
            inside = inside[np.argsort(offset[inside])]
            assert (offset[inside] == np.cumsum(lengths[inside]) - lengths[inside]).all()
            left.append((room.tokens - lengths[inside].sum(), room.documents - len(inside), room.attention - (lengths[inside] ** 2).sum()))
        assert sorted(left) == one_by_one(lengths.tolist(), room)


def test_sequences_hold_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer_json = vocabulary("byte_bpe_50k.json").decode()
    tokenizer, room = Tokenizer.from_str(tokenizer_json), sequence_packing.Room(256, 6, 40_000)
    found = sequence_packing.packed_sequences(docs, tokenizer_json, 0, room).toPandas()
    expected, longest = Counter(), 200
    for doc_id, text in TEXTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        begin, piece = 0, 0
        while begin < len(ids):
            end = begin + ((len(ids) - begin) % longest or longest)
            expected[doc_id, piece, begin, end - begin, zlib.crc32(ids[begin:end].tobytes())] += 1
            begin, piece = end, piece + 1
    rows = found[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object)
    assert Counter((None if r[0] != r[0] else int(r[0]), *map(int, r[1:])) for r in rows.itertuples(index=False)) == expected
    for _, rows in found.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows.offset == rows.length.cumsum() - rows.length).all()
        assert rows.length.sum() <= 256 and len(rows) <= 6 and (rows.length**2).sum() <= 40_000
    assert sequence_packing.packed_sequences(empty, tokenizer_json, 0, room).count() == 0


def test_stretches_are_encoded_as_within_their_text():
    from tokenizers import Tokenizer

    tokenizer_json, model = vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model")
    tokenizer, aligner = Tokenizer.from_str(tokenizer_json), alignment.Aligner(tokenizer_json, model)
    encoder, pattern = stretches.ByteLevelEncoder(tokenizer_json), stretches.stretch_pattern()
    for text in odd_texts(20_000):
        parts = pattern.findall(text)
        assert "".join(parts) == text
        assert [i for p in parts for i in encoder(p)] == tokenizer.encode(text, add_special_tokens=False).ids
        if text and alignment.SPACE not in text:
            both = [aligner.encoded(p) for p in aligner.pattern.findall(f" {text}")]
            assert [i for a, _ in both for i in a] == aligner.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids
            assert [i for _, b in both for i in b] == aligner.b.encode(text), text


def test_shared_cuts_are_all_common_ends():
    rng = np.random.default_rng(6)
    for _ in range(500):
        a, b = (sorted(rng.choice(60, rng.integers(0, 40), replace=False).tolist()) for _ in range(2))
        assert alignment.shared_cuts(a, b) == [(a.index(x), b.index(x)) for x in sorted({*a} & {*b})]


def test_alignment_of_odd_texts(docs, empty):
    tokenizer_json, model = vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model")
    aligner = alignment.Aligner(tokenizer_json, model)
    rows, linked = [], Counter()
    for doc_id, text in TEXTS:
        a, b = (aligner.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)) if text else ([], [])
        a_raw, b_raw = [aligner.a_tokens[i] for i in a], [aligner.b_tokens[i] for i in b]
        if b"".join(a_raw) != b"".join(b_raw):
            a, b, a_raw, b_raw = [], [], [], []
        ends = [np.cumsum([len(t) for t in raw], dtype=int).tolist() for raw in (a_raw, b_raw)]
        groups, a_from, b_from = [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            a_to, b_to = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a[a_from:a_to], b[b_from:b_to]))
            a_from, b_from = a_to, b_to
        links = [(x[-1], y[-1]) for x, y in groups]
        linked.update(links)
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    most = {b: max(n for (_, other), n in linked.items() if other == b) for _, b in linked}
    expected = Counter((i, a, b, g, len(x), sum(linked[p] == most[p[1]] for p in x), sum(linked[p] for p in x), d) for i, a, b, g, x, d in rows)
    assert Counter(map(tuple, alignment.token_alignment(docs, tokenizer_json, model).collect())) == expected
    assert {i: n for i, n, *_ in expected}[8] == 0  # a text with the mark itself comes back with a space
    assert alignment.token_alignment(empty, tokenizer_json, model).count() == 0


def edits(word: str) -> set[str]:
    """Patterns that two words share if they are one edit apart."""
    return {word[:i] + "*" + word[i + 1 :] for i in range(len(word))} | {word[:i] + "*" + word[i:] for i in range(len(word) + 1)}


def brute_variants(counts: Counter) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    patterns = {w: edits(w) for w in words}
    near = {w: [v for v in words if v != w and abs(len(v) - len(w)) < 2 and patterns[v] & patterns[w] and not (len(v) == len(w) and sum(a != b for a, b in zip(v, w)) > 1)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants_equal_those_of_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(7)
    long_word = "".join(rng.choice(list("acgt"), 2500))  # longer than what is compared letter by letter
    around = "".join(rng.choice(list("acgt"), 64))
    pool = ["".join(rng.choice(list("abé"), rng.integers(3, 8))) for _ in range(250)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ABBEY", "abbey", "abbeys", "abbe"]
    pool += [long_word, long_word[:1200] + long_word[1201:], "x" + long_word[1:], around, around + "a", around[:30] + "x" + around[31:], around[:-1]]
    times = (rng.pareto(0.7, len(pool)) * 3 + 1).astype(int).clip(max=400)
    words = [w for w, n in zip(pool, times) for _ in range(n)] + pool[-7:] * 3
    rng.shuffle(words)
    texts = [(i, "\n, 7".join(words[i::40])) for i in range(40)] + [(None, None), (1, ""), (1, "÷×÷")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for _, t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r["word"]: tuple(r)[1:] for r in variants.spelling_variants(table).collect()}
    expected = brute_variants(counts)
    assert found == expected and len({root for _, root, *_ in expected.values()}) < len(expected)
    assert found[long_word][3] == 2 and found[around][3] == 3
    assert variants.spelling_variants(docs).count() > 5 and variants.spelling_variants(empty).count() == 0
