"""Grouping of spelling variants through the sorted rotations of terminator-marked words.

A word with a terminator behind it is turned so that each of its letters comes last once. What
stands before that letter is the rest of the word, from the letter's right round to its left.
Words that differ in one letter agree there, and so does a whole turned word that lacks just
that letter. So in sorted order, near words lie side by side under one prefix. As one letter
follows the prefix, a group has no more members than the alphabet has letters, plus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
TERMINATOR = "\0"
LONGEST_SPELLED = 64
ROWS_AT_ONCE = 50_000
BASE, PRIME = 0x3C6EF372FE94F82BE, (1 << 127) - 1


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: the runs of letters in all texts, with A-Z lower-cased, and how often they occur."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.split(lowered, f"[^{LETTERS}]+")).alias("word")).where("word <> ''")
    return words.groupBy("word").agg(F.count("*").alias("n"))


def turned(text: str, width: int) -> list[str]:
    """All substrings of ``width`` characters.

    Those longer than ``LONGEST_SPELLED`` are given as rolling 127-bit hashes: a word of a million
    letters then takes some megabytes, not their square.
    """
    count = len(text) - width + 1
    if width <= LONGEST_SPELLED:
        return [text[i : i + width] for i in range(count)]
    value, leading, found = 0, pow(BASE, width, PRIME), []
    codes = [ord(c) + 1 for c in text]
    for i, code in enumerate(codes):
        value = (value * BASE + code - (codes[i - width] * leading if i >= width else 0)) % PRIME
        if i >= width - 1:
            found.append(f"{TERMINATOR}{width}:{value:x}")
    return found


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``prefix, letter, first_of_run, id`` of each rotation; a whole turned word has no letter."""
    names = ["prefix", "letter", "first_of_run", "id"]
    columns: list[list] = [[], [], [], []]

    def taken() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(columns[0]), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + ROWS_AT_ONCE], t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.bool_(), pa.int64()))], names)
        for column in columns:
            column.clear()

    for batch in batches:
        for word, number in zip(batch.column("word").to_pylist(), batch.column("id").to_pylist()):
            around, size = word + TERMINATOR + word, len(word)
            columns[0] += turned(around[1:-1], size) + turned(around, size + 1)
            columns[1] += [True] * size + [False] * (size + 1)
            columns[2] += [a != b for a, b in zip(word, TERMINATOR + word)] + [False] * (size + 1)
            columns[3] += [number] * (2 * size + 1)
            if len(columns[0]) >= ROWS_AT_ONCE:
                yield from taken()
    yield from taken()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``id, n_near, best``: how many words lie one edit away, and the least of their ids.

    ``vocabulary`` has distinct words with an ``id``; words without a near one are left out. Of
    a run of equal letters only the first counts as deleted, so each pair meets once.
    """
    rows = vocabulary.select("word", "id").mapInArrow(_rotations, "prefix string, letter boolean, first_of_run boolean, id long")
    group = Window.partitionBy("prefix")
    of_letters, shorter, deletable = F.when(F.col("letter"), F.col("id")), F.when(~F.col("letter"), F.col("id")), F.when(F.col("first_of_run"), F.col("id"))
    rows = rows.withColumns({"least": F.min(of_letters).over(group), "replaced": F.count(of_letters).over(group), "shorter": F.min(shorter).over(group), "longer": F.min(deletable).over(group), "inserted": F.count(deletable).over(group)})
    rows = rows.where("replaced > 1 or (shorter is not null and inserted > 0)")
    rows = rows.withColumn("second", F.min(F.when(F.col("letter") & (F.col("id") != F.col("least")), F.col("id"))).over(group))
    other = F.when(F.col("id") == F.col("least"), F.col("second")).otherwise(F.col("least"))
    by_deletion = F.when(F.col("first_of_run"), F.col("shorter"))
    found = rows.select(
        "id",
        F.when(F.col("letter"), F.col("replaced") - 1 + by_deletion.isNotNull().cast("long")).otherwise(F.col("inserted")).alias("near"),
        F.when(F.col("letter"), F.least(other, by_deletion)).otherwise(F.col("longer")).alias("best"),
    )
    return found.where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``id, root`` of words with a form: the end of each chain of forms.

    Each round lets every word point where its goal pointed, which doubles the steps taken.
    Counts rise along a chain by a constant factor, so chains are short and have no circles.
    """
    roots = stored(forms.select("id", F.col("form_id").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.select("id", "root")
        if followed.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word of the texts.

    Words are runs of Latin letters, A-Z lower-cased, with ``least_letters`` or more that occur
    ``least_count`` times or more. Near words differ by one letter put in, left out or replaced.
    ``form`` is the most frequent near word (of several, the first in code-point order) if it
    occurs ``times`` (over 1) as often as the word; ``root`` is where forms lead to in the end.

    Null and empty texts hold no words; repeated rows count each time; an empty table has no
    words. Texts and words may be of any length, and other columns are ignored.
    """
    counts = word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    # ids rise in this order, so the least id among near words is that of the wanted form
    ordered = counts.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id())
    vocabulary = stored(ordered, "vocabulary")
    near = stored(near_words(vocabulary), "near-words")
    best = vocabulary.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = stored(near.join(vocabulary.select("id", "n"), "id").join(best, "best").where(F.col("form_n") >= times * F.col("n")).select("id", F.col("best").alias("form_id"), "form", "form_n"), "forms")
    names = vocabulary.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    roots = _with_roots(forms).withColumnRenamed("root", "root_id").join(names, "root_id").select("id", "root")
    found = vocabulary.join(near.select("id", "n_near"), "id", "left").join(forms, "id", "left").join(roots, "id", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
