"""Secret scans: fixed patterns, and long tokens that look random.

Each long token is held against the hypothesis that it is made of words. Three tests look at
it in the alphabet of its inferred encoding: how even its characters are (chi-squared), how
often it changes between kinds of characters (runs), and how far a character tells the next
one (serial correlation). A short token can't depart far from what words would give, so the
tests take its length into account. Letters alone, whatever their case, are also searched for
rare letters, and digits alone are held against written numbers instead of words. The
false-discovery rate is then controlled over all tokens of the table, within groups of one
alphabet and like length. All of it is DataFrame code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.tables import stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ["assign", "access", "hex", "random"]
PLACEHOLDER = "[SECRET]"
DISCOVERY_RATE = 0.01

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
#: Encodings in the order they are tried: pattern and size of the alphabet.
ENCODINGS = [(r"^[0-9]+$", 10), (r"^[a-z]+$", 26), (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 16), (r"^(?:[A-Z0-9]+|[a-z0-9]+)$", 36), (r"^[A-Za-z0-9]+$", 62)]
#: In words, two characters agree about this often; letters follow letters of their own case
#: but for one change in five; and neighbours' places in the alphabet go together.
WORD_MATCHES, WORD_CHANGES, WORD_CORRELATION = 0.065, 0.2, 0.4
#: Within words, vowels and consonants take turns more often than in random letters, rare
#: letters are few, and places in the alphabet don't go together.
VOWELS, COMMON = "aeiouy", "acdehilmnorstu"
VOWEL_CHANGES, RARE_SHARE = 0.6, 0.17
#: Written numbers repeat digits, and small digits follow small ones.
NUMBER_MATCHES, NUMBER_CHANGES = 0.2, 0.25
DATE_TIME = r"(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])(?:(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{0,6})?"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def located(text: Column, pattern: str) -> Column:
    """All matches, leftmost and without overlap: structs of ``start, end, match`` (code points)."""

    def placed(matches: Column, between: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["match"])
            one = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

        pairs = F.transform(matches, lambda m, i: F.struct(m.alias("match"), F.get(between, i).alias("gap")))
        return F.aggregate(pairs, start, step, lambda state: state["found"])

    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda m: F.when(F.size(m) == 0, empty).otherwise(placed(m, F.split(text, pattern))))


def _content(token: Column) -> Column:
    """What is tested of a token: letters alone or digits alone without the signs between them,
    letters in lower case and digits without dates; any other token whole."""
    bare = F.translate(token, "+/_=-", "")
    return F.when(~token.rlike("[0-9]"), F.lower(bare)).when(~token.rlike("[A-Za-z]"), F.regexp_replace(bare, DATE_TIME, "")).otherwise(token)


def _alphabet(content: Column) -> Column:
    size = F.lit(67)
    for pattern, letters in reversed(ENCODINGS):
        size = F.when(content.rlike(pattern), F.lit(letters)).otherwise(size)
    return size


def _word_likeness(token: Column) -> Column:
    """Log-odds of the p-value of a token's content under the hypothesis that it is made of words,
    or of written numbers if it has digits alone."""
    size = _alphabet(token).cast("double")
    kind = F.when(size == 26, F.translate(token, VOWELS + "bcdfghjklmnpqrstvwxz", "a" * 6 + "b" * 20))
    kind = kind.when(size == 10, F.translate(token, "0123456789", "0" * 5 + "5" * 5))
    kind = kind.otherwise(F.translate(token, SYMBOLS, "A" * 26 + "a" * 26 + "0" * 10 + "+" * 5))
    rare = F.length(F.translate(token, COMMON, "")).cast("double")

    def tested(t: Column) -> Column:
        n, k, places = t["n"], t["size"], t["places"]
        letters, digits = k == 26, k == 10
        matches = F.when(digits, NUMBER_MATCHES).otherwise(WORD_MATCHES)
        turns = F.when(letters, VOWEL_CHANGES).when(digits, NUMBER_CHANGES).otherwise(WORD_CHANGES)
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(F.array_distinct(places), lambda p: F.pow(F.size(F.filter(places, lambda q: q == p)).cast("double"), F.lit(2.0))))
        uneven = squares * k / n - n
        tilt = F.greatest(k * matches - 1, F.lit(0.0))
        chi = (uneven - (k - 1) - (n - 1) * tilt) / F.sqrt(2 * (k - 1) + 4 * (n - 1) * tilt)
        changes = F.size(F.filter(t["kinds"], lambda c, i: c != F.get(t["kinds"], i - 1))).cast("double")
        runs = F.when(letters, -1.0).otherwise(1.0) * ((n - 1) * turns - changes) / F.sqrt((n - 1) * turns * (1 - turns))
        mean = total(places) / n
        spread = total(F.transform(places, lambda p: (p - mean) * (p - mean)))
        together = total(F.transform(places, lambda p, i: F.coalesce((p - mean) * (F.get(places, i - 1) - mean), F.lit(0.0))))
        serial = (F.when(spread > 0, together / spread).otherwise(1.0) - F.when(letters, 0.0).otherwise(WORD_CORRELATION)) * F.sqrt(n)
        common = (n * RARE_SHARE - t["rare"]) / F.sqrt(n * RARE_SHARE * (1 - RARE_SHARE))
        z = F.when(letters, (chi + runs + serial + common) / 2).otherwise((chi + runs + serial) / math.sqrt(3))
        return 1.5976 * z + 0.070566 * z * z * z  # a close fit to the normal distribution's log-odds

    letters = F.split(token, "")
    places = F.transform(letters, lambda c: F.instr(F.lit(SYMBOLS), c).cast("double"))
    parts = F.struct(F.length(token).cast("double").alias("n"), size.alias("size"), places.alias("places"), F.split(kind, "").alias("kinds"), rare.alias("rare"))
    return F.when(F.length(token) > 1, let(parts, tested)).otherwise(60.0)  # signs or dates alone leave nothing to test


def _tidy(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def _found(text: Column) -> tuple[Column, Column]:
    """Spans of the fixed patterns, and long tokens apart from them with length and log-odds."""
    assigned = F.filter(located(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 6)
    fixed = F.concat(_tidy(assigned, "assign"), _tidy(located(text, ACCESS), "access"), _tidy(located(text, HEX), "hex"))

    def tested(span: Column) -> Column:
        return let(_content(span["match"]), lambda c: F.struct(span["start"].alias("start"), span["end"].alias("end"), _alphabet(c).alias("alphabet"), _word_likeness(c).alias("odds")))

    return F.sort_array(fixed), F.transform(located(text, LONG_TOKEN), tested)


def _limits(found: DataFrame) -> dict[int, float]:
    """For each group of tokens, the log-odds up to which tokens count as random.

    Benjamini and Hochberg's rule over all tokens: the largest p-value ``p`` with
    ``p * tokens <= rate * tokens up to p``. P-values are counted in steps, each taken at its
    upper end, so a few thousand rows stand for any number of tokens.
    """
    tokens = found.select(F.explode("tokens").alias("t")).select(_group(F.col("t")).alias("group"), F.greatest(F.ceil(F.col("t.odds") * 10) / 10, F.lit(-60.0)).alias("odds"))
    steps = tokens.where("odds < 0").groupBy("group", "odds").count()
    sizes = tokens.groupBy("group").agg(F.count("*").alias("total"))
    below = F.sum("count").over(Window.partitionBy("group").orderBy("odds"))
    passing = steps.withColumn("below", below).join(sizes, "group").where(F.col("total") / (1 + F.exp(-F.col("odds"))) <= DISCOVERY_RATE * F.col("below"))
    return {row["group"]: row["odds"] for row in passing.groupBy("group").agg(F.max("odds").alias("odds")).collect()}


def _group(token: Column) -> Column:
    """Alphabet and doublings of the length; a text's length bounds their number."""
    return token["alphabet"] * 100 + F.floor(F.log2((token["end"] - token["start"]).cast("double"))).cast("int")


def _spans(fixed: Column, tokens: Column, limits: dict[int, float]) -> Column:
    """Fixed spans and the random tokens that overlap none of them, by start and kind."""
    apart = lambda t: ~F.exists(fixed, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    return F.sort_array(F.concat(fixed, _tidy(F.filter(tokens, lambda t: _passes(t, limits) & apart(t)), "random")))


def _passes(token: Column, limits: dict[int, float]) -> Column:
    passed = F.lit(False)
    for group, odds in limits.items():
        passed = passed | ((_group(token) == group) & (token["odds"] <= odds))
    return passed


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _scanned(docs: DataFrame) -> DataFrame:
    """Spans and tokens of each whole text, stored without the texts."""
    fixed, tokens = _found(F.coalesce("text", F.lit("")))
    return stored(docs.select(F.col("doc_id").cast("long"), fixed.alias("fixed"), tokens.alias("tokens")), "secret-spans")


def _count(kind: int) -> Column:
    return F.size(F.filter("fixed", lambda span: span["kind"] == kind))


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` of every document.

    Spans are written ``kind:start:end``, in code points, by start and kind. The digest is
    that of the fixed patterns' spans. Null and empty texts have none.
    """
    found = _scanned(docs)
    counts = [_count(k).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    spans = _spans(F.col("fixed"), F.col("tokens"), _limits(found))
    return found.select("doc_id", *counts, F.sha2(_written(F.col("fixed")), 256).alias("base_sha256"), _written(spans).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret replaced by a placeholder; ``n_chars``, if there, follows.

    Every row stays. Overlapping spans are replaced as one. Texts without secrets, null ones
    too, stay as they are.
    """
    limits = _limits(_scanned(docs))
    fixed, tokens = _found(F.coalesce("text", F.lit("")))
    text = F.col("text")

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(state: Column, span: Column) -> Column:
            gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
            parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit(PLACEHOLDER)))).otherwise(state["parts"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

        whole = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
        return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, whole))

    spans = let(F.struct(fixed.alias("fixed"), tokens.alias("tokens")), lambda f: _spans(f["fixed"], f["tokens"], limits))
    redacted = docs.withColumn("text", let(spans, cut))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return redacted
