"""Quality rules: per-text statistics and robust multivariate outliers.

Within each language and source, the minimum covariance determinant method finds the centre
and spread of the half of the documents that lie closest together, so that outliers can't shape
them until they are nearly as many as the rest. A document whose statistics lie too far from
that centre, in units of that spread, is rejected. All of it is DataFrame code.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.tables import stored

BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MEASURES = ["word_length", "symbol_share", "repeated_lines", "repeated_words"]
#: Spread below which a measure's differences mean nothing, added to every estimate.
LEAST_SPREAD = {"word_length": 0.15, "symbol_share": 0.4, "repeated_lines": 0.6, "repeated_words": 0.8}
CORE_SHARE = 0.5
#: Scales the core's covariance to that of normal data in four dimensions.
CORE_FACTOR = 2.109
#: The 0.9999 quantile of the chi-squared distribution with four degrees of freedom.
FARTHEST = 23.51
STEPS = 4
LEAST_ROWS = 50


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words within windows of five words that occur twice or more."""
    inner = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    windows = F.transform(inner, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW_WORDS))))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(pairs: Column) -> Column:
        same = F.filter(pairs, lambda p, i: (p["window"] == F.get(pairs, i - 1)["window"]) | (p["window"] == F.get(pairs, i + 1)["window"]))
        return let(F.sort_array(F.transform(same, lambda p: p["place"])), covered)

    def counted(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(pairs, repeated))

    return let(windows, counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and counts over each whole text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BREAKS), lambda w: w != "")
    of_words = let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    repeats = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    found = docs.select(
        F.col("doc_id").cast("long"), "lang", "source", of_words.alias("of_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"),
    )
    counts = [F.col("of_words")[c].cast("long").alias(c) for c in ("n_words", "n_repeat_words")]
    return found.select("doc_id", "lang", "source", counts[0], "word_chars", "n_symbols", "n_dup_lines", counts[1])


def _measures() -> dict[str, Column]:
    """Shares on a log scale, where a word or two more makes little difference."""
    share = lambda part, whole: F.log1p(100.0 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {
        "word_length": F.log((F.col("word_chars") + 1.0) / (F.col("n_words") + 1.0)),
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def _with_stratum(rows: DataFrame) -> DataFrame:
    """Adds ``stratum``: language and source; sources with few rows share their language's,
    and languages that still have few share one."""
    pair = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})  # else a null source looks like the whole language
    sizes = rows.groupBy("lang", "source").count()
    small = F.when(F.col("count") < LEAST_ROWS, F.col("count"))
    in_language = F.sum(small).over(Window.partitionBy("lang"))
    stratum = F.when(small.isNull(), pair).when(in_language >= LEAST_ROWS, F.to_json(F.struct("lang"))).otherwise("all others")
    named = stored(sizes.select(pair.alias("pair"), stratum.alias("stratum")), "strata", small=True)
    return rows.withColumn("pair", pair).join(named, "pair").drop("pair")


def _factored(estimates: DataFrame) -> DataFrame:
    """The Cholesky factor of each covariance, as columns ``f_row_column``."""
    for i in range(len(MEASURES)):
        for j in range(i + 1):
            rest = F.col(f"cov_{j}_{i}") - sum((F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"f_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"f_{j}_{j}"))
    return estimates


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and factored covariance of each stratum, one row each."""
    centre = [F.avg(m).alias(f"centre_{i}") for i, m in enumerate(MEASURES)]
    spread = [
        (F.covar_pop(a, b) * CORE_FACTOR + (LEAST_SPREAD[a] ** 2 if a == b else 0.0)).alias(f"cov_{MEASURES.index(a)}_{MEASURES.index(b)}")
        for a, b in combinations_with_replacement(MEASURES, 2)
    ]
    return stored(_factored(rows.groupBy("stratum").agg(*centre, *spread)), "estimates", small=True)


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the stratum's centre."""
    joined = rows.join(estimates, "stratum")
    for i, measure in enumerate(MEASURES):
        before = sum((F.col(f"f_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y_{i}", (F.col(measure) - F.col(f"centre_{i}") - before) / F.col(f"f_{i}_{i}"))
    squares = sum((F.col(f"y_{i}") ** 2 for i in range(len(MEASURES))), F.lit(0.0))
    return joined.withColumn("distance", squares).select(*rows.columns, "distance")


def robust_distances(rows: DataFrame) -> DataFrame:
    """Adds ``distance`` to rows that have a ``stratum`` and the measures.

    Starts from the medians and median deviations and repeats concentration steps: take the
    rows nearest to the centre, estimate anew. Each step can only lower the determinant.
    """
    medians = stored(rows.groupBy("stratum").agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"centre_{i}") for i, m in enumerate(MEASURES)]), "medians", small=True)
    off = [F.percentile_approx(F.abs(F.col(m) - F.col(f"centre_{i}")), 0.5, 1000).alias(f"off_{i}") for i, m in enumerate(MEASURES)]
    start = medians.join(rows.join(medians, "stratum").groupBy("stratum").agg(*off), "stratum")
    for i, j in combinations_with_replacement(range(len(MEASURES)), 2):
        start = start.withColumn(f"cov_{i}_{j}", (1.4826 * F.col(f"off_{i}")) ** 2 + LEAST_SPREAD[MEASURES[i]] ** 2 if i == j else F.lit(0.0))
    estimates = stored(_factored(start), "estimates", small=True)
    for _ in range(STEPS):
        placed = _with_distance(rows, estimates)
        limits = stored(placed.groupBy("stratum").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "limits", small=True)
        estimates = _estimates(placed.join(limits, "stratum").where("distance <= limit"))
    return _with_distance(rows, estimates)


def quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, distance``. A text fails the base rule with fewer than ten words or
    over a fifth of them in repeated windows; it then has no distance. Null languages and
    sources form groups of their own. Repeated rows are judged one by one, all alike.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = stored(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    judged = robust_distances(_with_stratum(found.where("not base_failed").withColumns(_measures())))
    judged = judged.select(*found.columns, (F.col("distance") <= FARTHEST).alias("kept"), "distance")
    rest = found.where("base_failed").select("*", F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.union(rest).drop("lang", "source")
