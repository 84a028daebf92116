"""Mixing sources to target weights through a tree of domains, languages and sources.

A budget of tokens flows down the tree. Each node's budget is shared among its children by
weight; a child that can't fill its share gives the rest to its siblings first, and only what
all of them can't take goes back to the level above. Each leaf then repeats its documents for
as many whole epochs as its budget holds, and takes a prefix of the next epoch's seeded order
for the rest. All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.tables import stored

ROUNDS, DIGIT_BITS = 4, 8
KEY_BITS = ROUNDS * DIGIT_BITS


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def _weight(level: str, weights: dict[str, float]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.items():
        weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column) -> DataFrame:
    """Adds ``budget`` to leaves with columns ``levels`` and ``supply``.

    Children are filled up to one water line: each gets ``line * weight`` or its supply, if
    that is less. With children sorted by supply over weight, the line is the highest of what
    would be left for each after all before it took their whole supply. A weight is that of
    the child's name at its level, 1 if none is given; a name of weight 0 gets nothing.
    """
    known = leaves
    for level in levels:
        known = known.where(_weight(level, weights.get(level, {})) > 0)
    known = known.withColumn("budget", budget)
    for depth, level in enumerate(levels):
        node, parent = levels[: depth + 1], levels[:depth]
        nodes = known.groupBy(*node).agg(F.sum("supply").alias("supply"), F.first("budget").alias("above"))
        nodes = nodes.withColumn("weight", _weight(level, weights.get(level, {})))
        order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), level)
        taken = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("line", (F.col("above") - taken) / sharing)
        line = F.max("line").over(Window.partitionBy(*parent))
        nodes = nodes.select(*[F.col(c).alias(f"__{c}") for c in node], F.least(F.col("supply").cast("double"), line * F.col("weight")).alias("__budget"))
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in node]
        known = known.join(nodes, same).withColumn("budget", F.col("__budget")).select(*leaves.columns, "budget")
        known = stored(known, "budgets", small=True)
    return known


def _key(seed: int, epoch: Column) -> Column:
    """A row's place in the order of an epoch, as a number of ``KEY_BITS`` bits."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed), epoch), F.lit(1 << KEY_BITS))


def _plan(rows: DataFrame, levels: list[str], weights: dict, share: float, epochs: int, seed: int) -> DataFrame:
    """``levels, whole, cut`` of each leaf: whole epochs, and the key that ends the prefix.

    The cut is found digit by digit from token sums, so no leaf is ever sorted.
    """
    leaves = stored(rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")), "leaves", small=True).where("tokens > 0")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    planned = leaf_budgets(leaves.withColumn("supply", F.col("tokens") * epochs), levels, weights, F.lit(share * total))
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = planned.select(*levels, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"), F.lit(0).cast("long").alias("cut"))
    for done in range(ROUNDS):
        plan = stored(plan, "mixing-plan", small=True)
        step = 1 << (KEY_BITS - DIGIT_BITS * (done + 1))
        keyed = _with_plan(rows, plan, levels).withColumn("digit", F.floor((_key(seed, F.col("whole")) - F.col("cut")) / step))
        sums = keyed.where((F.col("digit") >= 0) & (F.col("digit") < 1 << DIGIT_BITS)).groupBy(*levels, "digit").agg(F.sum("n_tokens").alias("tokens"))
        upto = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("digit"))
        # the first digit whose rows no longer fit; those before it are taken
        over = _with_plan(sums.withColumn("upto", upto), plan, levels).where("upto > rest + 1e-6")
        ends = over.groupBy(*levels).agg(F.min(F.struct("digit", (F.col("upto") - F.col("tokens")).alias("taken"))).alias("end"))
        ends = ends.select(*[F.col(c).alias(f"__{c}") for c in levels], "end")
        plan = plan.join(ends, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in levels], "left")
        cut = F.col("cut") + F.coalesce(F.col("end.digit"), F.lit(1 << DIGIT_BITS)) * step
        plan = plan.select(*levels, "whole", (F.col("rest") - F.coalesce(F.col("end.taken"), F.lit(0))).alias("rest"), cut.alias("cut"))
    return stored(plan, "mixing-plan", small=True)


def _with_plan(rows: DataFrame, plan: DataFrame, levels: list[str]) -> DataFrame:
    renamed = plan.select(*[F.col(c).alias(f"__{c}") for c in levels], "whole", "rest", "cut")
    return rows.join(renamed, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in levels]).drop(*[f"__{c}" for c in levels])


LEVELS = ["domain", "lang", "source"]


def _tokens_and_plan(docs: DataFrame, domain: Column, weights: dict, share: float, epochs: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each document's place in the tree and its tokens, stored without texts; and the plan."""
    rows = docs.select(F.col("doc_id").cast("long"), domain.alias("domain"), "lang", "source", count_words(F.col("text")).cast("long").alias("n_tokens"))
    rows = stored(rows, "document-tokens")
    plan = _plan(rows, LEVELS, weights, share, epochs, seed)
    return rows, plan.select(*[F.col(c).alias(f"__{c}") for c in LEVELS], F.col("whole").alias("__whole"), F.col("cut").alias("__cut"))


def _copies(seed: int) -> Column:
    return F.coalesce(F.col("__whole") + (_key(seed, F.col("__whole")) < F.col("__cut")).cast("long"), F.lit(0)).cast("int")


def mixture(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], share: float = 1.0, epochs: int = 4, seed: int = 0) -> DataFrame:
    """``doc_id, domain, lang, source, n_tokens, copies`` of every document.

    ``copies`` tells how often the mixture holds the document. The budget is ``share`` of the
    table's tokens (words); no source is used for more than ``epochs`` epochs. Null names are
    nodes of their own. Rows with one id share a place in each epoch's order and go in or
    stay out together, as do rows without an id.
    """
    rows, plan = _tokens_and_plan(docs, domain, weights, share, epochs, seed)
    joined = rows.join(plan, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in LEVELS], "left")
    return joined.select(*rows.columns, _copies(seed).alias("copies"))


def mixed_documents(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], share: float = 1.0, epochs: int = 4, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mixture holds it; columns stay as they are.

    The plan has one row per leaf of the tree, so texts are not shuffled to apply it.
    """
    plan = _tokens_and_plan(docs, domain, weights, share, epochs, seed)[1]
    names = dict(zip(LEVELS, (domain, F.col("lang"), F.col("source"))))
    joined = docs.join(plan, [value.eqNullSafe(F.col(f"__{c}")) for c, value in names.items()])
    repeated = F.explode(F.array_repeat(F.lit(0), _copies(seed)))
    return joined.withColumn("__copy", repeated).select(*docs.columns)
