"""Sharding by best-fit-decreasing bin packing of groups that stay whole.

Documents with equal texts form a group, which goes to one shard. Groups are taken by falling
size, and each goes to the fullest shard that still has room. Groups far smaller than a shard
are bundled by hash first: that leaves a bounded number of items to pack, however many
documents there are, and shards as even as the bundles are small.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.tables import stored, task_count

BUNDLES_PER_SHARD = 256


def _packed(sizes: list[int], bins: int, capacity: int) -> list[int] | None:
    """Best fit of falling sizes into bins of one capacity; None if they don't fit."""
    room = [(capacity, b) for b in range(bins)]  # sorted, so the tightest fit is found by bisection
    places = []
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at == len(room):
            return None
        left, chosen = room.pop(at)
        insort(room, (left - size, chosen))
        places.append(chosen)
    return places


def best_fit_decreasing(items: list[tuple[int, int]], bins: int) -> dict[int, int]:
    """Bin of each item, given ``(key, size)`` pairs, for the least capacity that holds them.

    An item larger than an even share of what is left gets a bin of its own, so that the
    others are still spread evenly.
    """
    items = sorted(items, key=lambda x: (-x[1], x[0]))
    placed, left = {}, sum(size for _, size in items)
    while items and len(placed) < bins - 1 and items[0][1] * (bins - len(placed)) > left:
        key, size = items.pop(0)
        placed[key], left = len(placed), left - size
    first, sizes = len(placed), [size for _, size in items]
    low, high, best = -(-left // (bins - first)) - 1, left, None
    while high - low > 1 or best is None:
        middle = (low + high) // 2 if best is not None else high
        tried = _packed(sizes, bins - first, middle)
        low, high, best = (low, middle, tried) if tried is not None else (middle, high, best)
    return placed | {key: first + b for (key, _), b in zip(items, best)}


def shards(docs: DataFrame, count: int) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of every document.

    Shards are near equal in bytes: UTF-8 bytes of the text plus 8 for each row. ``slot``
    numbers a shard's rows from 0 without gaps. A null text counts as empty. Only a group
    larger than an even share makes its shard larger than the others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("text_key"))
    rows = stored(rows, "document-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    unit = total // (count * BUNDLES_PER_SHARD) + 1
    # groups of a unit or more: at most count * BUNDLES_PER_SHARD of them, as they share the total
    large = stored(rows.groupBy("text_key").agg(F.sum("size").alias("group_size")).where(F.col("group_size") >= unit), "large-groups", small=True)
    bundles = count * BUNDLES_PER_SHARD
    # a large group's item is numbered beyond the bundles
    large = large.select("text_key", "group_size", (bundles + F.row_number().over(Window.orderBy("text_key")) - 1).alias("large_item"))
    small_item = F.pmod(F.xxhash64("text_key"), F.lit(bundles))
    rows = stored(rows.join(F.broadcast(large.select("text_key", "large_item")), "text_key", "left").withColumn("item", F.coalesce("large_item", small_item).cast("long")).drop("large_item", "text_key"), "packing-items")
    items = [(r["item"], r["size"]) for r in rows.groupBy("item").agg(F.sum("size").alias("size")).collect()]
    placed = best_fit_decreasing(items, count)
    places = docs.sparkSession.createDataFrame([*placed.items()], "item long, shard int")

    tasks = task_count(docs.sparkSession)
    chunk = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(8 * tasks)).cast("int")
    placed_rows = rows.join(F.broadcast(places), "item").withColumn("chunk", chunk)
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed_rows.groupBy("shard", "chunk").count().select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("chunk", "shard").orderBy("doc_id", "text_crc32")) - 1
    numbered = placed_rows.repartition(tasks, "chunk").withColumn("within", within).join(F.broadcast(bases), ["shard", "chunk"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("base") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
