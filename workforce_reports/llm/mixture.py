"""Mix sources to target weights under one token budget.

The weights form a tree (domain, language, source by default).  Each leaf can give its tokens at most
``max_epochs`` times.  The budget flows from the root down: a node's budget is split among its children
by weight, and what a child cannot use goes to its siblings first; only when all of them are full does
the rest return to the node's own siblings.  A leaf then gives whole epochs and, of one more, the
records that come first in a seeded random order, up to its budget.  A record that would overshoot by
more than it leaves open is passed over, and later ones fill the gap.  What no record of the leaf can
fill goes to its siblings' records, then to those of its ancestors' siblings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_reports.llm.tables import Scratch, same

LEVELS = ("domain", "lang", "source")
SLICE_BITS = 10
# Records that one pass over a node's open budget looks at; more passes follow while it may find others.
BATCH = 1000


def word_count(text: Column) -> Column:
    """White-space separated words; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def seeded_order(key: Column, seed: int) -> Column:
    """A position from 0 to 2**63 that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def leaf_budgets(leaves: DataFrame, budget: Column, levels: Sequence[str] = LEVELS) -> DataFrame:
    """``leaves`` (one row each: the levels, ``capacity`` and ``<level>_weight``) with the tokens each leaf gives.

    At each node the children are filled in the order of capacity per weight: a child that is full at
    the level the others reach takes its capacity, the others share the rest by weight.
    """
    tree = leaves.withColumn("share", budget.cast("double"))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[: depth + 1])
        weight = f"{level}_weight"
        children = tree.groupBy(*node).agg(F.sum("capacity").alias("room"), F.max(weight).alias("weight"), F.max("share").alias("given"))
        ratio = F.when(F.col("weight") > 0, F.col("room") / F.col("weight"))
        family = Window.partitionBy(*parent)
        fuller = family.orderBy(F.col("ratio").asc_nulls_last(), *node)
        filled = (
            children.withColumn("ratio", ratio)
            .withColumn("before", F.coalesce(F.sum("room").over(fuller.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("weight_left", F.sum("weight").over(fuller.rowsBetween(0, Window.unboundedFollowing)))
            # The water level when this child and all after it share what the fuller ones leave.
            .withColumn("level", (F.col("given") - F.col("before")) / F.nullif(F.col("weight_left"), F.lit(0.0)))
            .withColumn("is_full", F.col("ratio") <= F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("is_full"), F.col("level"))).over(family))
            .withColumn("share", F.when(F.col("ratio").isNull(), 0.0).when(F.col("is_full"), F.col("room")).otherwise(F.col("level") * F.col("weight")))
            .select(*node, "share")
        )
        tree = tree.drop("share").alias("t").join(filled.alias("f"), same(tree, filled, *node)).select("t.*", "f.share")
    return tree.withColumn("share", F.floor(F.least("share", "capacity") + 1e-6).cast("long"))


def level_weight(name: Column, weights: Mapping[str, float]) -> Column:
    """The weight given to ``name``; unnamed nodes get the one under ``*``, or 1."""
    found = F.lit(float(weights.get("*", 1.0)))
    for node, weight in weights.items():
        found = F.when(name == node, float(weight)).otherwise(found)
    return found


def in_last_epoch(order: Column) -> Column:
    """Whether the record at ``order`` is in its leaf's last, partial epoch: up to ``cut`` or among ``extra``."""
    return F.coalesce(order <= F.col("cut"), F.lit(False)) | F.array_contains("extra", order)


def fill(rows: DataFrame, cuts: DataFrame, node: Sequence[str], depth: int, scratch: Scratch) -> DataFrame:
    """``cuts`` with more records in ``extra``: those that bring the nodes at ``depth`` nearer to their budgets.

    ``left`` is what a leaf leaves open, negative where it overshoots; the leaves below a node share it.
    """
    group = list(node[:depth])
    turn, may_find_more = 0, True
    while may_find_more:
        short = cuts.withColumn("short", F.sum("left").over(Window.partitionBy(*group))).where("short > 0 and has_room")
        free = rows.alias("r").join(short.alias("c"), same(rows, short, *node)).where("words > 0 and words < 2 * short")
        free = free.where(~in_last_epoch(F.col("order"))).select("r.*", "c.short")
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", *node))
        first = free.withColumn("place", place).where(F.col("place") <= BATCH)
        listed = first.groupBy(*group).agg(
            F.max("short").alias("short"), F.count("*").alias("n"), F.array_sort(F.collect_list(F.struct("place", "order", *node, "words"))).alias("listed")
        )
        # One after the other, each record that lands nearer to the budget than going without it.
        chosen = F.expr("""aggregate(listed, struct(short AS short, slice(listed, 1, 0) AS chosen), (done, one) -> if(
            one.words < 2 * done.short, struct(done.short - one.words AS short, concat(done.chosen, array(one)) AS chosen), done)).chosen""")
        added = scratch.save(listed.select("n", F.explode(chosen).alias("one")).select("n", "one.*"), f"added-{depth}-{turn}")
        may_find_more = (added.agg(F.max("n")).first()[0] or 0) >= BATCH
        more = added.groupBy(*node).agg(F.collect_list("order").alias("orders"), F.sum("words").alias("used"))
        joined = cuts.alias("c").join(more.alias("m"), same(cuts, more, *node), "left")
        cuts = joined.select(
            *[f"c.{n}" for n in node], "epochs", "has_room", "cut",
            F.when(F.col("orders").isNull(), F.col("extra")).otherwise(F.concat("extra", "orders")).alias("extra"),
            (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
        )
        cuts = scratch.save(cuts, f"cuts-{depth}-{turn}")
        turn += 1
    return cuts


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    copies: str = "copies",
) -> DataFrame:
    """``docs`` with the long column ``copies``: how often each row goes into the mixture (0: not at all).

    Another column of that name gives way.

    ``levels`` names the tree's levels from the root down with the column each is read from,
    ``weights`` holds each level's weights among siblings.  The budget is ``budget_share`` of all words.
    A row that crosses its leaf's budget is taken if that lands nearer to the budget, else later rows are tried.
    Nulls in a level form a node of their own.  Empty texts hold no words and join the prefix they
    stand in; rows that repeat a key are taken or left together.  Empty tables give empty results.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    names = list(levels)
    leaf = [column.alias(f"leaf_{name}") for name, column in levels.items()]
    node = [f"leaf_{name}" for name in names]
    order = seeded_order(docs[key], seed)
    rows = docs.select(*leaf, order.alias("order"), word_count(docs[text]).alias("words"))
    rows = scratch.save(rows.groupBy(*node, "order").agg(F.sum("words").alias("words")), "rows")
    sliced = rows.withColumn("slice", F.shiftright("order", 63 - SLICE_BITS))

    slices = scratch.save(sliced.groupBy(*node, "slice").agg(F.sum("words").alias("words")), "slices")
    leaves = slices.groupBy(*node).agg(F.sum("words").alias("words"))
    leaves = leaves.withColumn("capacity", F.col("words") * max_epochs)
    leaves = leaves.withColumns({f"leaf_{name}_weight": level_weight(F.col(f"leaf_{name}"), weights.get(name, {})) for name in names})
    total = slices.agg(F.sum("words")).first()[0] or 0
    epochs = F.coalesce(F.expr("share div nullif(words, 0)"), F.lit(0))
    wanted = F.least(*[F.col(f"{n}_weight") for n in node], F.lit(1.0)) > 0
    given = leaf_budgets(leaves, F.lit(total * budget_share), node).select(
        *node, epochs.alias("epochs"), F.coalesce(F.expr("share % nullif(words, 0)"), F.lit(0)).alias("rest"), (wanted & (epochs < max_epochs)).alias("has_room")
    )
    given = scratch.save(given, "budgets")

    # The slice in which the running sum of a leaf crosses its budget, and the last row before that.
    running = F.sum("words").over(Window.partitionBy(*node).orderBy("slice")) - F.col("words")
    starts = slices.withColumn("before", running).alias("s").join(given.alias("g"), same(slices, given, *node)).select("s.*", "g.rest")
    crossed = scratch.save(starts.where("before <= rest and before + words > rest").select(*node, "slice", "before", "rest"), "crossed")
    inside = sliced.alias("r").join(crossed.alias("c"), same(sliced, crossed, *node, "slice")).select("r.*", "c.before", "c.rest")
    upto = F.col("before") + F.sum("words").over(Window.partitionBy(*node).orderBy("order"))
    last = inside.withColumn("upto", upto).where("upto <= rest").groupBy(*node).agg(F.max("order").alias("last"), F.max("upto").alias("upto"))
    first = crossed.select(*node, F.shiftleft(F.col("slice"), 63 - SLICE_BITS).alias("first"), "before")
    cuts = given.alias("g").join(first.alias("f"), same(given, first, *node), "left").join(last.alias("l"), same(given, last, *node), "left")
    # Without a row of its own inside the crossed slice, the prefix ends right before that slice.
    cuts = cuts.select(
        *[F.col(f"g.{n}") for n in node],
        "epochs",
        "has_room",
        F.coalesce("last", F.col("first") - 1).alias("cut"),
        F.array().cast("array<bigint>").alias("extra"),
        (F.col("rest") - F.coalesce("upto", "before", F.lit(0))).alias("left"),
    )
    cuts = scratch.save(cuts, "cuts")
    for depth in range(len(node), -1, -1):
        cuts = fill(rows, cuts, node, depth, scratch)

    # The input's columns stay in one struct, so that none can be mistaken for a column used here.
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
    placed = docs.select(row, order.alias("order"), *leaf)
    taken = F.col("epochs") + in_last_epoch(F.col("order")).cast("int")
    mixed = placed.alias("d").join(cuts.alias("c"), same(placed, cuts, *node))
    kept = [F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() != copies.lower()]
    return mixed.select(*kept, taken.cast("long").alias(copies))
