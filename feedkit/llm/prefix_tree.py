"""The tree of conversations that begin alike: how much text they share, and where they part.

A node stands for one distinct sequence of first turns; the root for the empty one. A
node's name is its smallest conversation and its depth.

Totals over whole subtrees are rolled up by centroid decomposition, because a tree can be
as deep as its longest conversation. Each round works on all components of what is left of
the tree at once. It picks the deepest node that holds half of its component's weight,
takes the total of what hangs below it, adds that to the nodes on the way up to the
component's top, and removes it. What is left are components of half the weight at most,
so the number of rounds grows with the logarithm of the tree's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkit.llm.tables import saved, small
from feedkit.operators.joins import skew_join
from feedkit.operators.running import running_totals

HOT_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["conv_id", "depth"]


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words) per turn: a and b add up a hash of each turn so far and
    its place, so equal sequences agree in depth, a and b."""
    turn = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = running_totals(turn, [F.col("turn"), F.col("role"), F.col("text")], {"depth": F.lit(1)}, by=["conv_id"])
    hashed = placed.select(
        "conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
        *[F.xxhash64("depth", "role", "text", F.lit(s)).cast("decimal(20,0)").alias(s) for s in "ab"])
    return running_totals(hashed, [F.col("depth")], {"a": F.col("a"), "b": F.col("b")}, by=["conv_id"])


class PrefixTree:
    """Saved tables of one tree. ``nodes``: conv_id, depth, parent_conv_id, n_convs, words (of
    the last turn) and weight. ``steps``: for the smallest of equal conversations, the node at
    each depth and its parent (conv_id, depth, node, parent). ``ends``: each conversation with
    its last node (member, conv_id, depth).

    ``turns`` has conv_id, turn, role and text. Turns stand in the order of turn (null first),
    then role and text; a null role or text counts as empty. ``conversations`` (conv_id) adds
    conversations without turns. Rows without a conv_id are left out."""

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None):
        rows = saved(prefixes(turns), "prefixes")
        empty = turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
        start = empty.where("conv_id IS NOT NULL").selectExpr(
            "conv_id", "0L AS depth", "0L AS words", "CAST(0 AS DECIMAL(30,0)) AS a", "CAST(0 AS DECIMAL(30,0)) AS b").distinct()
        rows = rows.unionByName(start)
        key = F.struct("depth", "a", "b").alias("key")
        last = saved(rows.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("key")), "last-turns")
        whole = saved(last.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n")), "conversations")
        # Equal conversations go on as one; n says how many they are.
        steps = saved(rows.join(small(whole.select("conv_id", "n", F.col("key.depth").alias("turns"))), "conv_id")
                      .select(key, "conv_id", "words", "n", "turns"), "steps")
        named = saved(
            steps.groupBy("key").agg(
                F.min("conv_id").alias("node"), F.sum("n").alias("n_convs"), F.first("words").alias("words"),
                F.sum(F.col("turns") - F.col("key.depth") + 1).alias("weight")), "nodes")
        at = saved(skew_join(named.select("key", "node"), steps.select("key", "conv_id"), "key", hot_rows=HOT_ROWS,
                             large_rows_distinct=True).select("conv_id", F.col("key.depth").alias("depth"), "node"), "places")
        above = at.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
        self.steps = saved(at.join(above, NODE, "left"), "steps")
        self.nodes = saved(
            named.select(F.col("node").alias("conv_id"), F.col("key.depth").alias("depth"), "n_convs", "words", "weight")
            .join(self.steps.where("conv_id = node").select(*NODE, F.col("parent").alias("parent_conv_id")), NODE), "nodes")
        self.ends = skew_join(named.select("key", "node"), last, "key", hot_rows=HOT_ROWS, large_rows_distinct=True).select(
            F.col("conv_id").alias("member"), F.col("node").alias("conv_id"), F.col("key.depth").alias("depth"))


def subtree_totals(tree: PrefixTree, values: DataFrame) -> DataFrame:
    """For each node of ``tree``, the sums of its subtree, itself included. ``values`` has
    conv_id and depth of every node and any columns to add up, all without nulls."""
    names = [c for c in values.columns if c not in NODE]
    top = ["top_conv", "top_depth"]
    root = tree.nodes.where("depth = 0").select(F.col("conv_id").alias("top_conv"), F.lit(0).cast("bigint").alias("top_depth"))
    # Per node: its own values, what it has gathered for its subtree so far, and the weight
    # of what is left below it.
    left = saved(
        tree.nodes.select(*NODE, "weight").join(values, NODE).crossJoin(F.broadcast(root.limit(1)))  # one row
        .select(*NODE, *top, "weight", *names, *[F.lit(0).cast(values.schema[n].dataType).alias(f"sum_{n}") for n in names]),
        "components")
    done = []
    while not left.isEmpty():
        total = left.groupBy(*top).agg(F.max("weight").alias("total"))
        centre = (
            left.select(*top, *NODE, "weight").join(small(total), top).where("2 * weight >= total")
            .groupBy(*top).agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c"))
            .select(*top, F.col("c.conv_id").alias("centre"), F.col("c.depth").alias("centre_depth"), F.col("c.weight").alias("centre_weight")))
        centre = saved(centre, "centroids")
        placed = left.join(small(centre), top)
        # A node is below the centroid if the way down to it passes a child of the centroid,
        # which becomes the top of its new component. Nodes of one conversation share the way.
        deeper = placed.where("depth > centre_depth").select("conv_id", "centre", (F.col("centre_depth") + 1).alias("depth")).distinct()
        child = saved(tree.steps.join(deeper, NODE).where("parent = centre")
                      .select("conv_id", "centre", F.col("depth").alias("child_depth"), F.col("node").alias("child")), "children")
        split = saved(
            placed.join(child.withColumnRenamed("child_depth", "_child_depth"),
                        (placed["conv_id"] == child["conv_id"]) & (placed["centre"] == child["centre"])
                        & (placed["centre_depth"] + 1 == F.col("_child_depth")) & (placed["depth"] > placed["centre_depth"]), "left")
            .select(*[placed[c] for c in [*left.columns, "centre", "centre_depth", "centre_weight"]], "child"), "split")
        is_centre = (F.col("conv_id") == F.col("centre")) & (F.col("depth") == F.col("centre_depth"))
        below = split.where(F.col("child").isNotNull() | is_centre).groupBy("centre", "centre_depth").agg(
            *[F.sum(n).cast(values.schema[n].dataType).alias(f"add_{n}") for n in names])
        below = saved(below, "component-totals")
        way_up = (
            tree.steps.join(small(centre.join(below, ["centre", "centre_depth"]).withColumnRenamed("centre", "conv_id")), "conv_id")
            .where("depth BETWEEN top_depth AND centre_depth")
            .select(F.col("node").alias("conv_id"), "depth", F.col("centre_weight").alias("less"), *[f"add_{n}" for n in names]))
        summed = saved(
            split.join(way_up, NODE, "left").select(
                *NODE, F.coalesce("child", "top_conv").alias("top_conv"),
                F.when(F.col("child").isNotNull(), F.col("centre_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
                (F.col("weight") - F.coalesce("less", F.lit(0))).alias("weight"), *names,
                *[(F.col(f"sum_{n}") + F.coalesce(f"add_{n}", F.lit(0))).cast(values.schema[n].dataType).alias(f"sum_{n}") for n in names],
                is_centre.alias("finished")),
            "components")
        done.append(summed.where("finished").select(*NODE, *[F.col(f"sum_{n}").alias(n) for n in names]))
        left = summed.where("NOT finished").drop("finished")
    result = done[0] if done else values.limit(0)
    for part in done[1:]:
        result = result.union(part)
    return result


def shared_beginnings(tree: PrefixTree) -> DataFrame:
    """One row per node: conv_id (smallest member), depth, parent_conv_id (null for the root),
    n_convs (conversations that begin so), n_children, n_leaves (childless nodes of its
    subtree, itself included) and saved_tokens (words that needn't be stored or computed again
    if each node of its subtree is kept once). No conversations give no rows."""
    children = tree.nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("depth").alias("n_children"))
    nodes = saved(tree.nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    values = nodes.select(*NODE, (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    return nodes.join(subtree_totals(tree, values), NODE).select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's members in ascending order, joined by commas: conv_id, depth and
    digest for every node in ``members`` (member, conv_id, depth); members are integers.

    A node may have a third of all members. They are joined in chunks by number range, and
    the chunks of a long list pass through its hash one by one."""
    chunks = members.groupBy(*NODE, F.shiftright("member", 16).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("member")), ",").alias("ids"))
    chunks = saved(chunks, "member-lists")
    short = chunks.groupBy(*NODE).agg(F.count("ids").alias("n"), F.min("range").alias("range"))
    single = chunks.join(short.where("n = 1").select(*NODE, "range"), [*NODE, "range"]).select(*NODE, F.sha2("ids", 256).alias("digest"))
    kind = members.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            finished = []
            for conv_id, depth, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == (conv_id, depth):
                    state.update(b",")
                else:
                    if node:
                        finished.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256()
                state.update(ids.encode())
            if finished:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*finished)], names=[*NODE, "digest"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=[*NODE, "digest"])

    long = (chunks.join(short.where("n > 1").select(*NODE), NODE).repartition(*NODE).sortWithinPartitions(*NODE, "range")
            .select(*NODE, "ids").mapInArrow(digests, f"conv_id {kind}, depth BIGINT, digest STRING"))
    return single.union(long)
