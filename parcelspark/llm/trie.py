"""The trie of all conversations: a node for each beginning that occurs, with what the conversations below it share.

Nodes are found from the deepest ones up.  At each depth, conversations that end there join the nodes that are left from
the depth below; then each node drops its last turn, and those that are equal now merge.  Subtrees of few conversations
are peeled within one task; the beginnings above them, which many conversations share, are merged by Spark.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import materialize

#: Different conversations that one task peels together at most.
TOGETHER = 2_000

#: Conversation numbers that are written into one text before their digest is taken.
IDS_A_TEXT = 10_000

#: The name of the node that all conversations start from.
ROOT = ""

_MEASURES = "node string, depth int, conv long, parent_conv long, n_convs long, n_children long, n_leaves long, saved_bytes long"


class _Node(NamedTuple):
    """A node or an ended conversation, with the names of the nodes that lead to it and the sizes of their last texts."""

    depth: int
    conv: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved: int
    names: list[str]
    sizes: list[int]
    n_crowded: int  # nodes on the way that are too crowded to be merged here

    def row(self, parent_conv: int | None, above: int = 0) -> tuple:
        found = (self.names[self.depth - 1], self.depth, self.conv, parent_conv, *self[2:6])
        return (*found, self.names[:above], self.sizes[:above])


def _peel(conversations: pd.DataFrame) -> pd.DataFrame:
    """The nodes of whole subtrees, from their different conversations; only the tops know the nodes above them."""
    ended, left, found = defaultdict(list), [], []
    for conv, n, names, sizes, n_crowded in conversations[["conv", "n", "names", "sizes", "n_crowded"]].itertuples(index=False):
        ended[len(names)].append(_Node(len(names), conv, n, 0, 0, 0, names, sizes, n_crowded))
    for depth in range(max(ended), 0, -1):
        groups = defaultdict(list)
        for part in left + ended.pop(depth, []):
            groups[part.names[depth - 1]].append(part)
        left = []
        for parts in groups.values():
            children = [part for part in parts if part.depth > depth]
            conv, n_convs = min(part.conv for part in parts), sum(part.n_convs for part in parts)
            saved = sum(child.saved for child in children) + (n_convs - 1) * int(parts[0].sizes[depth - 1])
            n_leaves = sum(child.n_leaves for child in children) or 1
            node = _Node(depth, conv, n_convs, len(children), n_leaves, saved, *parts[0][6:])
            found += [child.row(conv) for child in children]
            if depth == node.n_crowded + 1:
                found.append(node.row(None, node.n_crowded))
            else:
                left.append(node)
    return pd.DataFrame(found)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", together: int = TOGETHER,
) -> tuple[DataFrame, DataFrame]:
    """Two tables: all nodes of the trie, and the node at which each conversation ends.

    A node has its name ``node``, its ``depth`` (0 for the root), the least key of a conversation through it (``conv``) and
    through its parent (``parent_conv``, null for the root), the number of conversations through it, of its children and
    of the leaves below it, and ``saved_bytes``: what the subtree saves by storing each shared text once.  The second table
    has ``conv`` and ``node``.

    Keys are integers.  Turns are ordered by ``turn`` (null first), equal ones by their contents, and all of them count,
    repeated rows too.  A null role or text is empty.  ``conversations`` may name more keys, of conversations without
    turns, which end at the root.  Turns without a key are left out.  Without conversations there is no node.
    """
    role_, text_ = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    # Only hashes and sizes are shuffled here, not texts.
    rows = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), F.xxhash64(role_, text_).alias("said"),
        F.xxhash64(text_, role_).alias("said_2"), F.octet_length(text_).cast("long").alias("size"),
    )
    in_order = Window.partitionBy("conv").orderBy("turn", "said", "said_2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", F.row_number().over(in_order)).select(
        "conv", "depth", "size", F.bit_xor(F.xxhash64("depth", "said")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("said_2", "depth")).over(so_far).alias("b"),
    )
    step = F.struct("depth", F.concat_ws(":", "depth", F.hex("a"), F.hex("b")).alias("name"), "size")
    whole = rows.groupBy("conv").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    whole = whole.select("conv", F.col("steps.name").alias("names"), F.col("steps.size").alias("sizes"))
    if conversations is not None:
        keys = conversations.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv")).distinct()
        whole = keys.join(whole, "conv", "left")
    none = F.array()
    whole = materialize(whole.select(
        "conv", F.coalesce(F.element_at("names", -1), F.lit(ROOT)).alias("node"),
        F.coalesce("names", none.cast("array<string>")).alias("names"), F.coalesce("sizes", none.cast("array<long>")).alias("sizes"),
    ))
    return _nodes(whole, together), whole.select("conv", "node")


def _nodes(whole: DataFrame, together: int) -> DataFrame:
    """All nodes, from each conversation with the names of the nodes on its way."""
    measures = [field.split()[0] for field in _MEASURES.split(", ")]
    least = whole.groupBy("node").agg(F.min("conv").alias("conv"), F.count("*").alias("n"))
    different = materialize(whole.drop("node").join(least, "conv"))
    names = different.select("conv", F.explode("names").alias("name"))
    crowded = names.groupBy("name").count().filter(F.col("count") > together).select("name")
    n_crowded = names.join(crowded, "name").groupBy("conv").agg(F.count("*").cast("int").alias("n_crowded"))
    different = materialize(different.join(n_crowded, "conv", "left").fillna(0, "n_crowded"))

    # Below the crowded beginnings, subtrees hold few conversations each, and a task takes several of them.
    top = F.try_element_at("names", F.col("n_crowded") + 1)
    tasks = different.count() // together + 1
    peeled = different.filter(top.isNotNull()).groupBy(F.pmod(F.xxhash64(top), F.lit(tasks)))
    found = materialize(peeled.applyInPandas(_peel, _MEASURES + ", above array<string>, sizes array<long>"))
    done = [found.filter("parent_conv is not null").select(measures)]
    tops = found.filter("parent_conv is null")
    ended = different.filter(F.size("names") == F.col("n_crowded"))

    children = None
    for depth in range(different.agg(F.max("n_crowded")).first()[0] or 0, -1, -1):
        here = tops.filter(F.col("depth") == depth + 1)
        children = here if children is None else children.unionByName(here)
        children = children.withColumn("parent", F.coalesce(F.try_element_at("above", F.lit(-1)), F.lit(ROOT)))
        parts = children.select(
            F.col("parent").alias("node"), "conv", "n_convs", F.lit(1).alias("child"), "n_leaves", "saved_bytes", "above", "sizes",
        ).unionByName(ended.filter(F.size("names") == depth).select(
            "node", "conv", F.col("n").alias("n_convs"), F.lit(0).alias("child"), F.lit(0).alias("n_leaves"),
            F.lit(0).alias("saved_bytes"), F.col("names").alias("above"), "sizes",
        ))
        merged = parts.groupBy("node").agg(
            F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_bytes").alias("below"),
            F.any_value("above").alias("above"), F.any_value("sizes").alias("sizes"),
        )
        size = F.coalesce(F.try_element_at("sizes", F.lit(-1)), F.lit(0))
        merged = materialize(merged.select(
            "node", F.lit(depth).alias("depth"), "conv", F.lit(None).cast("long").alias("parent_conv"), "n_convs", "n_children",
            "n_leaves", (F.col("below") + (F.col("n_convs") - 1) * size).alias("saved_bytes"),
            *(F.slice(name, 1, max(depth - 1, 0)).alias(name) for name in ("above", "sizes")),
        ))
        parents = merged.select(F.col("node").alias("parent"), F.col("conv").alias("through"))
        done.append(children.join(parents, "parent").withColumn("parent_conv", F.col("through")).select(measures))
        children = merged
    return reduce(DataFrame.unionByName, [*done, children.select(measures)])


def digest_conversations(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the keys that end at each node, in ascending order and joined by commas.

    Keys are first written into texts of bounded length.  One digest can only be taken in order, so a task then reads the
    texts of a node one after the other, without holding them together.
    """
    block = F.floor(F.col("conv") / IDS_A_TEXT).alias("block")
    ids = F.transform(F.array_sort(F.collect_list("conv")), lambda conv: conv.cast("string"))
    texts = ends.groupBy("node", block).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"], batch["ids"]):
                if name == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    in_order = texts.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return in_order.mapInPandas(digest, "node string, ends_sha256 string")


def report_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie with what they save, and a digest of the conversations that end at each."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(digest_conversations(ends), "node", "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent_conv").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
