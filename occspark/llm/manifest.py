"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows become leaves, a tree is built for each group of rows, and another over the groups.  At
every level nodes are numbered, each is joined with its siblings by their computed numbers, and
the first node of every run emits the parent.  The path of siblings from a leaf to the root is
then handed down from the root, so each level is joined once more and no row is kept together
with others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occspark.operators.sequence import number_within_key, rank_rows
from occspark.sinks.stage import stored

#: Nodes of a run, whose digests are hashed into one.
FANOUT = 2
#: Paths are written after so many levels.
STORED_LEVELS = 5
STEP = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256, in lowercase hex, of texts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and its text, a null as ``-``."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*(written(c) for c in columns))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add what stands before and after each node in its run (``before``, ``after``: digests put together)."""
    slot = F.col("place") % fanout
    if fanout == 2:
        numbers = [F.col("place").bitwiseXOR(F.lit(1))]
    else:
        numbers = [F.col("place") - slot + (slot + shift) % fanout for shift in range(1, fanout)]
    joined, before, after = nodes, [], []
    for k, number in enumerate(numbers):
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias(f"_place{k}"), F.col("node").alias(f"_node{k}"))
        joined = joined.join(other, (F.col("tree") == F.col("_tree")) & (number == F.col(f"_place{k}")), "left").drop("_tree")
        # Siblings come in the order of their places, first those after the node, then those before it.
        before.append(F.when(F.col(f"_place{k}") < F.col("place"), F.col(f"_node{k}")).otherwise(""))
        after.append(F.when(F.col(f"_place{k}") > F.col("place"), F.col(f"_node{k}")).otherwise(""))
    return joined.select(*nodes.columns, F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Every level with siblings, from the leaves up.

    ``nodes``: tree, place (from 0), size (nodes of the tree at this level) and node.  Where the
    size is one, the node is the root, and the next level has no row of that tree.
    """
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 1
    while most:
        levels.append(stored(_with_siblings(nodes, fanout), "tree-level"))
        # No sibling stands before the first node of a run, so its own digest and those after it are the whole run.
        firsts = levels[-1].where((F.col("size") > 1) & (F.col("place") % fanout == 0))
        nodes = firsts.select("tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
                              digest(F.col("node"), F.col("after")).alias("node"))
        most = -(-most // fanout) if most > 1 else 0
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: tree, node."""
    return reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "node") for level in levels])


def _paths(levels: list[DataFrame], above: DataFrame | None, fanout: int) -> DataFrame:
    """The siblings on the way from each leaf to the top: tree, place, path.

    ``above``: tree and the path that its root has to go itself; without it the roots are the top.
    """
    paths = None
    for height, level in reversed(list(enumerate(levels))):
        tops = level.where("size = 1").select("tree", "place")
        own = tops.withColumn("path", F.array().cast(STEP)) if above is None else tops.join(above, "tree")
        if paths is not None:
            upper = paths.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "path")
            lower = level.where("size > 1").join(upper, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / fanout) == F.col("_place")))
            own = own.unionByName(lower.select("tree", "place", F.concat(F.array(F.struct("before", "after")), "path").alias("path")))
        # Levels near the top are small; writing them now and then keeps plans short.
        paths = stored(own, "paths") if height % STORED_LEVELS == STORED_LEVELS - 1 else own
    return paths


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(rows: DataFrame, columns: list[str], order: str, group: str, received: dict[str, str] | None = None, fanout: int = FANOUT) -> DataFrame:
    """``order`` of each row with leaf, subroot, root, proof_sha256, folded_root and verified.

    A leaf is the digest of the values of ``columns``.  The leaves of a ``group`` follow each other
    by ``order`` (nulls first, equal values by digest); groups follow each other by the bytes of
    their value, null first.  Every ``fanout`` nodes in a row are hashed into one until one is left:
    the subroot of a group, and over the subroots the root.  A last run may be shorter.

    ``proof_sha256`` is the digest of all siblings on the way up.  ``received`` names columns with
    values to check against the manifest, by the column they replace; ``folded_root`` is the root
    that follows from them and the siblings, and ``verified`` whether it is the true one.
    Without rows the result is empty.
    """
    received = received or {}
    groups = rank_rows(rows.select(F.col(group).alias("_group")).distinct(), ["_group"], "tree")
    groups = stored(groups.select("_group", F.col("tree").cast("long").alias("tree")), "groups")
    hashed = rows.select(F.col(group).alias("_key"), F.col(order).alias("_order"), row_digest([F.col(c) for c in columns]).alias("node"),
                         row_digest([F.col(received.get(c, c)) for c in columns]).alias("_found"))
    hashed = hashed.join(groups, F.col("_key").eqNullSafe(F.col("_group"))).drop("_key", "_group")
    leaves = stored(number_within_key(hashed, ["tree"], ["_order", "node"], "place").withColumn("place", F.col("place") - 1), "leaves")
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))

    levels = _levels(leaves.join(sizes, "tree").select("tree", "place", "size", "node"), fanout)
    subroots = stored(_roots(levels), "subroots")
    upper = _levels(subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(subroots.count()).alias("size"), "node"), fanout)
    root = (_roots(upper[-1:]).first() or {"node": None})["node"]
    above = stored(_paths(upper, None, fanout).select((F.col("place") + 1).alias("tree"), "path"), "paths-of-subroots")
    paths = _paths(levels, above, fanout)

    known = (leaves.join(paths, ["tree", "place"]).join(subroots.select("tree", F.col("node").alias("subroot")), "tree")
             .withColumn("root", F.lit(root).cast("string")))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return (known.select(F.col("_order").alias(order), F.col("node").alias("leaf"), "subroot", "root", digest(proof).alias("proof_sha256"),
                         folded(F.col("_found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
