"""A Merkle manifest: digests that prove which rows a data set holds.

The rows of a group are the leaves of its tree, in the order of their ids. Every
node is labelled with the interval of leaf ranks that it covers, so
ancestors are found by containment, level by level, and the siblings of a node are
what remains of its parent's interval. A second tree over the roots of
all groups gives one root for the data set.

A leaf is proved by its siblings on the way up. They are handed down from parent to
children, so a row meets one node instead of one for each level.

Odd rows: NULL values have a mark of their own, and rows with a NULL group form a group.
Rows that repeat an id are leaves each, ordered by digest. Very long texts are
reduced to their digest before any row moves. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportlake.llm.storage import stored

FAN_OUT = 8


def row_digest(*values: Column) -> Column:
    """SHA-256 of all values, each with its length in bytes, so that no two rows
    of different values read the same."""
    parts = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*parts), 256)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank`` from 0 within each ``tree``, and ``size``, its leaves.

    Rows are sorted across tasks and numbered where they lie; only the counts of
    each task and tree are added up.
    """
    at = F.monotonically_increasing_id()
    placed = stored(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at), "leaves"
    ).withColumn("task", F.shiftright("at", 33))
    trees = Window.partitionBy("tree")
    runs = (
        placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("size", F.sum("n").over(trees))
        .withColumn("shift", F.sum("n").over(trees.orderBy("task")) - F.col("n") - F.col("first"))
        .select(F.col("tree").alias("run_tree"), F.col("task").alias("run_task"), "shift", "size")
    )
    same = F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("task") == F.col("run_task"))
    return placed.join(runs, same).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "shift", "run_tree", "run_task")


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """The nodes that cover ``span`` leaves each, with their children."""
    children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
    return (
        nodes.where(F.col("size") * FAN_OUT > span)
        .groupBy("tree", "size", F.expr(f"low div {span}").alias("place"))
        .agg(children.alias("children"))
        .select(
            "tree", "size", F.col("children")[0]["low"].alias("low"), F.expr("children[size(children) - 1].high").alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children",
        )
    )


def _climb(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The nodes of every level: leaves first, each with ``size``, the leaves of
    its tree, and the interval from ``low`` to before ``high``."""
    ranked = _ranked(leaves, order).withColumn("low", F.col("rank")).withColumn("high", F.col("rank") + 1).drop("rank")
    largest = ranked.agg(F.max("size")).first()[0] or 0
    levels, span = [ranked], 1
    while span < largest:
        span *= FAN_OUT
        nodes = levels[-1].select("tree", "size", "low", "high", "digest")
        levels.append(stored(_parents(nodes, span), "nodes"))
    return levels


def _is_root() -> Column:
    return F.col("high") - F.col("low") == F.col("size")


def _below(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """Nodes with the ``subroot`` and ``path`` that they get from the parent whose
    interval contains theirs. Parents cover ``span`` leaves."""
    up = parents.select(*[F.col(c).alias(f"up_{c}") for c in ("tree", "low", "high", "children", "subroot", "path")])
    contained = (
        F.col("tree").eqNullSafe(F.col("up_tree"))
        & (F.expr(f"low div {span}") == F.expr(f"up_low div {span}"))
        & (F.col("up_low") <= F.col("low")) & (F.col("high") <= F.col("up_high"))
    )
    before, after = (
        F.expr(f"array_join(transform(filter(up_children, c -> {side}), c -> c.digest), '')") for side in ("c.high <= low", "c.low >= high")
    )
    path = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "up_path")
    return nodes.where(~_is_root()).join(up, contained).select(*nodes.columns, F.col("up_subroot").alias("subroot"), path.alias("path"))


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``subroot`` and ``path``, which ``tops`` gives for the root of
    each ``tree``."""
    top = tops.select(F.col("tree").alias("top_tree"), "subroot", "path")
    above = None
    for i in reversed(range(len(levels))):
        nodes = levels[i]
        found = nodes.where(_is_root()).join(top, F.col("tree").eqNullSafe(F.col("top_tree"))).drop("top_tree")
        if above is not None:
            found = found.unionByName(_below(nodes, above, FAN_OUT ** (i + 1)))
        above = found
    return above


def build_manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``subroot``, the root digest of a row's group, ``root``, that of all rows,
    and ``path``, the digests ``before`` and ``after`` the row's own on each level from
    the leaf to the root.

    ``leaves`` holds ``digest`` (see :func:`row_digest`), the columns of ``order`` and
    whatever else is wanted of a row. Groups are ordered by value, NULL first.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "path")])
    levels = _climb(leaves.select(F.col(group).alias("tree"), "digest", row.alias("row")), [*(f"row.`{c}`" for c in order), "digest"])
    roots = levels[0].where(_is_root()).select("tree", "digest")
    for nodes in levels[1:]:
        roots = roots.unionByName(nodes.where(_is_root()).select("tree", "digest"))
    groups = _climb(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("member"), "digest"), ["member"])
    root = groups[-1].select("digest").first()
    start = groups[0].sparkSession.createDataFrame([(0,)], "tree int").select(
        "tree", F.lit("").alias("subroot"), F.expr("CAST(array() AS array<struct<before: string, after: string>>)").alias("path")
    )
    tops = _descend(groups, start).select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "path")
    return _descend(levels, tops).select("row.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "path")


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to. It equals the root of
    the manifest only if the row is unchanged."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))
