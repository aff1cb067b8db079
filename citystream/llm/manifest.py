"""A hash tree over a dataset: one root for all documents, a path to it for each.

Documents are leaves in the order of their ids.  Three neighbours have one parent, the
trees of all sources are joined by one more tree, and its root stands for the dataset.
A document and its path are enough to compute the root again, so a copy that has
changed anywhere is found without reading any other document.

A tree is rolled up in blocks of 3 ** 6 neighbours.  A node's rank in its block is
written in base 3 and the digits are grouped away one after the other: each grouping
hashes up to three structs and nests them in their parent's.  The struct of a block's
last node then holds the whole block, from which one expression makes the paths of all
its nodes.  Blocks are the leaves of the next tier, so no task holds a whole source, and
what comes from above reaches a block by a join of one row with one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystream.llm.common import corpus_table
from citystream.session import materialize

FAN, DIGITS = 3, 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A path step is the digests of a node's siblings before and after it, joined; this is a path without steps.
NO_STEPS = "CAST(array() AS array<struct<before: string, after: string>>)"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a document: each field as its length in UTF-8 bytes, ``:`` and its value, or ``-`` for null."""
    values = [F.col(f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def ranked(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``leaves`` plus ``rank`` (from 0) and ``n`` within their tree, without bringing a tree into one task.

    Rows are sorted over all tasks.  A task's rows of a tree follow those of the
    tasks before it, whose numbers are added up from one row per task and tree.
    """
    spread = leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = materialize(spread.withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33)  # the upper bits name the task
    parts = placed.groupBy(F.col(tree).alias("of_tree"), task.alias("of_task")).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    before = Window.partitionBy("of_tree").orderBy("of_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    parts = parts.withColumn("n", F.sum("held").over(Window.partitionBy("of_tree")))
    own = placed.withColumn("task", task).join(parts, (F.col("task") == F.col("of_task")) & F.col(tree).eqNullSafe(F.col("of_tree")))
    return own.withColumn("rank", F.col("at") - F.col("first") + F.col("before")).select(*leaves.columns, "rank", "n")


def roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, block, n, node) of ``nodes`` (tree, rank, n, digest, item).

    ``node`` has the block's ``digest`` and, nested in ``below``, all that it was made
    from.  A level at which the tree has one node left is passed through.
    """
    size = FAN**DIGITS
    node = F.struct(F.pmod("rank", F.lit(FAN)).alias("digit"), "digest", F.col("item").alias("below")).alias("node")
    digits = [F.pmod(F.floor(F.col("rank") / FAN**k), F.lit(FAN)).alias(f"d{k}") for k in range(1, DIGITS)]
    level = nodes.select("tree", F.floor(F.col("rank") / size).alias("block"), "n", *digits, node)
    level = level.repartition("tree", "block")  # serves all groupings below
    for k in range(1, DIGITS + 1):
        rest = [f"d{i}" for i in range(k, DIGITS)]
        level = level.groupBy("tree", "block", "n", *rest).agg(F.sort_array(F.collect_list("node")).alias("below"))
        own = F.when(F.col("n") > FAN ** (k - 1), F.sha2(F.array_join(F.col("below.digest"), ""), 256)).otherwise(F.get("below.digest", F.lit(0)))
        own = F.struct((F.col(f"d{k}") if k < DIGITS else F.lit(0).cast("long")).alias("digit"), own.alias("digest"), "below")
        level = level.select("tree", "block", "n", *rest[1:], own.alias("node")) if k < DIGITS else level.select("tree", "block", "n", own.alias("node"))
    return level


def with_paths(blocks: DataFrame) -> DataFrame:
    """The nodes that :func:`roll_up` took, as (item, digest, path, top), from blocks with the path and top of their own."""

    def step(below: Column, at: Column, k: int) -> Column:
        others = [F.array_join(part, "") for part in (F.slice(below["digest"], 1, at), F.slice(below["digest"], at + 2, FAN))]
        own = F.array(F.struct(others[0].alias("before"), others[1].alias("after")))
        return F.when(F.col("n") > FAN ** (k - 1), own).otherwise(F.expr(NO_STEPS))

    def walk(node: Column, k: int, steps: tuple[Column, ...]) -> Column:
        if k == 0:
            return F.array(F.struct(node["below"].alias("item"), node["digest"].alias("digest"), F.concat(*steps, "path").alias("path")))
        below = node["below"]
        return F.flatten(F.transform(below, lambda child, at: walk(child, k - 1, (step(below, at, k), *steps))))

    return blocks.select("top", F.explode(walk(F.col("node"), DIGITS, ())).alias("leaf")).select("leaf.*", "top")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Roll ``nodes`` up tier by tier until every tree is one block; the blocks of each tier, lowest first."""
    tiers = []
    while True:
        tiers.append(materialize(roll_up(nodes)))
        if not tiers[-1].filter("block > 0").head(1):
            return tiers
        n = F.ceil(F.col("n") / FAN**DIGITS).alias("n")
        nodes = tiers[-1].select("tree", F.col("block").alias("rank"), n, "node.digest", F.struct("tree", "block").alias("item"))


def descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry paths down: ``above`` has a row (tree, path, top) per tree; returns those of the lowest tier's nodes."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for i, blocks in reversed([*enumerate(tiers)]):
        above = above.withColumnsRenamed({"tree": "of_tree", "block": "of_block"})
        nodes = with_paths(blocks.join(above, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))))
        above = nodes.select("item.*", "path", "top") if i else nodes
    return above


def build_manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, source, leaf, any others) plus subroot, root and ``path``.

    ``subroot`` is the root of the source's tree and ``root`` that of all.  ``path``
    lists the siblings' digests from the leaf up.  A missing source is a source of its
    own, the first.  Rows that repeat an id are leaves of their own, ordered by their
    digest.  An empty table gives an empty result.
    """
    own = leaves.select(F.col("source").alias("tree"), F.col("leaf").alias("digest"), "doc_id", F.struct(*leaves.columns).alias("item"))
    documents = grow(ranked(own, "tree", ["doc_id", "digest"]))
    roots = documents[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "node.digest")
    sources = grow(ranked(roots, "tree", ["source"]).withColumn("item", F.struct("source", F.col("digest").alias("subroot"))))
    top = sources[-1].select("tree", F.expr(NO_STEPS).alias("path"), F.col("node.digest").alias("top"))
    above = descend(sources, top).select(F.col("item.source").alias("tree"), "path", F.struct("item.subroot", F.col("top").alias("root")).alias("top"))
    return descend(documents, above).select("item.*", "top.*", "path")


def siblings(path: str = "path") -> Column:
    """All digests of a path in a row."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest leads to along ``path``."""
    return F.aggregate(path, F.col(leaf), lambda own, s: digest(s["before"], own, s["after"]))


def verify(leaves: DataFrame, received: str = "received") -> DataFrame:
    """Check documents that came back: is the root still reached from the digest in the column ``received``?

    ``leaves`` are as for :func:`build_manifest`.  Returns doc_id, leaf, subroot, root,
    the digest of the path's siblings (``proof_sha256``), ``folded_root`` and ``verified``.
    """
    checked = build_manifest(leaves).withColumn("folded_root", folded(received))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
