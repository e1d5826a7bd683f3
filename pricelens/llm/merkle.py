"""A Merkle tree over documents, with a proof for each.

Each language has a tree over its documents in the order of their ids, and one more tree joins the languages.
Nodes are labelled with the interval of leaf ranks that they cover. What a document's proof needs are the
nodes whose parent covers the document while they do not themselves: the parent's interval less the
ancestor's. Nodes are kept in buckets of a few levels, so a document meets one small bucket, whose topmost
node meets the next bucket above, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.positions import numbered, slices, text_key
from pricelens.llm.storage import stored
from pricelens.operators.ordering import BUCKET, in_ranges

#: Levels of nodes in one bucket, which so covers up to 2 ** LEVELS nodes of the level below.
LEVELS = 6
STEP = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of the values one after another: each ``-`` if NULL, else its UTF-8 bytes' number, ``:`` and the value."""
    marked = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def document_digest(n_chars: Column | None = None) -> Column:
    return digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") if n_chars is None else n_chars, F.col("text"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """(doc_id, leaf, presented, subroot, root, proof) of every document.

    ``proof`` holds, from the leaf up, the digests to the left and to the right of the document's ancestor at each
    level ('' for none). ``presented`` is any digest to be checked against the tree later, such as that of another
    copy of the document; by default the leaf itself. Documents without a language form a tree of their own and
    come first; those without an id come first in theirs. Copies of a row are leaves of their own. Columns other
    than doc_id, source, lang, n_chars and text are not read.
    """
    leaf = document_digest()
    rows = stored(docs.select("doc_id", text_key("lang").alias("tree"), leaf.alias("digest"),
                              (leaf if presented is None else presented).alias("presented")), "leaves")
    key = F.coalesce(F.col("doc_id"), F.lit(-2 ** 63))
    ranged = in_ranges(rows.withColumn("key", key), "key", slices(docs)).drop("key")
    leaves = stored(numbered(ranged, ["tree"], BUCKET, [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("presented")])
                    .select("doc_id", "presented", "tree", "digest", F.col("position").alias("lo"), "total"), "leaves")
    buckets = _buckets(leaves)
    # One row for each language: few enough to number in one go.
    subroots = stored(buckets[-1].select(F.col("tree").alias("lang"), F.lit("").alias("tree"), F.col("top.digest").alias("digest"),
                                         (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("lo"),
                                         F.count(F.lit(1)).over(Window.partitionBy()).alias("total")), "subroots")
    above = _with_proofs(subroots, _buckets(subroots)).select(F.col("lang").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return (_with_proofs(leaves, buckets, above)
            .select("doc_id", F.col("digest").alias("leaf"), "presented", "subroot", "root", "proof"))


def _buckets(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, in a table for every LEVELS levels.

    A row is a bucket: a list of nodes for each of its levels, and ``top``, the node above them.
    """
    highest = leaves.agg(F.max("total")).first()[0] or 0
    nodes, tables = leaves.select("tree", "total", "lo", (F.col("lo") + 1).alias("hi"), "digest"), []
    while not tables or highest > 2 ** (LEVELS * len(tables)):
        base = LEVELS * len(tables)
        run = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest")))
        table = nodes.groupBy("tree", "total", F.shiftright("lo", base + LEVELS).alias("bucket")).agg(run.alias("level0"))
        for level in range(1, LEVELS + 1):
            below = F.col(f"level{level - 1}")
            # A single node that covers its whole tree is the root and gets no parent.
            table = table.withColumn(f"level{level}", F.when(F.col("total") > 2 ** (base + level - 1), _parents(below)).otherwise(below))
        levels = F.array(*(f"level{level}" for level in range(LEVELS)))
        tables.append(stored(table.select("tree", "total", "bucket", levels.alias("levels"), F.col(f"level{LEVELS}")[0].alias("top")), f"nodes{base}"))
        nodes = tables[-1].select("tree", "total", "top.*")
    return tables


def _parents(nodes: Column) -> Column:
    """A node over every two consecutive ones; the last may be over one."""
    def parent(start: Column) -> Column:
        pair = F.slice(nodes, start, F.lit(2))
        return F.struct(pair[0]["lo"].alias("lo"), F.element_at(pair, -1)["hi"].alias("hi"),
                        F.sha2(F.array_join(pair["digest"], ""), 256).alias("digest"))

    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(2)), parent)


def _with_proofs(leaves: DataFrame, buckets: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Add ``root``, ``subroot`` and ``proof`` to leaves; ``above`` continues the proofs of whole trees."""
    top = buckets[-1]
    if above is None:
        top = top.select("*", F.col("top.digest").alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(STEP).alias("proof"))
    else:
        top = top.join(above, "tree")
    for below in reversed(range(len(buckets) - 1)):
        nodes = buckets[below].withColumn("lo", F.col("top.lo"))
        top = _attached(nodes, top, below + 1)
    return _attached(leaves, top, 0)


def _attached(nodes: DataFrame, buckets: DataFrame, table: int) -> DataFrame:
    """``nodes`` with the proof from their own level up: siblings from their bucket, then what lies above the bucket."""
    base = LEVELS * table
    near = buckets.select(F.col("tree"), F.col("bucket").alias("near"), F.col("levels").alias("around"), "root", "subroot", F.col("proof").alias("rest"))
    joined = nodes.withColumn("near", F.shiftright("lo", base + LEVELS)).join(near, ["tree", "near"])

    def step(level: int) -> Column:
        rank, width = F.col("lo"), 2 ** (base + level + 1)
        start = rank - rank % width
        beside = F.filter(F.col("around")[level], lambda node: (
            (node["lo"] >= start) & (node["hi"] <= start + width) & ~((node["lo"] <= rank) & (rank < node["hi"]))))
        side = lambda keep: F.array_join(F.filter(beside, keep)["digest"], "")
        return F.when(F.col("total") > 2 ** (base + level), F.array(F.struct(
            side(lambda node: node["hi"] <= rank).alias("left"), side(lambda node: node["lo"] > rank).alias("right")))).otherwise(F.array().cast(STEP))

    return (joined.withColumn("proof", F.concat(*(step(level) for level in range(LEVELS)), F.col("rest")))
            .drop("near", "around", "rest"))
