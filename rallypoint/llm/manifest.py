"""Merkle manifest of a dataset: a hash tree over all documents, and a proof for each of them.

Every document is a leaf. The leaves of a language stand in the order of their ids and are hashed in runs
of eight, the results again, until one hash is left; the hashes of the languages are joined in the same way
to the root. Every level is stored as rows that name their parent. A recursive query climbs from each leaf
to the root: it appends the siblings met on the way to the proof, and folds the hash of the document as it
was received with them. Where the folded hash is the root, the document arrived unchanged.

Leaves of one run share all siblings above it, so they climb side by side in one row. That keeps the rows
that each step of the query moves to an eighth of the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.operators.ranking import positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8
_ROOT = -1

CLIMB_SQL = """
WITH RECURSIVE climb (tree, run, folded, siblings, parent, place) AS (
    SELECT tree, run, folded, siblings, parent, place FROM {starts}
    UNION ALL
    SELECT c.tree, c.run,
           transform(c.folded, x -> unhex(sha2(concat(
               lower(hex(substring(n.children, 1, 32 * c.place))), lower(hex(x)), lower(hex(substring(n.children, 32 * c.place + 33)))), 256))),
           concat(c.siblings, substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33)),
           n.parent, n.place
    FROM climb c JOIN {nodes} n ON c.parent = n.id
)
SELECT tree, run, folded, siblings FROM climb WHERE parent IS NULL LIMIT ALL
"""


@dataclass
class Manifest:
    """Written levels of a hash tree.

    `runs` has the leaves in runs of eight (`tree`, `run`, `leaves`, and the link `parent`, `place`), `nodes` all
    levels above (`id`, `children` as 32 bytes each, `parent`, `place`), `subroots` the hash of every
    language's tree. `root` is None for a table without rows.
    """

    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def leaf_hash(values: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    field = lambda c: F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c))
    return F.sha2(F.concat(*[field(values[f].cast("string")) for f in FIELDS]), 256)


def _links(level: int, trees: int) -> list[Column]:
    """`parent` and `place` of the nodes (tree, i, total) of a level; a language's last node hangs in the tree of the root."""
    inner, last = F.col("total") > 1, (F.col("tree") != _ROOT) & F.lit(trees > 1)
    name = lambda tree, level, i: F.concat_ws("/", tree.cast("string"), F.lit(str(level)), F.floor(i / RUN).cast("string"))
    return [F.when(inner, name(F.col("tree"), level + 1, F.col("i"))).when(last, name(F.lit(_ROOT), 1, F.col("tree"))).alias("parent"),
            F.when(inner, F.col("i") % RUN).when(last, F.col("tree") % RUN).cast("int").alias("place")]


def _above(rows: DataFrame, level: int, most: int, trees: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the nodes `rows` (tree, i, total, hash) of a level, and the last node of every tree.

    `total` is the number of nodes of a tree at this level and `most` the largest of them.
    """
    nodes, tops = [], rows.where("total = 1").select("tree", "hash")
    while most > 1:
        level, most = level + 1, -(-most // RUN)
        grouped = rows.where("total > 1").groupBy("tree", F.floor(F.col("i") / RUN).alias("i"), F.ceil(F.col("total") / RUN).alias("total"))
        texts = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "hash"))), lambda x: x["hash"]), "")
        rows = storage.cut_lineage(grouped.agg(texts.alias("children")).select(
            "tree", "i", "total", F.sha2("children", 256).alias("hash"), F.unhex("children").alias("children")))
        nodes.append(rows.select(F.concat_ws("/", F.col("tree").cast("string"), F.lit(str(level)), F.col("i").cast("string")).alias("id"), "children", *_links(level, trees)))
        tops = tops.unionByName(rows.where("total = 1").select("tree", "hash"))
    return nodes, tops


def build(docs: DataFrame, received: dict[str, Column] | None = None) -> Manifest:
    """Hash tree over all rows of `docs`, which has the columns `FIELDS`; others are ignored.

    `received` gives columns as they came out of a transfer; by default nothing has changed. Null ids stand
    first, and rows that share an id are ordered by their hashes; equal rows are separate leaves.
    """
    own = {f: F.col(f) for f in FIELDS}
    leaves = docs.select("lang", "doc_id", leaf_hash(own).alias("leaf"), leaf_hash(own | (received or {})).alias("received"))
    placed = storage.cut_lineage(positions(leaves, ["lang"], [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("received")], "i", kind="bigint"))
    languages = storage.cut_lineage(positions(placed.groupBy("lang").agg(F.count("*").alias("total")), [], [F.col("lang").asc_nulls_first()], "tree", kind="bigint"))
    trees, most = languages.agg(F.count("*"), F.coalesce(F.max("total"), F.lit(0))).first()

    numbered = placed.join(languages.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).withColumns({"i": F.col("i") - 1, "tree": F.col("tree") - 1})
    runs = numbered.groupBy("tree", F.floor(F.col("i") / RUN).alias("run"), "total").agg(F.array_sort(F.collect_list(F.struct("i", "doc_id", "leaf", "received"))).alias("leaves"))
    joined = F.array_join(F.transform("leaves", lambda x: x["leaf"]), "")
    runs = runs.select("tree", F.col("run").alias("i"), F.ceil(F.col("total") / RUN).alias("total"), "leaves",
                       F.when(F.col("total") == 1, joined).otherwise(F.sha2(joined, 256)).alias("hash"), (F.col("total") == 1).alias("lone"))
    runs = storage.cut_lineage(runs.select("*", *_links(1, trees)))

    nodes, subroots = _above(runs, 1, -(-most // RUN), trees)
    subroots = storage.cut_lineage(subroots)
    upper, root = _above(subroots.select(F.lit(_ROOT).cast("bigint").alias("tree"), F.col("tree").alias("i"), F.lit(trees).alias("total"), "hash"), 0, trees, trees)
    every = docs.sparkSession.createDataFrame([], "id string, children binary, parent string, place int")
    for level in nodes + upper:
        every = every.unionByName(level)
    last = root.first()
    return Manifest(runs.withColumnRenamed("i", "run"), every, subroots, last["hash"] if last else None)


def proofs(manifest: Manifest) -> DataFrame:
    """Of every leaf: `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root` and `verified`.

    The proof is the hash of all siblings from the leaf to the root. A dataset of one document has
    an empty proof, and an empty dataset gives no rows.
    """
    fold = lambda x: F.sha2(F.array_join(F.transform("leaves", lambda y: F.when(y["i"] == x["i"], x["received"]).otherwise(y["leaf"])), ""), 256)
    starts = manifest.runs.select("tree", "run", F.transform("leaves", lambda x: F.unhex(F.when(F.col("lone"), x["received"]).otherwise(fold(x)))).alias("folded"),
                                  F.lit(b"").alias("siblings"), "parent", "place")
    climbed = storage.cut_lineage(manifest.runs.sparkSession.sql(CLIMB_SQL, starts=starts, nodes=manifest.nodes))
    rows = manifest.runs.select("tree", "run", "leaves").join(climbed, ["tree", "run"]).join(manifest.subroots.withColumnRenamed("hash", "subroot"), "tree")
    rows = rows.select("subroot", "siblings", "folded", "leaves", F.posexplode("leaves").alias("at", "own"))
    others = F.array_join(F.transform(F.filter("leaves", lambda x: x["i"] != F.col("own.i")), lambda x: x["leaf"]), "")
    return rows.select(
        "own.doc_id", "own.leaf", "subroot", F.lit(manifest.root).alias("root"), F.sha2(F.concat(others, F.lower(F.hex("siblings"))), 256).alias("proof_sha256"),
        F.lower(F.hex(F.get("folded", F.col("at")))).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
