"""Rows that share a key, and connected components of links, for operators that compare documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint import storage


def shared_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` occurs more than once, with `held`, how often; written, as they are used many times.

    Most keys of a corpus occur once. They are counted by key alone first, so only what is shared goes on.
    """
    return storage.cut_lineage(rows.join(rows.groupBy(key).agg(F.count("*").alias("held")).where("held > 1"), key))


def _lowest(pairs: DataFrame) -> DataFrame:
    """`pairs` (u, v) with `low`, the smallest of u and its v; a hot u is aggregated before it is joined."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return pairs.join(low, "u")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every id points at one smallest id only, which itself points nowhere."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))))
    counted = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("all"))
    return counted.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("up") < F.col("all")))).isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches; ids without links don't appear.

    `links` has columns `a` and `b`; null ends and links to itself are ignored. Every round points
    ids at smaller neighbours and writes what is left, so neither the plan nor the recovery lineage
    grows; it ends as soon as every id points straight at its smallest one.
    """
    edges = storage.cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _lowest(large).select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = storage.cut_lineage(small.select("e.*").where("u <> v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
