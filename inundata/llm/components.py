"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inundata.llm.storage import settled


#: Tasks that the rows of one key are dealt to at most.
SPREAD = 64


def share(column: str) -> Column:
    """Which of the ``SPREAD`` parts of its key a row belongs to."""
    return F.expr(f"pmod(xxhash64({column}), {SPREAD})")


def with_least(rows: DataFrame, key: str, value: str, deal_by: str) -> DataFrame:
    """The rows with ``least``: the smallest ``value`` among all rows of the same ``key``.

    The rows of a key are dealt to several tasks by ``deal_by``, and the result for a key is repeated only for
    the parts that it has. So one key can hold most of the rows.
    """
    dealt = rows.withColumn("part", share(deal_by))
    least = dealt.groupBy(key).agg(F.min(value).alias("least"), F.collect_set("part").alias("parts"))
    return dealt.join(least.select(key, "least", F.explode("parts").alias("part")), [key, "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until no link changes: each node hands its larger neighbours, then its smaller
    ones, to its smallest neighbour. Every component ends as a star around its smallest node after a
    number of rounds that grows with the logarithm of its size. Links to itself and links with a null
    end are ignored. An empty table gives an empty result.
    """
    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, _fingerprint(edges)
    while before != after:
        before = after
        edges = settled(_hand_over(_hand_over(edges, larger=True), larger=False))
        after = _fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or smaller) neighbours to the smallest node around it; a > b throughout."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    around = both.toDF("node", "other")
    near = with_least(around, "node", "other", deal_by="other").select("node", "other", F.least("node", "least").alias("low"))
    if larger:
        moved = near.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("other").alias("a"), F.col("low").alias("b")).union(near.select("node", "low"))
    return moved.where("a <> b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
