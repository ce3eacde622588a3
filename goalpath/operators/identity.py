"""One identity for visitors whose cookie id changed.

A cookie carries a visitor's earlier ids, so ids form chains and groups of any
shape.  Groups are found by contraction: in every round each node moves to
whichever of itself and its neighbours has the lowest hash, and links move
along, which shrinks the graph by a constant factor on average, chains
included.  Nothing is collected and no round holds a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpath.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``, of one type).

    Nodes that links connect, directly or through others, share a component,
    which is named after one of them.  A link's direction and repeated links
    make no difference; a node linked only to itself and NULLs have no row.
    """
    rounds: list[DataFrame] = []
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct(), "links")
    empty = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64(F.lit(len(rounds)), "b").alias("hash"), "b")).alias("near"))
        stays = F.xxhash64(F.lit(len(rounds)), "a") < F.col("near.hash")
        moves = cut_lineage(lowest.select("a", F.when(stays, F.col("a")).otherwise(F.col("near.b")).alias("to")), "moves")
        rounds.append(moves)
        ends = links.join(moves.withColumnRenamed("to", "x"), "a").join(moves.withColumnsRenamed({"a": "b", "to": "y"}), "b")
        links = cut_lineage(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not rounds:
        return empty
    found = rounds.pop().select(F.col("a").alias("node"), F.col("to").alias("component"))
    while rounds:
        further = found.withColumnRenamed("node", "to")
        moved = rounds.pop().join(further, "to", "left").select(F.col("a").alias("node"), F.coalesce("component", "to").alias("component"))
        found = cut_lineage(moved, "components")
    return found


def unify_visitors(ids: DataFrame, links: DataFrame) -> DataFrame:
    """The person behind each visitor id, as ``merchant``, ``uid`` and ``person``.

    ``ids`` holds ``merchant`` and ``uid``; ``links`` holds ``merchant``, ``uid``
    and ``earlier_uid``.  Within a merchant, linked ids are one person, named by
    their least id in binary order; an id without links is a person alone.
    Empty and NULL ids or merchants are left out.
    """
    known = "merchant IS NOT NULL AND uid <> ''"
    links = links.where(f"{known} AND earlier_uid <> ''")
    ends = links.select("merchant", "uid").unionByName(links.select("merchant", F.col("earlier_uid").alias("uid")))
    everyone = ids.where(known).select("merchant", "uid").unionByName(ends).distinct()
    pairs = links.select(F.struct("merchant", "uid").alias("a"), F.struct("merchant", F.col("earlier_uid").alias("uid")).alias("b"))
    groups = connected_components(pairs)
    persons = groups.groupBy("component").agg(F.min("node.uid").alias("person"))
    named = groups.join(persons, "component").select("node.merchant", "node.uid", "person")
    return everyone.join(named, ["merchant", "uid"], "left").withColumn("person", F.coalesce("person", "uid"))


def person_activity(hits: DataFrame, people: DataFrame) -> DataFrame:
    """Ids, hits and the span of hit times of every person of :func:`unify_visitors`.

    Hits are counted per id before they move; ``hits`` holds each ``hit_id`` once.
    """
    per_id = hits.groupBy("merchant", "uid").agg(
        F.count("hit_id").alias("hits"), F.min("log_time").alias("first"), F.max("log_time").alias("last"),
    )
    return people.join(per_id, ["merchant", "uid"], "left").groupBy("merchant", "person").agg(
        F.count(F.lit(1)).alias("ids"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
        F.min("first").alias("first_log_time"), F.max("last").alias("last_log_time"),
    )
