"""What is likely to happen next: chances of reaching a goal from each page event, and likely buyers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpath.operators.visits import VISITOR
from goalpath.schema import KEY_SEPARATOR
from goalpath.storage import cut_lineage

DAY_MS = 24 * 60 * 60 * 1000
ORDER = "place_order"
#: Steps through the graph that one Spark job takes.
STEPS = 8
#: Where moves end that reach a goal or leave the site.
REACHED, LEFT = -1, -2
#: Days before now at which visitors are looked at to learn from what they did next.
LOOKBACKS = (30, 37, 44)
FEATURES = ["since_last", "since_first", "events", "recent_events", "active_days", "carts"]


def is_goal(event: Column, name: str = ORDER) -> Column:
    """Whether a node's event ends with the attribute ``name_attr=<name>``."""
    return event.endswith(f'{KEY_SEPARATOR}name_attr={name}"') | (event == f'"name_attr={name}"')


def proper_moves(moves: DataFrame) -> DataFrame:
    """Moves (``source``, ``node``, ``weight``) added up per pair, without those that stay, as shares of all that are left."""
    summed = moves.where("source <> node").groupBy("source", "node").agg(F.sum("weight").alias("weight"))
    return summed.withColumn("weight", F.col("weight") / F.sum("weight").over(Window.partitionBy("source")))


def without_passed_nodes(moves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The moves between much used nodes alone, and those of the nodes left out, in the order they went.

    Most page events are rare and have few ways in or out.  Such a node is left
    out by moving from its sources straight to its targets, which gives no more
    moves than before.  In each round go those that no other such node with a
    lower hash is next to, until few are found.
    """
    passed: list[DataFrame] = []
    while True:
        # Very many moves leave the site. They need no join and would meet in one task.
        inside = moves.where("node >= 0")
        ways_in = inside.groupBy("node").agg(F.count("*").alias("ways_in"))
        nodes = moves.groupBy(F.col("source").alias("node")).agg(F.count("*").alias("ways_out")).join(ways_in, "node", "left").fillna(0)
        nodes = cut_lineage(nodes.select("node", (F.col("ways_in") * F.col("ways_out") <= F.col("ways_in") + F.col("ways_out")).alias("rare")), "ways")
        rare = nodes.where("rare").select("node")
        between = inside.join(rare, "node", "left_semi").join(rare.withColumnRenamed("node", "source"), "source", "left_semi")
        later = between.select(F.when(F.xxhash64("source") > F.xxhash64("node"), F.col("source")).otherwise(F.col("node")).alias("node")).distinct()
        gone = cut_lineage(rare.join(later, "node", "left_anti"), "passed-nodes")
        if 10 * gone.count() <= nodes.count():
            return moves, passed
        sources = gone.withColumnRenamed("node", "source")
        passed.append(cut_lineage(moves.join(sources, "source", "left_semi"), "passed"))
        onward = passed[-1].select(F.col("source").alias("node"), F.col("node").alias("next"), F.col("weight").alias("share"))
        kept = inside.join(sources, "source", "left_anti").join(onward, "node", "left").select(
            "source", F.coalesce("next", "node").alias("node"), (F.col("weight") * F.coalesce("share", F.lit(1.0))).alias("weight"),
        )
        ends = moves.where("node < 0").join(sources, "source", "left_anti").select("source", "node", "weight")
        moves = cut_lineage(proper_moves(kept.unionByName(ends)), "moves")


def goal_chances(edges: DataFrame, name: str = ORDER, tolerance: float = 1e-9) -> DataFrame:
    """The chance that a visit now at a node of the transition graph reaches a goal before it ends.

    ``edges`` comes from :func:`goalpath.operators.visits.transition_graph`.
    Each next step depends on the current node alone.  Rare nodes are left out
    first and get their chances from their targets at the end.  Among the others,
    chances grow from 0 as longer and longer ways to a goal are added, until what
    is missing is below ``tolerance``; nodes without any way to a goal never enter
    the sums and have exactly 0.  Repeats of a node by itself change no chance and
    are left out, so pages that reload all day don't slow the search down.
    """
    node = ["merchant", "url", "event"]
    nodes = edges.groupBy("merchant", F.col("url1").alias("url"), F.col("event1").alias("event")).agg(F.max("num_source").alias("num_source"))
    nodes = cut_lineage(nodes.withColumns({"node": F.monotonically_increasing_id(), "goal": is_goal(F.col("event"), name)}), "nodes")

    def numbered(rows: DataFrame, side: str, how: str) -> DataFrame:
        ids = nodes.select(*[F.col(c).alias(f"_{c}") for c in node], F.struct("node", "goal").alias(side))
        url, event = ("url1", "event1") if side == "source" else ("url2", "event2")
        same = (F.col("merchant") == F.col("_merchant")) & F.col(url).eqNullSafe(F.col("_url")) & (F.col(event) == F.col("_event"))
        return rows.join(ids, same, how).drop("_merchant", "_url", "_event")

    target = F.when(F.col("target.goal"), F.lit(REACHED)).otherwise(F.coalesce("target.node", F.lit(LEFT))).cast("long")
    moves = numbered(numbered(edges, "source", "inner"), "target", "left").where("NOT source.goal").select(
        F.col("source.node").alias("source"), target.alias("node"), F.col("num_pairs").cast("double").alias("weight"),
    )
    moves, passed = without_passed_nodes(cut_lineage(proper_moves(moves), "moves"))
    direct = cut_lineage(moves.where(F.col("node") == REACHED).select(F.col("source").alias("node"), F.col("weight").alias("chance")), "direct")
    onward = moves.where("node >= 0").select("source", "node", F.col("weight").alias("share"))

    chances, before = direct, None
    while True:
        longer = chances
        for _ in range(STEPS):
            further = onward.join(longer, "node").select(F.col("source").alias("node"), (F.col("share") * F.col("chance")).alias("chance"))
            longer = direct.unionByName(further).groupBy("node").agg(F.sum("chance").alias("chance"))
        longer = cut_lineage(longer, "chances")
        grown = longer.join(chances.withColumnRenamed("chance", "old"), "node", "left").agg(F.max(F.col("chance") - F.coalesce("old", F.lit(0.0)))).first()[0] or 0.0
        chances = longer
        # Growth shrinks by about the same factor each time, so the rest is the sum of a geometric series.
        factor = min(grown / before, 1 - 1e-6) if before else 1 - 1e-6
        if grown * factor / (1 - factor) < tolerance:
            break
        before = grown
    for rows in reversed(passed):
        reached = rows.where(F.col("node") == REACHED).select("source", F.col("weight").alias("chance"))
        later = rows.where("node >= 0").join(chances, "node").select("source", (F.col("weight") * F.col("chance")).alias("chance"))
        found = reached.unionByName(later).groupBy(F.col("source").alias("node")).agg(F.sum("chance").alias("chance"))
        chances = cut_lineage(chances.unionByName(found), "chances")
    chance = F.when(F.col("goal"), 1.0).otherwise(F.least(F.coalesce("chance", F.lit(0.0)), F.lit(1.0)))
    return nodes.join(chances, "node", "left").select(*node, "num_source", chance.alias("goal_chance"))


def visitor_days(events: DataFrame, now_ms: int) -> DataFrame:
    """Each visitor's events, cart events and orders by whole days before now; repeated rows count once."""
    rows = events.where((F.col("log_time") < now_ms) & F.col("merchant").isNotNull() & F.col("uid").isNotNull())
    rows = rows.select(*VISITOR, "log_time", "url", "etype", "name_attr").distinct()
    age = F.floor((F.lit(now_ms - 1) - F.col("log_time")) / DAY_MS).cast("int")
    return rows.groupBy(*VISITOR, age.alias("age")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("name_attr") == "add_to_cart").alias("carts"),
        F.count_if(F.col("name_attr") == ORDER).alias("orders"),
    )


def prospects(days: DataFrame, lookbacks: tuple[int, ...], horizon: int) -> DataFrame:
    """Visitors without an order as they stood some days before now, with ``FEATURES`` and what came next.

    ``bought`` is 1 if they ordered within the ``horizon`` days from then on."""
    then = F.explode(F.array(*[F.lit(d) for d in lookbacks])).alias("lookback")
    rows = days.select("*", then).withColumn("ago", F.col("age") - F.col("lookback"))
    past = F.col("ago") >= 0

    def total(column: str, which: Column) -> Column:
        return F.log1p(F.sum(F.when(which, F.col(column)).otherwise(0)))

    return rows.groupBy(*VISITOR, "lookback").agg(
        F.log1p(F.min(F.when(past, F.col("ago")))).alias("since_last"), F.log1p(F.max("ago")).alias("since_first"),
        total("n", past).alias("events"), total("n", past & (F.col("ago") < 7)).alias("recent_events"),
        F.log1p(F.count_if(past)).alias("active_days"), total("carts", past).alias("carts"),
        F.sum(F.when(past, F.col("orders")).otherwise(0)).alias("earlier_orders"),
        F.max((~past & (F.col("ago") >= -horizon) & (F.col("orders") > 0)).cast("double")).alias("bought"),
    ).where("since_last IS NOT NULL AND earlier_orders = 0")


def likely_buyers(events: DataFrame, now_ms: int, horizon: int = 30, lookbacks: tuple[int, ...] = LOOKBACKS) -> DataFrame:
    """Score visitors who haven't ordered by how likely they are to order within ``horizon`` days from now.

    A logistic regression learns from visitors as they stood at earlier days
    (``lookbacks``, each at least ``horizon``) and from whether they ordered
    next.  Rows from now on are never read.  Without an order to learn from,
    all scores are 0.
    """
    days = cut_lineage(visitor_days(events, now_ms), "visitor-days")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = cut_lineage(prospects(days, lookbacks, horizon), "known-prospects")
    today = prospects(days, (0,), horizon)
    if known.where("bought = 1").isEmpty():
        return today.select(*VISITOR, F.lit(0.0).alias("score"))
    model = LogisticRegression(labelCol="bought", regParam=0.01).fit(vectors.transform(known))
    return model.transform(vectors.transform(today)).select(*VISITOR, vector_to_array("probability")[1].alias("score"))
