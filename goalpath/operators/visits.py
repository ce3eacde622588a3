"""Visits and paths: hit counters, sessions, transition graphs, exit rates, next events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpath.functions.links import base_domain, host
from goalpath.functions.text import prepare_attributes
from goalpath.operators.drilldown import attribute_condition
from goalpath.operators.sequence import (
    MID, PID, assign_visits, bounded_parts, next_in_order, rank_within, running_sum_within, sorted_with_ids,
)
from goalpath.schema import EVENT_COLUMNS, EXIT_NODE, KEY_SEPARATOR, NEXT_EVENT_FIELDS, SESSION_GAP_MS
from goalpath.storage import cut_lineage

VISITOR = ["merchant", "uid"]
NODE_FIELDS = ["etype", "element", "element_txt", "css_class", "name_attr"]


def assign_hit_counter(events: DataFrame, visitor: list[str] = VISITOR, name: str = "derived_hc") -> DataFrame:
    """Number each visitor's hits 1..n by event time; repeated rows are separate hits."""
    rows = events.where(F.col("uid").isNotNull())
    return rank_within(rows, visitor, [F.col("log_time")], name).withColumn(name, F.col(name).cast("bigint"))


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS, visitor: list[str] = VISITOR,
               hc_col: str = "hc") -> DataFrame:
    """Derive visits from event times with an inactivity gap (strictly longer than ``gap_ms``).

    Adds ``visit_no``, ``visit_start``, ``visit_start_hc`` and ``landing_url``
    from the visit's first row, the lowest ``(log_time, hc, url)``.
    ``visit_start_hc`` is that row's ``hc_col``.
    """
    rows = events.where(F.col("uid").isNotNull())
    tiebreak = [F.col("hc").asc_nulls_last(), F.col("url").asc_nulls_last()]
    out = assign_visits(rows, visitor, gap_ms, tiebreak, hc_col)
    return out.drop(PID, MID, "_visit_gid")


def node_event(fields: list[str] = NODE_FIELDS) -> Column:
    """Double-quoted signature of a node's event attributes."""
    pairs = [F.when(F.col(f).isNotNull(), F.concat(F.lit(f + "="), F.col(f))) for f in fields]
    return F.concat(F.lit('"'), F.concat_ws(KEY_SEPARATOR, *pairs), F.lit('"'))


def consecutive_edges(rows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One edge per row: to the visitor's next row when it follows within the gap, else to the exit.

    ``rows`` holds ``merchant, uid, log_time, hc, url, event``.  A row's next
    row starts a new visit exactly when the gap to it is longer than
    ``gap_ms`` (or the visitor changes), so no visit numbers are needed: one
    global sort and one partition-local pass.
    """
    order = [*[F.col(k) for k in VISITOR], F.col("log_time"), F.col("hc").asc_nulls_last(),
             F.col("url").asc_nulls_last(), F.col("event").asc_nulls_last()]
    linked = next_in_order(sorted_with_ids(rows, order), ["merchant", "uid", "log_time", "url", "event"])
    same = (
        F.coalesce((F.col("next_merchant") == F.col("merchant")) & (F.col("next_uid") == F.col("uid")), F.lit(False))
        & ((F.col("next_log_time") - F.col("log_time")) <= gap_ms)
    )
    return linked.select(
        *VISITOR, F.col("url").alias("url1"), F.col("event").alias("event1"),
        F.when(same, F.col("next_url")).otherwise(F.lit(EXIT_NODE)).alias("url2"),
        F.when(same, F.col("next_event")).otherwise(F.lit(EXIT_NODE)).alias("event2"),
    )


def graph_nodes(events: DataFrame) -> DataFrame:
    """Distinct raw rows with a visitor, as graph nodes ``(url, event)`` with time and ``hc``.

    Repeats meet by visitor and time before they are removed: few rows repeat,
    and a task that looked for them in a large file first would hold it whole.
    """
    known = events.where(F.col("uid").isNotNull()).select(*EVENT_COLUMNS)
    rows = prepare_attributes(known.repartition(bounded_parts(known), *VISITOR, "log_time").distinct())
    return rows.select(*VISITOR, "log_time", "hc", "url", node_event().alias("event"))


def visit_edges(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One edge per event: to the next event of its visit, or to the exit node.

    Exact repeated rows count once; attributes are normalised and cleaned;
    visits follow the inactivity-gap rule.  The de-duplicated nodes are
    materialised once, because the ordered scan counts and then sorts them.
    """
    return consecutive_edges(cut_lineage(graph_nodes(events), "graph-nodes"), gap_ms)


EDGE = ["merchant", "url1", "event1", "url2", "event2"]


def edge_table(weighted: DataFrame, weight: str | None = None) -> DataFrame:
    """Sum edge weights and add ``num_source``, the events counted at the source node."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = weighted.groupBy(*EDGE).agg(w.cast("bigint").alias("num_pairs"))
    node = Window.partitionBy("merchant", "url1", "event1")
    return counted.withColumn("num_source", F.sum("num_pairs").over(node).cast("bigint"))


def transition_graph(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Weighted page-event transition graph of consecutive events within visits.

    ``num_source`` sums the edges leaving a node, so it equals the number of
    events at that node; all ``num_pairs`` sum to the event count.
    """
    return edge_table(visit_edges(events, gap_ms))


def exit_rates(edges: DataFrame, keys: list[str], min_source: int = 100, limit: int = 2000) -> DataFrame:
    """Rank nodes by ``exits / (1 + num_source)`` over exit edges, nodes seen more than ``min_source`` times.

    Nodes merge case-insensitively; ``num_source`` is the greatest reported.
    """
    exits = edges.where(F.col("event2") == F.lit(EXIT_NODE)).groupBy(
        *keys, F.lower("url1").alias("url"), F.lower("event1").alias("event")
    ).agg(
        F.sum("num_pairs").cast("bigint").alias("exits"),
        F.max("num_source").cast("bigint").alias("num_source"),
    ).where(F.col("num_source") > min_source)
    rated = exits.withColumn("exit_rate", F.col("exits").cast("double") / (F.col("num_source") + 1).cast("double"))
    order = [F.col("exit_rate").desc(), *[F.col(k).asc() for k in keys], F.col("url").asc(), F.col("event").asc()]
    top = rated.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def next_events(events: DataFrame, anchor: dict[str, object], include_url: bool = False,
                limit: int = 1000) -> DataFrame:
    """What else happened in the visits where an anchor event occurred.

    Every anchor pairs with every row of its stored visit ``(uid, visit_id)``,
    itself included.  Instead of the pairwise self-join, anchors are counted
    per visit and every row of the visit is weighted by that count.
    """
    visit = ["merchant", "uid", "visit_id"]
    rows = prepare_attributes(events.where(F.col("uid").isNotNull() & F.col("visit_id").isNotNull()))
    anchors = rows.where(attribute_condition(rows, anchor)).groupBy(*visit).agg(
        F.count(F.lit(1)).alias("_anchors")
    )
    fields = (["url"] if include_url else []) + NEXT_EVENT_FIELDS
    paired = rows.join(anchors, visit).groupBy(*fields).agg(F.sum("_anchors").cast("bigint").alias("pairs"))
    order = [F.col("pairs").desc(), *[F.col(f).asc_nulls_last() for f in fields]]
    top = paired.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", *fields, "pairs"
    )


def fill_visit_fields(loaded: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Complete loaded rows with a derived hit counter and derived visits.

    ``visit_start_hc`` comes from the derived counter; ``hc_filled`` keeps a
    stored ``hc`` and falls back to the derived one.  Rows without a visitor
    id pass through with the derived columns NULL.
    """
    known = loaded.where(F.col("uid").isNotNull())
    numbered = assign_hit_counter(known)
    sessions = sessionize(numbered, gap_ms, hc_col="derived_hc")
    filled = sessions.withColumn("hc_filled", F.coalesce(F.col("hc").cast("bigint"), F.col("derived_hc")))
    unknown = loaded.where(F.col("uid").isNull()).select(
        "*",
        F.lit(None).cast("bigint").alias("derived_hc"),
        F.lit(None).cast("int").alias("visit_no"),
        F.lit(None).cast("bigint").alias("visit_start"),
        F.lit(None).cast("int").alias("visit_start_hc"),
        F.lit(None).cast("bigint").alias("hc_filled"),
    ).drop("landing_url").withColumn("landing_url", F.lit(None).cast("string"))
    return filled.unionByName(unknown, allowMissingColumns=True)


def next_events_after(events: DataFrame, anchor: dict[str, object], include_url: bool = False,
                      limit: int = 1000) -> DataFrame:
    """What happened later in the visits where an anchor event occurred.

    Like :func:`next_events`, but a row pairs only with the anchors of its
    stored visit that happened strictly earlier.  Anchors are counted per
    ``(visit, log_time)`` and summed over earlier times with a distributed
    running sum, so the weight of every row is found without pairing rows.
    """
    visit = ["merchant", "uid", "visit_id"]
    rows = prepare_attributes(events.where(F.col("uid").isNotNull() & F.col("visit_id").isNotNull()))
    is_anchor = attribute_condition(rows, anchor).cast("long")
    per_time = rows.groupBy(*visit, "log_time").agg(F.sum(is_anchor).alias("_a"))
    earlier = running_sum_within(per_time, visit, [F.col("log_time")], "_a", "_earlier").where(F.col("_earlier") > 0)
    fields = (["url"] if include_url else []) + NEXT_EVENT_FIELDS
    paired = rows.join(earlier.select(*visit, "log_time", "_earlier"), [*visit, "log_time"]).groupBy(*fields).agg(
        F.sum("_earlier").cast("bigint").alias("pairs")
    )
    order = [F.col("pairs").desc(), *[F.col(f).asc_nulls_last() for f in fields]]
    top = paired.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", *fields, "pairs"
    )


def revenue_by_source(hits: DataFrame, orders: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits, orders and revenue per merchant and entry source.

    A visit's source is the base domain of the referrer of its first hit (the
    lowest ``log_time``, then ``hit_id``), NULL without one.  ``orders`` comes
    from :func:`goalpath.sources.pixel.conversion_orders`; an order counts for
    the visit that holds its first hit, and not at all when that hit has no
    merchant or visitor.  Hits of one visitor at one time are always in one
    visit, so orders find theirs by an equality join.
    """
    known = hits.where("merchant IS NOT NULL AND uid IS NOT NULL")
    rows = known.select("merchant", "uid", "log_time", "hit_id", "url", "referrer", F.lit(None).cast("int").alias("hc"))
    rows = cut_lineage(sessionize(rows, gap_ms).select(*VISITOR, "log_time", "hit_id", "referrer", "visit_start"), "visit-hits")
    sources = rows.groupBy(*VISITOR, "visit_start").agg(F.min_by(F.struct("referrer"), F.struct("log_time", "hit_id")).alias("_first"))
    moments = orders.where("uid IS NOT NULL").groupBy(*VISITOR, F.col("first_log_time").alias("log_time")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("basket_value").alias("revenue"),
    )
    placed = rows.select(*VISITOR, "log_time", "visit_start").join(moments, [*VISITOR, "log_time"]).distinct().groupBy(*VISITOR, "visit_start").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
    )
    source = base_domain(host(F.col("_first.referrer")))
    return sources.join(placed, [*VISITOR, "visit_start"], "left").groupBy("merchant", source.alias("source")).agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def time_on_page(hits: DataFrame, marks_s: tuple[int, ...] = (5, 25, 75, 150)) -> DataFrame:
    """Page views per merchant and page, and how many lasted until each of the time marks.

    ``hits`` holds decoded pixel hits.  A hit that reports elapsed time belongs
    to the visitor's latest view of that URL before it, in order of
    ``(log_time, hit_id)``; a view lasted as long as the greatest time reported.
    The page is the canonical URL where there is one.  Hits without merchant,
    visitor or URL are left out, as are reports before any view.
    """
    view = (F.coalesce("etype", F.lit("")) == "pageview").cast("int")
    place = ["merchant", "uid", "url"]
    rows = hits.where("merchant IS NOT NULL AND uid IS NOT NULL AND url IS NOT NULL").select(
        *place, "log_time", "hit_id", "elapsed_ms", "can_url", view.alias("_view")
    ).where("_view = 1 OR elapsed_ms IS NOT NULL")
    numbered = running_sum_within(cut_lineage(rows, "page-hits"), place, [F.col("log_time"), F.col("hit_id")], "_view", "_earlier")
    number = F.col("_earlier") + F.col("_view")
    views = numbered.withColumn("_number", number).where("_number > 0").groupBy(*place, "_number").agg(
        F.max(F.when(F.col("_view") == 0, F.col("elapsed_ms"))).alias("_ms"),
        F.max(F.when(F.col("_view") == 1, F.when(F.col("can_url") != "", F.col("can_url")))).alias("_canonical"),
    )
    return views.groupBy("merchant", F.coalesce("_canonical", "url").alias("page")).agg(
        F.count(F.lit(1)).alias("views"), *[F.count_if(F.col("_ms") >= 1000 * s).alias(f"stayed_{s}s") for s in marks_s]
    )
