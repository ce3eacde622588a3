"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; parameters have
the values of the standard example run: for the merchant ``lumen-supply``,
visitors who reached the site within their first five hits, with placing an
order as the goal.  Library users call the operators and ``Analysis``
directly with their own parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.functions import agents as UA
from goalpath.functions import links as L
from goalpath.functions.previews import with_element_preview
from goalpath.functions.text import clean_attributes as clean_text
from goalpath.functions.text import normalize_events as normalize_text
from goalpath.functions.text import prepare_attributes
from goalpath.functions.times import wall_clock
from goalpath.operators import cohort as C
from goalpath.operators import drilldown as D
from goalpath.operators import features as FT
from goalpath.operators import pages as PG
from goalpath.operators import reporting as RP
from goalpath.operators import visits as V
from goalpath.plans.analysis import DRIVER_COLUMNS, Analysis, RunSpec
from goalpath.plans.requests import serve_requests
from goalpath.schema import CURVE_COLUMNS, EVENT_COLUMNS
from goalpath.sources import pixel as PX
from goalpath.sources import reports as REP
from goalpath.sources import visit_files as VF
from goalpath.storage import cut_lineage, join_path, new_run_dir, read_table, workspace_root
from goalpath.streaming import cohort as SC
from goalpath.streaming import graph as SG
from goalpath.streaming import ingest as SI

EXAMPLE_RUN = RunSpec(
    merchant="lumen-supply",
    segment="start_hc <= 5",
    goal="name_attr = 'place_order'",
)


def visit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table."""
    return read_table(spark, data_dir, "visit_events")


def example_analysis(spark: SparkSession, data_dir: str, spec: RunSpec = EXAMPLE_RUN) -> Analysis:
    """The example run's Analysis over the event table."""
    return Analysis.from_spec(visit_events(spark, data_dir), spec)


def _single(df: DataFrame) -> DataFrame:
    """Drop the merchant key of a one-merchant result."""
    return df.drop("merchant")


# ---- cohort ----------------------------------------------------------------
def cohort_dry_run(spark: SparkSession, data_dir: str, spec: RunSpec = EXAMPLE_RUN) -> DataFrame:
    """All visitors, segment visitors and segment visitors who converted: always one row.

    A global aggregate over the merchant's visitor labels, so a merchant
    without events still gets its row of zeros.
    """
    return _summary(example_analysis(spark, data_dir, spec), spec)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with a segment event, with their number of matching rows."""
    return _single(C.segment_users(example_analysis(spark, data_dir).labels))


def first_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters with the time of their first goal event and their goal-row count."""
    return _single(C.first_conversions(example_analysis(spark, data_dir).cohort))


def non_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment visitors who never reached the goal, with their row count."""
    return _single(C.non_converters(example_analysis(spark, data_dir).cohort))


def non_converter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every non-converter, unchanged."""
    a = example_analysis(spark, data_dir)
    return C.non_converter_events(a.events, a.cohort)


def pre_conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters' rows up to and including their first goal event, unchanged."""
    a = example_analysis(spark, data_dir)
    return C.pre_conversion_events(a.events, a.cohort)


def segment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drill-down event set: analysed rows without exact repeats, written once."""
    return example_analysis(spark, data_dir).segment_events


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count table: analysed rows per visitor and attribute combination, written once."""
    return _single(example_analysis(spark, data_dir).counts)


# ---- features ----------------------------------------------------------------
def attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomic field=value features per visitor, with frequency and first hit counter."""
    return _single(FT.attribute_features(example_analysis(spark, data_dir).counts))


def signature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite signature features per visitor, with frequency and first hit counter."""
    return _single(FT.signature_features(example_analysis(spark, data_dir).counts))


def feature_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders per class of every feature seen in both classes, with the class sizes."""
    return _single(example_analysis(spark, data_dir).support).select(
        "feature", "converters_with", "others_with", "converters_total", "others_total"
    )


def feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with each feature."""
    return _single(FT.feature_reach(example_analysis(spark, data_dir).features))


def approx_feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with each feature, from a distinct-count sketch."""
    return _single(FT.approx_feature_reach(example_analysis(spark, data_dir).features))


def first_touch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the first hit number per feature."""
    return _single(example_analysis(spark, data_dir).first_touch)


def first_touch_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the first hit number per feature."""
    return _single(FT.first_touch_quartiles(example_analysis(spark, data_dir).features))


def approx_first_touch_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the first hit number per feature, from a quantile sketch."""
    return _single(FT.approx_first_touch_quartiles(example_analysis(spark, data_dir).features))


def feature_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example count row per feature with its page URL and attributes."""
    return _single(FT.feature_exemplars(example_analysis(spark, data_dir).counts))


# ---- scoring -----------------------------------------------------------------
def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per class at each count of every supported feature, zero included."""
    return _single(example_analysis(spark, data_dir).count_histogram).select(
        "feature", "n", "converters", "others"
    )


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The confusion matrix of every feature at every integer threshold."""
    return _single(example_analysis(spark, data_dir).confusion)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature threshold scored with all metrics."""
    return _single(example_analysis(spark, data_dir).curves)


def significant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole curves of the features that reach the significance cut somewhere."""
    return _single(example_analysis(spark, data_dir).significant_curves)


def export_all_significant_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole curves of features with a threshold both significant and at mcc >= 0.2."""
    return _single(example_analysis(spark, data_dir).positive_curves(0.2))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning threshold of each of the seven objectives, per feature."""
    return _single(example_analysis(spark, data_dir).best)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 500 significant features by best absolute MCC."""
    return _single(example_analysis(spark, data_dir).top)


def journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The percentile band of how early visitors first did each top feature."""
    return _single(example_analysis(spark, data_dir).journey)


def conversion_drivers(spark: SparkSession, data_dir: str, spec: RunSpec = EXAMPLE_RUN,
                       analyst: str | None = None) -> DataFrame:
    """The flagship: a full run for one analyst.

    Saves the run's cohort, count and event tables in the analyst's
    workspace (replacing their previous run), writes the summary, driver
    table and curves as report files there, and returns the driver table as
    written.  An empty class or no significant feature gives an empty table
    with the full schema.
    """
    a = example_analysis(spark, data_dir, spec)
    who = analyst or ANALYST
    root = workspace_root(spark)
    REP.save_analysis(workspace_tables(a), root, who).collect()
    report = join_path(root, REP.workspace_name(who), "report")
    drivers = a.drivers.select(*DRIVER_COLUMNS)
    REP.export_report(_summary(a, spec), drivers, a.top_curves, report)
    return spark.read.schema(drivers.schema).json(join_path(report, "drivers"))


def drivers_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver tables of every merchant in one plan, keyed by merchant."""
    spec = RunSpec(None, EXAMPLE_RUN.segment, EXAMPLE_RUN.goal)
    events = visit_events(spark, data_dir).join(
        F.broadcast(read_table(spark, data_dir, "merchants").select("merchant")), "merchant", "left_semi"
    )
    a = Analysis.from_spec(events, spec)
    return a.top.select(
        "merchant", "rank", "feature", "i", "tp", "fp", "tn", "fn", "mcc", "significance", "scaled_mcc"
    )


# ---- drill-downs ---------------------------------------------------------------
# Drill-down parameters of the example run: clicks, add-to-cart buttons,
# buttons in general, and one visitor whose journey is inspected.
CLICKS = {"etype": "click"}
ADD_TO_CART_BUTTON = {"element": "button", "name_attr": "add_to_cart"}
BUTTON = {"element": "button"}
INSPECTED_VISITOR = "5179943271351949714"


def match_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed events of add-to-cart buttons."""
    rows = D.match_attributes(example_analysis(spark, data_dir).drill_events, ADD_TO_CART_BUTTON)
    return rows.select("uid", "log_time", "hc", "url", "element", "name_attr", "css_class", "element_txt")


def matches_of_drivers(run: Analysis, drivers: DataFrame) -> DataFrame:
    """Adds to driver rows how many analysed events and visitors their keys match."""
    matched = D.match_feature_keys(run.drill_events, drivers.select("merchant", "rank", "feature"), ["merchant", "rank", "feature"])
    agg = matched.groupBy("merchant", "rank", "feature").agg(
        F.count(F.lit(1)).alias("_events"), F.countDistinct("uid").alias("_users")
    )
    return drivers.join(agg, ["merchant", "rank", "feature"], "left").select(
        *drivers.columns,
        F.coalesce("_events", F.lit(0)).cast("bigint").alias("matching_events"),
        F.coalesce("_users", F.lit(0)).cast("bigint").alias("matching_users"),
    )


def match_features(spark: SparkSession, data_dir: str, max_rank: int = 20) -> DataFrame:
    """Events and visitors matched by each of the top driver keys."""
    a = example_analysis(spark, data_dir)
    return _single(matches_of_drivers(a, a.top.where(F.col("rank") <= max_rank).select("merchant", "rank", "feature")))


def event_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks counted by page and element attributes, top 1000."""
    return D.event_breakdown(example_analysis(spark, data_dir).drill_events, CLICKS)


def user_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks counted per visitor and element, every group."""
    return D.user_breakdown(example_analysis(spark, data_dir).drill_events, CLICKS)


def recommendation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent click groups with preview and URL."""
    return D.recommendation_examples(example_analysis(spark, data_dir).drill_events, CLICKS)


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One visitor's analysed events in time order; other visitors' rows are never read into the run."""
    events = visit_events(spark, data_dir).where(F.col("uid") == INSPECTED_VISITOR)
    return D.user_timeline(C.segment_events(Analysis.from_spec(events, EXAMPLE_RUN).kept), INSPECTED_VISITOR)


def quadrant_users_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors in the tp and fp cells of element=button at threshold 2."""
    a = example_analysis(spark, data_dir)
    return _single(D.quadrant_users_hit(a.counts, a.cohort, BUTTON, 2))


def quadrant_users_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors in the fn and tn cells of element=button at threshold 2."""
    a = example_analysis(spark, data_dir)
    return _single(D.quadrant_users_miss(a.counts, a.cohort, BUTTON, 2))


# ---- report shaping --------------------------------------------------------------
def metric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of every numeric driver column."""
    return RP.metric_ranges(example_analysis(spark, data_dir).drivers)


def curve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of (threshold, value) per top feature and metric."""
    a = example_analysis(spark, data_dir)
    return _single(RP.curve_series(a.top, a.top_curves.drop("rank")))


def filter_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with |mcc| in [0.05, 1] and at least 10 users, by scaled MCC."""
    drivers = example_analysis(spark, data_dir).drivers
    kept = RP.filter_drivers(drivers, {"mcc": [(-1.0, -0.05), (0.05, 1.0)]}, {"num_users": 10})
    return kept.select("position", "rank", "feature", "mcc", "num_users", "scaled_mcc")


def correlation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength label and heat class of every driver's MCC."""
    drivers = example_analysis(spark, data_dir).drivers
    return RP.correlation_bands(drivers).select("rank", "feature", "mcc", "strength", "heat_class")


# ---- visits and paths ------------------------------------------------------------
def assign_hit_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's hits numbered by event time."""
    return V.assign_hit_counter(visit_events(spark, data_dir)).select(
        "merchant", "uid", "log_time", "etype", "url", "derived_hc"
    )


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with derived visit columns and return the visit view of them."""
    visits = cut_lineage(V.sessionize(visit_events(spark, data_dir)), "sessionized-events")
    return visits.select(
        "merchant", "uid", "log_time", "url", "visit_no", "visit_start", "visit_start_hc", "landing_url"
    )


def transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table of the transition graph and return it."""
    return cut_lineage(V.transition_graph(visit_events(spark, data_dir)), "transition-edges")


def exit_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit rates over exported transition files."""
    edges = read_table(spark, data_dir, "transitions").distinct()
    return V.exit_rates(edges, []).select("position", "url", "event", "exits", "num_source", "exit_rate")


def exit_rates_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit rates per node of the transition graph built from events."""
    edges = V.transition_graph(visit_events(spark, data_dir))
    return V.exit_rates(edges, ["merchant"]).select(
        "position", "merchant", "url", "event", "exits", "num_source", "exit_rate"
    )


def next_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element groups co-occurring in the visits of add-to-cart anchors, top 1000."""
    events = visit_events(spark, data_dir).where(F.col("merchant") == EXAMPLE_RUN.merchant)
    return V.next_events(events, {"name_attr": "add_to_cart"})


def next_events_after_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-events report counting only rows strictly later than the add-to-cart anchor."""
    events = visit_events(spark, data_dir).where(F.col("merchant") == EXAMPLE_RUN.merchant)
    return V.next_events_after(events, {"name_attr": "add_to_cart"})



# ---- event clean-up and enrichment -----------------------------------------------
def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with trimmed, lower-cased attributes."""
    return normalize_text(visit_events(spark, data_dir).select(*EVENT_COLUMNS))


def clean_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with blank spellings turned into NULL."""
    return clean_text(visit_events(spark, data_dir).select(*EVENT_COLUMNS))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated event table (distinct rows with their copy count) and return it."""
    deduped = visit_events(spark, data_dir).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return cut_lineage(deduped, "deduplicated-events")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's site origin and absolute link and image targets."""
    ev = visit_events(spark, data_dir)
    site = L.origin(F.col("url"))
    return ev.select(
        "merchant", "uid", "log_time", "url", site.alias("origin"),
        "href", L.resolve_against_origin(F.col("href"), site).alias("href_abs"),
        "img_src", L.resolve_against_origin(F.col("img_src"), site).alias("img_src_abs"),
    )


def referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and base domain of every distinct referrer."""
    refs = visit_events(spark, data_dir).where(F.col("referrer").isNotNull()).select("referrer").distinct()
    h = L.host(F.col("referrer"))
    return refs.select("referrer", h.alias("host"), L.base_domain(h).alias("base_domain"))


def classify_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser, version and operating system of every distinct user agent."""
    agents = visit_events(spark, data_dir).select("user_agent").distinct()
    ua = F.col("user_agent")
    return agents.select(
        "user_agent", UA.browser(ua).alias("browser"), UA.browser_version(ua).alias("version"),
        UA.operating_system(ua).alias("os"),
    )


def element_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escaped HTML preview of every distinct clicked element, per merchant and site origin."""
    ev = prepare_attributes(visit_events(spark, data_dir).select(*EVENT_COLUMNS)).where(F.col("element").isNotNull())
    keys = ["element", "element_txt", "css_class", "href", "img_src", "label", "name_attr", "input_type"]
    grouped = ev.groupBy("merchant", L.origin(F.col("url")).alias("origin"), *keys).agg(
        F.count(F.lit(1)).alias("events")
    )
    return with_element_preview(grouped, url="origin")


def defuse_login_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL with a login key, with the key renamed."""
    urls = visit_events(spark, data_dir).where(F.col("url").contains("loginkey")).select("url").distinct()
    return urls.select("url", L.defuse_login_key(F.col("url")).alias("safe_url"))


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event time as wall-clock text in the server's zone."""
    times = visit_events(spark, data_dir).select("log_time").distinct()
    return times.select("log_time", wall_clock(F.col("log_time")).alias("shown"))


# ---- visit files and pixel hits --------------------------------------------------
def load_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the visit-file lines to a new event table, quarantining bad lines; return the table."""
    run = new_run_dir(spark, "visit-load")
    events, quarantine = join_path(run, "events"), join_path(run, "quarantine")
    VF.append_visit_files(read_table(spark, data_dir, "visit_file_lines"), read_table(spark, data_dir, "merchants"),
                          events, quarantine)
    return spark.read.parquet(events).select(*VF.LOADED_COLUMNS)


def fill_visit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loaded visit-file rows completed with derived hit counters and visits; return them."""
    loaded = VF.load_visit_files(read_table(spark, data_dir, "visit_file_lines"), read_table(spark, data_dir, "merchants"))
    completed = cut_lineage(V.fill_visit_fields(loaded), "completed-events")
    return completed.select(
        "file_name", "line_no", "uid", "log_time", "url", "hc_filled", "visit_no", "visit_start",
        "landing_url", "derived_hc",
    )


def decoded_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel hits decoded into typed event rows."""
    return PX.decode_pixel_hits(read_table(spark, data_dir, "pixel_hits"), read_table(spark, data_dir, "merchants"))


def decode_pixel_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel hits decoded into typed event rows."""
    return decoded_hits(spark, data_dir)


def decode_visitor_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's visitor cookie split into its fields."""
    return PX.decode_visitor_cookies(read_table(spark, data_dir, "pixel_hits"))


def legacy_uid_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy visitor ids linked to the current ids."""
    hits = read_table(spark, data_dir, "pixel_hits")
    return PX.legacy_uid_links(decoded_hits(spark, data_dir), PX.decode_visitor_cookies(hits))


def conversion_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order reported by conversion hits."""
    return PX.conversion_orders(decoded_hits(spark, data_dir))


# ---- stored pages ------------------------------------------------------------------
def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and canonical link of every stored page."""
    return PG.page_metadata(read_table(spark, data_dir, "merchant_pages"))


def extract_page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickable elements of every stored page."""
    return PG.extract_page_elements(read_table(spark, data_dir, "merchant_pages"))


def page_element_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant's driver scores overlaid on that merchant's stored pages."""
    elements = PG.extract_page_elements(read_table(spark, data_dir, "merchant_pages"))
    return PG.page_element_scores(elements, drivers_per_merchant(spark, data_dir))


# ---- workspaces and reports ---------------------------------------------------------
# The analyst whose workspace the example run is saved in.
ANALYST = "jo.kim@ops"


def workspace_tables(a: Analysis) -> dict[str, DataFrame]:
    """The tables of a run that an analyst's workspace keeps."""
    return {
        "cohort": a.cohort.select("merchant", "uid", "converted", "conv_time"),
        "counts": a.counts,
        "events": a.segment_events,
    }


def save_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the example run's cohort, counts and events in the analyst's workspace."""
    return REP.save_analysis(workspace_tables(example_analysis(spark, data_dir)), workspace_root(spark), ANALYST)


def _summary(a: Analysis, spec: RunSpec) -> DataFrame:
    """The run's one-row summary (a global aggregate, so never empty)."""
    return a.labels.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if("in_segment").alias("users_considered"),
        F.count_if("converted").alias("success_users"),
    ).select(
        F.lit(spec.merchant).alias("merchant"), F.lit(spec.segment).alias("segment"), F.lit(spec.goal).alias("goal"),
        "total_users", "users_considered", "success_users",
    )


def _export(spark: SparkSession, data_dir: str) -> tuple[Analysis, str, DataFrame]:
    a = example_analysis(spark, data_dir)
    path = new_run_dir(spark, "report")
    written = REP.export_report(_summary(a, EXAMPLE_RUN), a.drivers.select(*DRIVER_COLUMNS), a.top_curves, path)
    return a, path, written


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the example run's report files and return the summary written."""
    return _export(spark, data_dir)[2]


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the example run's report, read it back and check that summary and curves round-trip."""
    a, path, written = _export(spark, data_dir)
    drivers_schema = a.drivers.select(*DRIVER_COLUMNS).schema
    summary, drivers, curves = REP.load_report(spark, path, drivers_schema)
    if summary.collect() != written.collect() or summary.first()["drivers"] != drivers.count():
        raise RuntimeError(f"the summary read back from {path} differs from what was written")
    expected = a.top_curves.select("rank", *CURVE_COLUMNS)
    if curves.select("rank", *CURVE_COLUMNS).exceptAll(expected).limit(1).count() or \
            expected.exceptAll(curves.select("rank", *CURVE_COLUMNS)).limit(1).count():
        raise RuntimeError(f"curves read back from {path} differ from those written")
    return drivers


def export_all_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every positively correlated significant feature's whole curve, with no top-k."""
    curves = export_all_significant_curves(spark, data_dir)
    path = join_path(new_run_dir(spark, "export-all"), "curves")
    curves.write.mode("overwrite").parquet(path)
    return spark.read.schema(curves.schema).parquet(path)


# ---- request queue and whole-merchant runs -----------------------------------------
def drivers_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the queued analysis requests: status, cohort counts and driver counts."""
    return serve_requests(
        read_table(spark, data_dir, "analysis_requests"), visit_events(spark, data_dir),
        read_table(spark, data_dir, "merchants"), workspace_root(spark),
    ).select("request_id", "username", "merchant", "status", "total_users", "users_considered",
             "success_users", "drivers")


def beacon_events(spark: SparkSession, data_dir: str, merchant: str = EXAMPLE_RUN.merchant) -> DataFrame:
    """Decoded pixel hits of one merchant as event rows, with cookie hit counters and visits."""
    hits = read_table(spark, data_dir, "pixel_hits")
    decoded = decoded_hits(spark, data_dir).where((F.col("merchant") == merchant) & F.col("uid").isNotNull())
    cookies = PX.decode_visitor_cookies(hits).select("hit_id", F.col("cookie_hc").alias("hc"))
    events = decoded.join(cookies, "hit_id", "left")
    visits = V.sessionize(events)
    filled = visits.withColumns({
        "start_time": F.col("visit_start"),
        "visit_id": F.col("visit_no"),
        "start_hc": F.col("visit_start_hc"),
        "ref_domain": F.lit(None).cast("string"),
        "time_period": F.lit(None).cast("string"),
    })
    return filled.select(*EVENT_COLUMNS)


def beacon_conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver analysis run end to end from raw pixel hits."""
    a = Analysis.from_spec(beacon_events(spark, data_dir), EXAMPLE_RUN)
    return a.drivers.select(*DRIVER_COLUMNS)


# ---- streams -----------------------------------------------------------------------
def run_to_end(query) -> None:
    """Wait for a stream to end, and raise what made it fail."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_visit_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the visit-file lines in ``data_dir`` into a new event table; return its rows."""
    run = new_run_dir(spark, "visit-stream")
    lines = SI.table_stream(spark, data_dir, "visit_file_lines", SI.LINE_SCHEMA)
    merchants = read_table(spark, data_dir, "merchants")
    run_to_end(SI.ingest_visit_files(lines, merchants, join_path(run, "sink"), join_path(run, "checkpoint")))
    return spark.read.parquet(join_path(run, "sink", "events")).select(*VF.LOADED_COLUMNS)


def ingest_pixel_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pixel hits in ``data_dir`` through the decoder into a new sink; return it."""
    run = new_run_dir(spark, "pixel-stream")
    hits = SI.table_stream(spark, data_dir, "pixel_hits", SI.HIT_SCHEMA)
    merchants = read_table(spark, data_dir, "merchants")
    run_to_end(SI.ingest_pixel_hits(hits, merchants, join_path(run, "sink"), join_path(run, "checkpoint")))
    return spark.read.parquet(join_path(run, "sink"))


def cohort_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live cohort summary, streamed over the event table."""
    run = new_run_dir(spark, "cohort-stream")
    events = SI.table_stream(spark, data_dir, "visit_events", visit_events(spark, data_dir).schema)
    sink = join_path(run, "summary")
    run_to_end(SC.cohort_summary_stream(events, EXAMPLE_RUN.merchant, EXAMPLE_RUN.segment, EXAMPLE_RUN.goal,
                                         sink, join_path(run, "checkpoint")))
    summary = SC.latest_summary(spark, sink)
    if summary is None or summary.isEmpty():
        return spark.createDataFrame(
            [(EXAMPLE_RUN.merchant, 0, 0, 0)],
            "merchant string, total_users long, users_considered long, success_users long",
        )
    return summary


def transition_graph_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transition graph maintained by a stream over the event table."""
    run = new_run_dir(spark, "graph-stream")
    events = SI.table_stream(spark, data_dir, "visit_events", visit_events(spark, data_dir).schema)
    sink = join_path(run, "graph")
    run_to_end(SG.transition_graph_stream(events, sink, join_path(run, "checkpoint")))
    return SG.current_graph(spark, sink)
