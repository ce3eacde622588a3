"""One analysis run: a segment, a goal and the DataFrames derived from them.

``Analysis`` holds lazy DataFrames, each built once on first use.  Nothing is
collected: every property is one declarative plan that Catalyst optimises as a
whole, with shuffles by visitor and then by feature.  Runs are keyed by
merchant, so the same object scores one merchant or every merchant at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpath.functions.previews import with_element_preview
from goalpath.functions.text import prepare_attributes
from goalpath.operators import cohort as C
from goalpath.operators import features as FT
from goalpath.operators import scoring as S
from goalpath.storage import cut_lineage
from goalpath.schema import CURVE_COLUMNS, DEFAULT_MIN_SIGNIFICANCE, DEFAULT_TOP_K, EVENT_COLUMNS

PREVIEW_FIELDS = ["element", "element_txt", "css_class", "href", "img_src", "label", "name_attr"]
DRIVER_COLUMNS = [
    "rank", "feature", *CURVE_COLUMNS, "num_people_clicked", "ave_clicks",
    "ave_clicks_stdev", "q25", "q50", "q75", "ave_clicks_rank", "pixel_url", "pixel_data",
]


@dataclass(frozen=True)
class RunSpec:
    """What to analyse: a merchant (None for all), a segment and a goal predicate."""

    merchant: str | None
    segment: str
    goal: str
    k: int = DEFAULT_TOP_K
    min_significance: float = DEFAULT_MIN_SIGNIFICANCE


class Analysis:
    """The cohort, count, feature and scoring tables of one run."""

    def __init__(self, events: DataFrame, segment: str | Column, goal: str | Column,
                 merchant: str | None = None, k: int = DEFAULT_TOP_K,
                 min_significance: float = DEFAULT_MIN_SIGNIFICANCE):
        self.raw_events = events
        self.segment = segment
        self.goal = goal
        self.merchant = merchant
        self.k = k
        self.min_significance = min_significance

    @classmethod
    def from_spec(cls, events: DataFrame, spec: RunSpec) -> "Analysis":
        return cls(events, spec.segment, spec.goal, spec.merchant, spec.k, spec.min_significance)

    # ---- cohort -----------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        """The run's raw rows with a visitor id, each with its segment and goal flags."""
        flagged = self.raw_events.select(
            *EVENT_COLUMNS,
            C.predicate(self.segment).alias(C.SEGMENT_FLAG),
            C.predicate(self.goal).alias(C.GOAL_FLAG),
        )
        return C.scoped_events(flagged, self.merchant)

    @cached_property
    def labels(self) -> DataFrame:
        """One row per visitor with segment and goal flags, materialised once.

        The cohort, the class totals, the summary and the analysed rows all
        start from it, so the events are scanned for labels only once.
        """
        return cut_lineage(C.visitor_labels(self.events, F.col(C.SEGMENT_FLAG), F.col(C.GOAL_FLAG)), "labels")

    @cached_property
    def cohort(self) -> DataFrame:
        return C.cohort(self.labels)

    @cached_property
    def summary(self) -> DataFrame:
        return C.cohort_summary(self.labels)

    @cached_property
    def totals(self) -> DataFrame:
        return C.class_totals(self.cohort)

    @cached_property
    def kept(self) -> DataFrame:
        """Analysed raw rows with ``converted`` and ``conv_time``; repeats kept."""
        return C.kept_events(self.events, self.cohort)

    @cached_property
    def segment_events(self) -> DataFrame:
        """Drill-down event set: analysed rows, exact repeats removed, raw values.

        Materialised once as the run's event table; every drill-down reads it.
        """
        return cut_lineage(C.segment_events(self.kept), "events")

    @cached_property
    def drill_events(self) -> DataFrame:
        """The drill-down event set with normalised and cleaned attributes."""
        return prepare_attributes(self.segment_events)

    # ---- features ---------------------------------------------------------
    @cached_property
    def counts(self) -> DataFrame:
        """The count table, materialised once in the shared folder.

        Every feature, scoring and drill-down branch starts from it; keeping
        it avoids re-running the cohort join for each branch.
        """
        return cut_lineage(FT.user_event_counts(self.kept), "counts")

    @cached_property
    def features(self) -> DataFrame:
        """Table F: one row per visitor and feature with ``n`` and ``first_hc``."""
        return FT.feature_table(self.counts)

    @cached_property
    def histogram(self) -> DataFrame:
        """Visitors per class and count of each feature, materialised once.

        Support, curves, significance and ranking all start from it, so the
        count table is expanded into features only once for them.
        """
        return cut_lineage(FT.feature_counts(self.features), "histogram")

    @cached_property
    def support(self) -> DataFrame:
        return FT.feature_support(self.histogram, self.totals)

    @cached_property
    def count_histogram(self) -> DataFrame:
        return S.count_histogram(self.histogram, self.support)

    # ---- scoring ----------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        """Scored run rows: one per distinct count of each supported feature, materialised once.

        Features are chosen by these few rows, and only then are the curves of
        the chosen ones expanded.
        """
        return cut_lineage(S.score(S.confusion_runs(self.count_histogram)), "runs")

    @cached_property
    def confusion(self) -> DataFrame:
        return S.expand_runs(S.confusion_runs(self.count_histogram)).select(
            *S.FEATURE, "i", "tp", "fp", "tn", "fn"
        )

    @cached_property
    def curves(self) -> DataFrame:
        """Dense threshold_metrics: every integer threshold of every supported feature."""
        return S.threshold_curves(self.runs)

    @cached_property
    def run_summary(self) -> DataFrame:
        return S.run_summary(self.runs)

    @cached_property
    def best(self) -> DataFrame:
        return S.best_thresholds(self.run_summary)

    @cached_property
    def significant(self) -> DataFrame:
        return S.significant_features(self.run_summary, self.min_significance)

    @cached_property
    def significant_curves(self) -> DataFrame:
        """Whole curves of the features that are significant at some threshold."""
        return S.threshold_curves(self.runs.join(self.significant, S.FEATURE, "left_semi"))

    def positive_curves(self, min_mcc: float = 0.2) -> DataFrame:
        """Whole curves of features with a significant threshold at ``mcc >= min_mcc``, each in order of its thresholds."""
        keep = S.positive_significant_features(self.runs, self.min_significance, min_mcc)
        return S.threshold_curves(self.runs.join(keep, S.FEATURE, "left_semi"), ordered=True)

    @cached_property
    def top(self) -> DataFrame:
        """The top-k list, materialised: at most ``k`` rows per merchant."""
        return cut_lineage(S.top_features(self.run_summary, self.min_significance, self.k), "top")

    @cached_property
    def top_keys(self) -> DataFrame:
        """(merchant, feature) of the top list: at most ``k`` per merchant, safe to broadcast."""
        return self.top.select("merchant", "feature")

    def holdout(self, early: DataFrame) -> DataFrame:
        """Drivers found among the ``early`` visitors alone, scored on all others of the segment.

        ``early`` holds ``merchant`` and ``uid``.  ``holds`` tells whether a
        driver is significant among the others too, in the same direction.
        """
        visitor = ["merchant", "uid"]
        labelled = cut_lineage(
            self.cohort.join(early.select(*visitor, F.lit(True).alias("_early")), visitor, "left")
            .select(*visitor, "converted", "conv_time", F.coalesce("_early", F.lit(False)).alias("_early")), "holdout-cohort",
        )
        parts = {}
        for name, side in (("early", F.col("_early")), ("late", ~F.col("_early"))):
            cohort = labelled.where(side).drop("_early")
            counts = self.counts.join(cohort.select(*visitor), visitor, "left_semi")
            parts[name] = SavedAnalysis({"cohort": cohort, "counts": counts}, self.k, self.min_significance)
        drivers = parts["early"].top.select("merchant", "rank", "feature", "i", F.col("mcc").alias("early_mcc"))
        scored = S.confusion_at(drivers, parts["late"].features, parts["late"].totals)
        same = F.signum("mcc") == F.signum("early_mcc")
        return scored.select(
            "merchant", "rank", "feature", "i", "early_mcc", "tp", "fp", "tn", "fn", "mcc", "significance",
            ((F.col("significance") >= self.min_significance) & same).alias("holds"),
        )

    # ---- side statistics of the top list ---------------------------------
    @cached_property
    def first_touch(self) -> DataFrame:
        return FT.first_touch_stats(self.features)

    @cached_property
    def top_details(self) -> DataFrame:
        """Reach, first-touch statistics and an example of each top feature: at most ``k`` rows per merchant.

        The last two expansions of the count table in a run.
        """
        return cut_lineage(FT.feature_details(self.counts, self.top_keys), "details")

    @cached_property
    def journey(self) -> DataFrame:
        return S.journey_rank(self.top, self.top_details, self.k)

    @cached_property
    def drivers(self) -> DataFrame:
        """The driver table: top features with reach, journey statistics and an example."""
        journey = self.journey.select(*S.FEATURE, "ave_clicks_rank")
        out = self.top.join(self.top_details, S.FEATURE, "left").join(journey, S.FEATURE, "left")
        out = out.select(
            "merchant", "rank", "feature", *CURVE_COLUMNS, "num_people_clicked", "ave_clicks",
            "ave_clicks_stdev", "q25", "q50", "q75", "ave_clicks_rank", "pixel_url",
            *[F.col("attrs")[f].alias(f"_ex_{f}") for f in PREVIEW_FIELDS],
        )
        out = with_element_preview(
            out, "pixel_data", **{f: f"_ex_{f}" for f in PREVIEW_FIELDS}, input_type=None, url="pixel_url",
        )
        return out.drop(*[f"_ex_{f}" for f in PREVIEW_FIELDS])

    # ---- curves of the top list -------------------------------------------
    @cached_property
    def top_curves(self) -> DataFrame:
        """Dense curves of the top features, keyed by rank."""
        curves = self.runs.join(F.broadcast(self.top_keys), S.FEATURE, "left_semi")
        return S.threshold_curves(curves).join(
            F.broadcast(self.top.select("merchant", "feature", "rank")), S.FEATURE
        )


class SavedAnalysis(Analysis):
    """A run answered from its saved cohort, count and event tables alone.

    Everything but the labels of visitors outside the segment is available:
    drivers, curves and, with the event table, all drill-downs.
    """

    def __init__(self, tables: dict[str, DataFrame], k: int = DEFAULT_TOP_K,
                 min_significance: float = DEFAULT_MIN_SIGNIFICANCE):
        self.cohort = tables["cohort"]
        self.counts = tables["counts"]
        if "events" in tables:
            self.segment_events = tables["events"]
        self.k = k
        self.min_significance = min_significance
