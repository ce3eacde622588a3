"""Reference SQL (DuckDB dialect) for the standard example run.

These statements restate what the analysis jobs return in plain, unoptimised
SQL: a dense threshold sweep, per-row clean-up and explicit joins.  Tests run
them over the same Parquet tables, registered as views under their table
names, and compare with the Spark jobs.  They are a specification, not an
execution path.
"""

from __future__ import annotations

from goalpath.schema import COUNT_FIELDS, EVENT_COLUMNS, FEATURE_FIELDS, NORMALIZED_FIELDS, STRING_EVENT_COLUMNS

_WS = "' ' || chr(9) || chr(10) || chr(13)"


def _prepared(field: str) -> str:
    norm = f"lower(trim({field}, {_WS}))"
    if field == "path":
        norm = f"replace({norm}, ' ', '')"
    return f"CASE WHEN {norm} IN ('', 'null', 'undefined') THEN NULL ELSE {norm} END AS {field}"


_PREPARED_COLUMNS = ",\n    ".join(_prepared(f) for f in NORMALIZED_FIELDS)
_COUNT_FIELD_LIST = ", ".join(COUNT_FIELDS)
_ATOMIC = ", ".join(f"CASE WHEN {f} IS NOT NULL THEN '{f}=' || {f} END" for f in FEATURE_FIELDS)
_SIGNATURE = "nullif(concat_ws('::', " + _ATOMIC + "), '')"

# Run scope, visitor labels, cohort and the analysed rows of the example run.
RUN_CTES = f"""
WITH ev AS (
  SELECT * FROM visit_events WHERE merchant = 'lumen-supply' AND uid IS NOT NULL
),
lab AS (
  SELECT uid,
         count(*) AS events,
         count(*) FILTER (WHERE coalesce(start_hc <= 5, false)) AS matching_events,
         count(*) FILTER (WHERE coalesce(name_attr = 'place_order', false)) AS goal_events,
         min(log_time) FILTER (WHERE coalesce(name_attr = 'place_order', false)) AS conv_time
  FROM ev GROUP BY uid
),
coh AS (
  SELECT uid, goal_events > 0 AS converted, conv_time, goal_events, events
  FROM lab WHERE matching_events > 0
),
kept AS (
  SELECT ev.*, coh.converted FROM ev JOIN coh USING (uid)
  WHERE NOT coh.converted OR ev.log_time <= coh.conv_time
),
prep AS (
  SELECT uid, converted, is_conversion, hc,
    {_PREPARED_COLUMNS}
  FROM kept
),
counts AS (
  SELECT uid, converted, {_COUNT_FIELD_LIST}, count(*) AS cnt, min(hc) AS min_hc
  FROM prep GROUP BY ALL
),
keyed AS (
  SELECT *, {_SIGNATURE} AS signature,
         list_distinct(list_filter([{_ATOMIC}, {_SIGNATURE}], lambda x: x IS NOT NULL)) AS ks
  FROM counts
),
ftab AS (
  SELECT uid, converted, feature, sum(cnt)::BIGINT AS n, min(min_hc) AS first_hc
  FROM (SELECT uid, converted, cnt, min_hc, unnest(ks) AS feature FROM keyed)
  GROUP BY uid, converted, feature
),
totals AS (
  SELECT count(*) FILTER (WHERE converted) AS converters_total,
         count(*) FILTER (WHERE NOT converted) AS others_total
  FROM coh
),
support AS (
  SELECT feature,
         count(*) FILTER (WHERE converted) AS converters_with,
         count(*) FILTER (WHERE NOT converted) AS others_with,
         any_value(converters_total) AS converters_total,
         any_value(others_total) AS others_total
  FROM ftab, totals GROUP BY feature
  HAVING count(*) FILTER (WHERE converted) > 0 AND count(*) FILTER (WHERE NOT converted) > 0
),
hist AS (
  SELECT f.feature, f.n,
         count(*) FILTER (WHERE f.converted) AS converters,
         count(*) FILTER (WHERE NOT f.converted) AS others
  FROM ftab f JOIN support s USING (feature) GROUP BY f.feature, f.n
  UNION ALL
  SELECT feature, 0, converters_total - converters_with, others_total - others_with
  FROM support WHERE converters_with < converters_total OR others_with < others_total
),
bounds AS (SELECT feature, min(n) AS lo, max(n) AS hi FROM hist GROUP BY feature),
confusion AS (
  SELECT b.feature, g.i,
         (SELECT sum(h.converters) FROM hist h WHERE h.feature = b.feature AND h.n >= g.i)::BIGINT AS tp,
         (SELECT sum(h.others) FROM hist h WHERE h.feature = b.feature AND h.n >= g.i)::BIGINT AS fp
  FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi)) AS i) g
),
cm AS (
  SELECT c.feature, c.i::BIGINT AS i, c.tp, c.fp,
         (s.others_total - c.fp)::BIGINT AS tn, (s.converters_total - c.tp)::BIGINT AS fn
  FROM confusion c JOIN support s USING (feature)
),
metrics AS (
  SELECT feature, i, tp, fp, tn, fn,
    (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt(greatest(tp + fp, 1)::DOUBLE * greatest(tp + fn, 1)::DOUBLE
        * greatest(tn + fp, 1)::DOUBLE * greatest(tn + fn, 1)::DOUBLE) AS mcc,
    tp::DOUBLE / (tp + fp + 1) AS precision,
    tp::DOUBLE / (tp + fn + 1) AS recall,
    tn::DOUBLE / (tn + fn + 1) AS npv,
    (10 * tp - fp)::BIGINT AS cost,
    (tp + fp)::BIGINT AS num_users,
    (tp + fp + tn + fn)::DOUBLE AS nn
  FROM cm
),
curves AS (
  SELECT feature, i, tp, fp, tn, fn, mcc, mcc * mcc * nn AS significance, precision, recall, cost, npv,
    CASE WHEN precision + npv = 0 THEN 0.0 ELSE 2 * precision * npv / (precision + npv) END AS f1,
    num_users, num_users::DOUBLE * mcc * mcc AS scaled_mcc,
    (tp / nn) / (((tp + fp) / nn) * ((tp + fn) / nn)) AS lift,
    tp / nn - ((tp + fp) / nn) * ((tp + fn) / nn) AS leverage
  FROM metrics
),
sig AS (SELECT feature FROM curves GROUP BY feature HAVING max(significance) >= 2.5),
mcc_win AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY feature ORDER BY abs(mcc) DESC, i ASC) AS rn
    FROM curves c WHERE abs(mcc) > 0
  ) WHERE rn = 1
),
top AS (
  SELECT row_number() OVER (ORDER BY abs(mcc) DESC, feature ASC)::INTEGER AS rank, w.*
  FROM mcc_win w JOIN sig USING (feature)
  ORDER BY abs(mcc) DESC, feature ASC LIMIT 500
)
"""

COHORT_DRY_RUN_SQL = RUN_CTES + """
SELECT 'lumen-supply' AS merchant, 'start_hc <= 5' AS segment, 'name_attr = ''place_order''' AS goal,
       (SELECT count(*) FROM lab) AS total_users,
       (SELECT count(*) FROM coh) AS users_considered,
       (SELECT count(*) FROM coh WHERE converted) AS success_users
"""

SEGMENT_USERS_SQL = RUN_CTES + "SELECT uid, matching_events FROM lab WHERE matching_events > 0"

FIRST_CONVERSIONS_SQL = RUN_CTES + "SELECT uid, conv_time, goal_events FROM coh WHERE converted"

NON_CONVERTERS_SQL = RUN_CTES + "SELECT uid, events FROM coh WHERE NOT converted"

USER_EVENT_COUNTS_SQL = RUN_CTES + f"SELECT uid, converted, {_COUNT_FIELD_LIST}, cnt, min_hc FROM counts"

FEATURE_SUPPORT_SQL = RUN_CTES + (
    "SELECT feature, converters_with, others_with, converters_total, others_total FROM support"
)

FEATURE_REACH_SQL = RUN_CTES + "SELECT feature, count(*) AS num_people_clicked FROM ftab GROUP BY feature"

FIRST_TOUCH_STATS_SQL = RUN_CTES + """
SELECT feature, count(first_hc) AS users, avg(first_hc) AS ave_clicks,
       CASE WHEN count(first_hc) = 1 THEN 0.0 ELSE stddev_samp(first_hc) END AS ave_clicks_stdev
FROM ftab GROUP BY feature
"""

FIRST_TOUCH_QUARTILES_SQL = RUN_CTES + """
SELECT feature,
       quantile_cont(first_hc, 0.25) AS q25,
       quantile_cont(first_hc, 0.5) AS q50,
       quantile_cont(first_hc, 0.75) AS q75
FROM ftab GROUP BY feature
"""

COUNT_HISTOGRAM_SQL = RUN_CTES + "SELECT feature, n::BIGINT AS n, converters, others FROM hist"

THRESHOLD_CONFUSION_SQL = RUN_CTES + "SELECT feature, i, tp, fp, tn, fn FROM cm"

THRESHOLD_METRICS_SQL = RUN_CTES + """
SELECT feature, i, tp, fp, tn, fn, mcc, significance, precision, recall, cost, npv, f1,
       num_users, scaled_mcc, lift, leverage FROM curves
"""

SIGNIFICANT_FEATURES_SQL = RUN_CTES + """
SELECT feature, i, tp, fp, tn, fn, mcc, significance, precision, recall, cost, npv, f1,
       num_users, scaled_mcc, lift, leverage FROM curves WHERE feature IN (SELECT feature FROM sig)
"""

EXPORT_ALL_SIGNIFICANT_SQL = RUN_CTES + """
SELECT feature, i, tp, fp, tn, fn, mcc, significance, precision, recall, cost, npv, f1,
       num_users, scaled_mcc, lift, leverage FROM curves
WHERE feature IN (SELECT feature FROM curves WHERE significance >= 2.5 AND mcc >= 0.2)
"""

TOP_FEATURES_SQL = RUN_CTES + """
SELECT rank, feature, i, tp, fp, tn, fn, mcc, significance, precision, recall, cost, npv, f1,
       num_users, scaled_mcc, lift, leverage FROM top
"""

# The driver table without its preview column, whose exact text is not fixed.
CONVERSION_DRIVERS_SQL = RUN_CTES + """,
side AS (
  SELECT feature, count(*) AS num_people_clicked, avg(first_hc) AS ave_clicks,
         CASE WHEN count(first_hc) = 1 THEN 0.0 ELSE stddev_samp(first_hc) END AS ave_clicks_stdev,
         quantile_cont(first_hc, 0.25) AS q25, quantile_cont(first_hc, 0.5) AS q50,
         quantile_cont(first_hc, 0.75) AS q75
  FROM ftab WHERE feature IN (SELECT feature FROM top) GROUP BY feature
),
ex AS (
  SELECT feature, url AS pixel_url FROM (
    SELECT feature, url, row_number() OVER (PARTITION BY feature ORDER BY uid, signature NULLS LAST) AS rn
    FROM (SELECT uid, url, signature, unnest(ks) AS feature FROM keyed)
  ) WHERE rn = 1
),
jr AS (
  SELECT t.feature,
         CASE WHEN s.ave_clicks IS NULL THEN NULL ELSE
           ceil((rank() OVER (ORDER BY s.ave_clicks NULLS LAST)
                 + (count(*) OVER (PARTITION BY s.ave_clicks) - 1) / 2.0) / 5.0)::BIGINT END AS ave_clicks_rank
  FROM top t LEFT JOIN side s USING (feature)
)
SELECT t.rank, t.feature, t.i, t.tp, t.fp, t.tn, t.fn, t.mcc, t.significance, t.precision, t.recall,
       t.cost, t.npv, t.f1, t.num_users, t.scaled_mcc, t.lift, t.leverage,
       s.num_people_clicked, s.ave_clicks, s.ave_clicks_stdev, s.q25, s.q50, s.q75,
       jr.ave_clicks_rank, ex.pixel_url
FROM top t LEFT JOIN side s USING (feature) LEFT JOIN jr USING (feature) LEFT JOIN ex USING (feature)
"""


# ---- event sets, drill-downs and clean-up --------------------------------------------
_EVENT_LIST = ", ".join(EVENT_COLUMNS)
_PREP_27 = ", ".join(
    _prepared(c) if c in NORMALIZED_FIELDS else c for c in EVENT_COLUMNS
)
_DRILL_CTES = f""",
seg_events AS (SELECT DISTINCT {_EVENT_LIST} FROM kept),
drill AS (SELECT {_PREP_27} FROM seg_events)
"""

SEGMENT_EVENTS_SQL = RUN_CTES + _DRILL_CTES + "SELECT * FROM seg_events"

NON_CONVERTER_EVENTS_SQL = RUN_CTES + f"""
SELECT {", ".join("ev." + c for c in EVENT_COLUMNS)} FROM ev JOIN coh USING (uid) WHERE NOT coh.converted
"""

PRE_CONVERSION_EVENTS_SQL = RUN_CTES + f"""
SELECT {", ".join("ev." + c for c in EVENT_COLUMNS)} FROM ev JOIN coh USING (uid)
WHERE coh.converted AND ev.log_time <= coh.conv_time
"""

MATCH_ATTRIBUTES_SQL = RUN_CTES + _DRILL_CTES + """
SELECT uid, log_time, hc, url, element, name_attr, css_class, element_txt FROM drill
WHERE element = 'button' AND name_attr = 'add_to_cart'
"""

_BREAKDOWN = ["url", "css_class", "element", "element_txt", "label", "img_src", "name_attr", "href", "input_type"]
EVENT_BREAKDOWN_SQL = RUN_CTES + _DRILL_CTES + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY events DESC, {", ".join(c + " ASC NULLS LAST" for c in _BREAKDOWN)})::INTEGER
           AS position, {", ".join(_BREAKDOWN)}, events
  FROM (SELECT {", ".join(_BREAKDOWN)}, count(*) AS events FROM drill WHERE etype = 'click' GROUP BY ALL)
) WHERE position <= 1000
"""

_USER_BREAKDOWN = ["uid", "url", "css_class", "element", "element_txt", "label", "img_src", "name_attr"]
USER_BREAKDOWN_SQL = RUN_CTES + _DRILL_CTES + f"""
SELECT {", ".join(_USER_BREAKDOWN)}, count(*) AS events FROM drill WHERE etype = 'click' GROUP BY ALL
"""

_TIMELINE = ["log_time", "visit_id", "url", "css_class", "element", "element_txt", "label", "img_src", "name_attr",
             "referrer"]
USER_TIMELINE_SQL = RUN_CTES + _DRILL_CTES + f"""
SELECT row_number() OVER (ORDER BY log_time ASC NULLS LAST, hc ASC NULLS LAST,
         {", ".join(c + " ASC NULLS LAST" for c in _TIMELINE[1:])}) AS position, {", ".join(_TIMELINE)}
FROM seg_events WHERE uid = '5179943271351949714'
"""

_QUADRANT_CTES = """,
msum AS (SELECT uid, sum(cnt) AS m FROM counts WHERE element = 'button' GROUP BY uid),
quad AS (
  SELECT coh.uid, coh.converted, coalesce(msum.m, 0)::BIGINT AS cnt, coalesce(msum.m, 0) >= 2 AS hit
  FROM coh LEFT JOIN msum USING (uid)
)
"""
QUADRANT_USERS_HIT_SQL = RUN_CTES + _QUADRANT_CTES + """
SELECT CASE WHEN converted THEN 'tp' ELSE 'fp' END AS quadrant, uid, cnt FROM quad WHERE hit
"""
QUADRANT_USERS_MISS_SQL = RUN_CTES + _QUADRANT_CTES + """
SELECT CASE WHEN q.converted THEN 'fn' ELSE 'tn' END AS quadrant, q.uid,
       (SELECT count(*) FROM counts c WHERE c.uid = q.uid)::BIGINT AS cnt
FROM quad q WHERE NOT q.hit
"""

_STRING_COLUMNS = [c for c in EVENT_COLUMNS if c in STRING_EVENT_COLUMNS]


def _clean_only(c: str) -> str:
    return f"CASE WHEN lower(trim({c}, {_WS})) IN ('', 'null', 'undefined') THEN NULL ELSE {c} END AS {c}"


def _normalized_only(c: str) -> str:
    norm = f"lower(trim({c}, {_WS}))"
    if c == "path":
        norm = f"replace({norm}, ' ', '')"
    return f"{norm} AS {c}"


NORMALIZE_EVENTS_SQL = "SELECT " + ", ".join(
    _normalized_only(c) if c in NORMALIZED_FIELDS else c for c in EVENT_COLUMNS
) + " FROM visit_events"

CLEAN_ATTRIBUTES_SQL = "SELECT " + ", ".join(
    _clean_only(c) if c in _STRING_COLUMNS and c not in ("merchant", "uid") else c for c in EVENT_COLUMNS
) + " FROM visit_events"

DEDUPE_EVENTS_SQL = f"SELECT {_EVENT_LIST}, count(*) AS copies FROM visit_events GROUP BY ALL"

DEFUSE_LOGIN_LINKS_SQL = """
SELECT DISTINCT url, replace(url, 'loginkey', 'lk') AS safe_url FROM visit_events WHERE contains(url, 'loginkey')
"""

REFERRER_DOMAINS_SQL = """
WITH r AS (
  SELECT referrer,
         CASE WHEN contains(referrer, '://') AND lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) <> ''
              THEN lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) END AS host
  FROM (SELECT DISTINCT referrer FROM visit_events WHERE referrer IS NOT NULL)
), l AS (SELECT referrer, host, string_split(host, '.') AS labels FROM r)
SELECT referrer, host,
       CASE WHEN host IS NULL THEN NULL
            WHEN len(labels) <= 2 THEN host
            WHEN length(labels[-1]) <= 2 AND length(labels[-2]) <= 3 THEN array_to_string(labels[-3:], '.')
            ELSE array_to_string(labels[-2:], '.') END AS base_domain
FROM l
"""


def _ua_version(token: str) -> str:
    rest = f"substr(user_agent, strpos(user_agent, '{token}') + {len(token) + 1})"
    num = f"regexp_extract({rest}, '^([0-9]+(\\.[0-9]+)?)', 1)"
    return f"CASE WHEN {num} = '' THEN NULL ELSE CAST({num} AS DOUBLE) END"


def _classify_sql() -> str:
    from goalpath.functions.agents import BROWSER_RULES, OS_RULES, UNKNOWN_BROWSER, UNKNOWN_OS

    browser = " ".join(f"WHEN contains(user_agent, '{n}') THEN '{name}'" for n, name, _ in BROWSER_RULES)
    version = " ".join(f"WHEN contains(user_agent, '{n}') THEN {_ua_version(tok or name)}" for n, name, tok in BROWSER_RULES)
    os_case = " ".join(f"WHEN contains(user_agent, '{n}') THEN '{name}'" for n, name in OS_RULES)
    return f"""
SELECT user_agent, CASE {browser} ELSE '{UNKNOWN_BROWSER}' END AS browser,
       CASE {version} ELSE NULL END AS version,
       CASE {os_case} ELSE '{UNKNOWN_OS}' END AS os
FROM (SELECT DISTINCT user_agent FROM visit_events)
"""


CLASSIFY_USER_AGENTS_SQL = _classify_sql()

EXIT_RATE_REPORT_SQL = """
WITH g AS (
  SELECT lower(url1) AS url, lower(event1) AS event, sum(num_pairs)::BIGINT AS exits,
         max(num_source)::BIGINT AS num_source
  FROM (SELECT DISTINCT * FROM transitions) WHERE event2 = '"EXIT"' GROUP BY 1, 2
  HAVING max(num_source) > 100
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY exit_rate DESC, url ASC, event ASC)::INTEGER AS position, url, event, exits,
         num_source, exit_rate
  FROM (SELECT *, exits::DOUBLE / (1 + num_source)::DOUBLE AS exit_rate FROM g)
) WHERE position <= 2000
"""

_NEXT = ["css_class", "element", "element_txt", "label", "img_src", "name_attr", "href", "input_type"]
NEXT_EVENTS_REPORT_SQL = f"""
WITH p AS (
  SELECT {_PREP_27} FROM visit_events
  WHERE merchant = 'lumen-supply' AND uid IS NOT NULL AND visit_id IS NOT NULL
),
pairs AS (
  SELECT {", ".join("b." + c for c in _NEXT)}
  FROM p a JOIN p b ON a.uid = b.uid AND a.visit_id = b.visit_id
  WHERE a.name_attr = 'add_to_cart'
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY pairs DESC, {", ".join(c + " ASC NULLS LAST" for c in _NEXT)})::INTEGER
           AS position, {", ".join(_NEXT)}, pairs
  FROM (SELECT {", ".join(_NEXT)}, count(*)::BIGINT AS pairs FROM pairs GROUP BY ALL)
) WHERE position <= 1000
"""

SESSIONIZE_SQL = """
WITH e AS (
  SELECT merchant, uid, log_time, hc, url,
         CASE WHEN lag(log_time) OVER w IS NULL OR log_time - lag(log_time) OVER w > 1800000 THEN 1 ELSE 0 END
           AS is_start
  FROM visit_events WHERE uid IS NOT NULL
  WINDOW w AS (PARTITION BY merchant, uid ORDER BY log_time, hc NULLS LAST, url NULLS LAST)
), v AS (
  SELECT *, sum(is_start) OVER (PARTITION BY merchant, uid ORDER BY log_time, hc NULLS LAST, url NULLS LAST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER AS visit_no
  FROM e
)
SELECT merchant, uid, log_time, url, visit_no,
       first_value(log_time) OVER s AS visit_start,
       first_value(hc) OVER s AS visit_start_hc,
       first_value(url) OVER s AS landing_url
FROM v
WINDOW s AS (PARTITION BY merchant, uid, visit_no ORDER BY log_time, hc NULLS LAST, url NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

_NODE = "'\"' || concat_ws('::', " + ", ".join(
    f"CASE WHEN {f} IS NOT NULL THEN '{f}=' || {f} END"
    for f in ["etype", "element", "element_txt", "css_class", "name_attr"]
) + ") || '\"'"

TRANSITION_GRAPH_CTES = f"""
WITH d AS (SELECT DISTINCT * FROM visit_events WHERE uid IS NOT NULL),
p AS (SELECT merchant, uid, log_time, hc, url, {_NODE} AS event FROM (SELECT {_PREP_27} FROM d)),
s AS (
  SELECT *, CASE WHEN lag(log_time) OVER w IS NULL OR log_time - lag(log_time) OVER w > 1800000 THEN 1 ELSE 0 END
              AS is_start
  FROM p WINDOW w AS (PARTITION BY merchant, uid ORDER BY log_time, hc NULLS LAST, url NULLS LAST, event NULLS LAST)
),
v AS (
  SELECT *, sum(is_start) OVER (PARTITION BY merchant, uid ORDER BY log_time, hc NULLS LAST, url NULLS LAST,
                                event NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM s
),
n AS (
  SELECT merchant, url AS url1, event AS event1,
         coalesce(lead(url) OVER x, '"EXIT"') AS url2,
         CASE WHEN lead(url) OVER x IS NULL AND lead(event) OVER x IS NULL THEN '"EXIT"'
              ELSE lead(event) OVER x END AS event2,
         lead(log_time) OVER x AS nt
  FROM v WINDOW x AS (PARTITION BY merchant, uid, visit_no
                      ORDER BY log_time, hc NULLS LAST, url NULLS LAST, event NULLS LAST)
),
graph AS (
  SELECT merchant, url1, event1, url2, event2, num_pairs,
         sum(num_pairs) OVER (PARTITION BY merchant, url1, event1)::BIGINT AS num_source
  FROM (SELECT merchant, url1, event1, CASE WHEN nt IS NULL THEN '"EXIT"' ELSE url2 END AS url2,
               CASE WHEN nt IS NULL THEN '"EXIT"' ELSE event2 END AS event2, count(*)::BIGINT AS num_pairs
        FROM n GROUP BY ALL)
)
"""

TRANSITION_GRAPH_SQL = TRANSITION_GRAPH_CTES + "SELECT * FROM graph"

EXIT_RATES_FROM_EVENTS_SQL = TRANSITION_GRAPH_CTES + """
, g AS (
  SELECT merchant, lower(url1) AS url, lower(event1) AS event, sum(num_pairs)::BIGINT AS exits,
         max(num_source)::BIGINT AS num_source
  FROM graph WHERE url2 = '"EXIT"' GROUP BY 1, 2, 3 HAVING max(num_source) > 100
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY exit_rate DESC, merchant ASC, url ASC, event ASC)::INTEGER AS position,
         merchant, url, event, exits, num_source, exit_rate
  FROM (SELECT *, exits::DOUBLE / (1 + num_source)::DOUBLE AS exit_rate FROM g)
) WHERE position <= 2000
"""

# ---- features and thresholds, further views ----------------------------------------
ATTRIBUTE_FEATURES_SQL = RUN_CTES + f"""
SELECT uid, feature, converted, sum(cnt)::BIGINT AS n, min(min_hc) AS first_hc
FROM (SELECT uid, converted, cnt, min_hc, unnest(list_filter([{_ATOMIC}], lambda x: x IS NOT NULL)) AS feature
      FROM counts)
GROUP BY uid, feature, converted
"""

SIGNATURE_FEATURES_SQL = RUN_CTES + """
SELECT uid, signature AS feature, converted, sum(cnt)::BIGINT AS n, min(min_hc) AS first_hc
FROM keyed WHERE signature IS NOT NULL GROUP BY uid, signature, converted
"""


def _best_sql() -> str:
    objectives = {"mcc": "abs(mcc)", "precision": "precision", "recall": "recall", "cost": "cost::DOUBLE",
                  "npv": "npv", "f1": "f1", "scaled_mcc": "scaled_mcc"}
    ctes, cols, joins = [], [], []
    for name, value in objectives.items():
        own = "mcc" if name == "mcc" else name
        ctes.append(f"""b_{name} AS (
  SELECT feature, i AS {name}_i, {own} AS {name}_v FROM (
    SELECT feature, i, {own}, row_number() OVER (PARTITION BY feature ORDER BY {value} DESC, i ASC) AS rn
    FROM curves WHERE {value} > 0) WHERE rn = 1)""")
        zero = "0::BIGINT" if name == "cost" else "0.0"
        cols.append(f"b_{name}.{name}_i, coalesce(b_{name}.{name}_v, {zero}) AS {name}")
        joins.append(f"LEFT JOIN b_{name} USING (feature)")
    return RUN_CTES + ", " + ",\n".join(ctes) + f"""
SELECT f.feature, {", ".join(cols)}
FROM (SELECT DISTINCT feature FROM curves) f {" ".join(joins)}
"""


BEST_THRESHOLDS_SQL = _best_sql()

JOURNEY_RANK_SQL = CONVERSION_DRIVERS_SQL.split("\nSELECT t.rank, t.feature, t.i,")[0] + """
SELECT t.rank, t.feature, s.ave_clicks, jr.ave_clicks_rank
FROM top t LEFT JOIN side s USING (feature) LEFT JOIN jr USING (feature)
"""


# ---- views of the driver table ------------------------------------------------------------
_DRIVERS_BODY = CONVERSION_DRIVERS_SQL.split("\nSELECT t.rank, t.feature, t.i,")[0] + """
, drivers AS MATERIALIZED (
  SELECT t.rank, t.feature, t.i, t.tp, t.fp, t.tn, t.fn, t.mcc, t.significance, t.precision, t.recall,
         t.cost, t.npv, t.f1, t.num_users, t.scaled_mcc, t.lift, t.leverage,
         s.num_people_clicked, s.ave_clicks, s.ave_clicks_stdev, s.q25, s.q50, s.q75, jr.ave_clicks_rank
  FROM top t LEFT JOIN side s USING (feature) LEFT JOIN jr USING (feature)
)
"""

_DRIVER_NUMERIC = [
    "rank", "i", "tp", "fp", "tn", "fn", "mcc", "significance", "precision", "recall", "cost", "npv", "f1",
    "num_users", "scaled_mcc", "lift", "leverage", "num_people_clicked", "ave_clicks", "ave_clicks_stdev",
    "q25", "q50", "q75", "ave_clicks_rank",
]
METRIC_RANGES_SQL = _DRIVERS_BODY + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM drivers"
    for c in _DRIVER_NUMERIC
)

FILTER_DRIVERS_SQL = _DRIVERS_BODY + """
SELECT row_number() OVER (ORDER BY scaled_mcc DESC, feature ASC)::INTEGER AS position, rank, feature, mcc,
       num_users, scaled_mcc
FROM drivers
WHERE (mcc BETWEEN -1 AND -0.05 OR mcc BETWEEN 0.05 AND 1) AND num_users >= 10
"""

CORRELATION_BANDS_SQL = _DRIVERS_BODY + """
SELECT rank, feature, mcc,
       CASE WHEN mcc >= 0.5 THEN 'very strong' WHEN mcc >= 0.25 THEN 'strong' WHEN mcc >= 0.1 THEN 'weak'
            WHEN mcc >= 0 THEN 'none' END AS strength,
       (CASE WHEN round(mcc, 2) > 0.5 THEN 5 WHEN round(mcc, 2) > 0.4 THEN 4 WHEN round(mcc, 2) > 0.3 THEN 3
             WHEN round(mcc, 2) > 0.2 THEN 2 WHEN round(mcc, 2) > 0.05 THEN 1 ELSE 0 END)::INTEGER AS heat_class
FROM drivers
"""

COHORT_SUMMARY_STREAM_SQL = RUN_CTES + """
SELECT 'lumen-supply' AS merchant, (SELECT count(*) FROM lab) AS total_users,
       (SELECT count(*) FROM coh) AS users_considered, (SELECT count(*) FROM coh WHERE converted) AS success_users
"""

# ---- loading visit files ------------------------------------------------------------------
_LAYOUT_22 = [
    "uid", "start_time", "ip_address", "user_agent", "referrer", "visit_id", "url", "etype",
    "log_time", "is_conversion", "element", "element_txt", "css_class", "path", "title", "img_src",
    "label", "href", "start_hc", "ref_domain", "landing_url", "name_attr",
]
_LAYOUT_26 = [
    "uid", "start_time", "visit_id", "etype", "url", "is_conversion", "referrer", "ip_address",
    "user_agent", "element", "element_txt", "css_class", "path", "log_time", "title", "ref_domain",
    "img_src", "label", "start_hc", "href", "landing_url", "name_attr", "time_period", "input_type",
    "value_attr", "hc",
]
_NUMERIC = {"start_time": "BIGINT", "log_time": "BIGINT", "visit_id": "INTEGER", "is_conversion": "INTEGER",
            "start_hc": "INTEGER", "hc": "INTEGER"}


def _raw_field(name: str) -> str:
    parts = []
    for width, order in ((22, _LAYOUT_22), (26, _LAYOUT_26)):
        if name in order:
            parts.append(f"WHEN file_layout = {width} THEN f[{order.index(name) + 1}]")
    return "CASE " + " ".join(parts) + " END" if parts else "NULL"


def _load_sql() -> str:
    cols, checks = [], []
    for name in EVENT_COLUMNS:
        if name == "merchant":
            continue
        raw = _raw_field(name)
        if name in _NUMERIC:
            t = _NUMERIC[name]
            checks.append(f"({raw} IS NULL OR {raw} = '\\N' OR (regexp_full_match({raw}, '-?[0-9]+') "
                          f"AND TRY_CAST({raw} AS {t}) IS NOT NULL))")
            cols.append(f"CASE WHEN {raw} = '\\N' THEN NULL ELSE TRY_CAST({raw} AS {t}) END AS {name}")
        else:
            unesc = (f"replace(replace(replace(replace({raw}, '\\\\', chr(57344)), '\\t', chr(9)), '\\n', chr(10)), "
                     f"chr(57344), '\\')")
            cols.append(f"CASE WHEN {raw} = '\\N' THEN NULL ELSE {unesc} END AS {name}")
    return f"""
WITH l AS (SELECT file_name, line_no, any_value(line) AS line FROM visit_file_lines GROUP BY file_name, line_no),
m AS (
  SELECT l.*, split_part(file_name, '/', 2) AS merchant, string_split(line, chr(9)) AS f, mm.file_layout
  FROM l LEFT JOIN merchants mm ON mm.merchant = split_part(l.file_name, '/', 2)
)
SELECT file_name, line_no, merchant, {", ".join(cols)}
FROM m WHERE file_layout IS NOT NULL AND len(f) = file_layout AND {" AND ".join(checks)}
"""


LOAD_VISIT_FILES_SQL = _load_sql()


# ---- feature keys back to events, exemplars, written tables ------------------------------
_FIELD_VALUES = ", ".join(f"{{'field': '{f}', 'value': {f}}}" for f in FEATURE_FIELDS)

MATCH_FEATURES_SQL = RUN_CTES + _DRILL_CTES + f""",
keys AS (SELECT rank, feature FROM top WHERE rank <= 20),
pairs AS (
  SELECT rank, feature, split_part(pair, '=', 1) AS field,
         CASE WHEN split_part(pair, '=', 1) IN ('url', 'path', 'href')
              THEN replace(replace(substr(pair, strpos(pair, '=') + 1), '%23', '#'), '%26', '&')
              ELSE substr(pair, strpos(pair, '=') + 1) END AS value
  FROM (SELECT rank, feature, unnest(string_split(feature, '::')) AS pair FROM keys)
),
npairs AS (SELECT rank, count(DISTINCT field) AS k FROM pairs GROUP BY rank),
evf AS (
  SELECT eid, uid, f.field, f.value
  FROM (SELECT row_number() OVER () AS eid, uid, unnest([{_FIELD_VALUES}]) AS f FROM drill)
  WHERE f.value IS NOT NULL
),
hits AS (
  SELECT p.rank, e.eid, any_value(e.uid) AS uid, count(DISTINCT p.field) AS matched
  FROM pairs p JOIN evf e ON e.field = p.field AND e.value = p.value
  GROUP BY p.rank, e.eid
),
agg AS (
  SELECT h.rank, count(*) AS matching_events, count(DISTINCT h.uid) AS matching_users
  FROM hits h JOIN npairs n USING (rank) WHERE h.matched = n.k GROUP BY h.rank
)
SELECT k.rank, k.feature, coalesce(a.matching_events, 0)::BIGINT AS matching_events,
       coalesce(a.matching_users, 0)::BIGINT AS matching_users
FROM keys k LEFT JOIN agg a USING (rank)
"""

FEATURE_EXEMPLARS_SQL = RUN_CTES + f"""
SELECT feature, uid, url AS pixel_url,
       map_from_entries(list_filter([{", ".join(f"{{'key': '{f}', 'value': {f}}}" for f in FEATURE_FIELDS)}],
                                    lambda x: x.value IS NOT NULL)) AS attrs
FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY uid, signature NULLS LAST) AS rn
  FROM (SELECT *, unnest(ks) AS feature FROM keyed)
) WHERE rn = 1
"""

SAVE_ANALYSIS_SQL = RUN_CTES + _DRILL_CTES + """
SELECT 'jokimops' AS workspace, 'cohort' AS table_name, (SELECT count(*) FROM coh) AS rows
UNION ALL SELECT 'jokimops', 'counts', (SELECT count(*) FROM counts)
UNION ALL SELECT 'jokimops', 'events', (SELECT count(*) FROM seg_events)
"""

EXPORT_REPORT_SQL = RUN_CTES + """
SELECT 'lumen-supply' AS merchant, 'start_hc <= 5' AS segment, 'name_attr = ''place_order''' AS goal,
       (SELECT count(*) FROM lab) AS total_users, (SELECT count(*) FROM coh) AS users_considered,
       (SELECT count(*) FROM coh WHERE converted) AS success_users,
       (SELECT count(*) FROM top) AS drivers,
       (SELECT count(*) FROM curves WHERE feature IN (SELECT feature FROM top)) AS curve_rows
"""


def _per_merchant(ctes: str) -> str:
    """The example run's CTEs for every merchant at once, keyed by merchant."""
    out = ctes.replace(
        "SELECT * FROM visit_events WHERE merchant = 'lumen-supply' AND uid IS NOT NULL",
        "SELECT * FROM visit_events WHERE merchant IN (SELECT merchant FROM merchants) AND uid IS NOT NULL",
    )
    for old, new in [
        ("  SELECT uid,\n         count(*) AS events,", "  SELECT merchant, uid,\n         count(*) AS events,"),
        ("  FROM ev GROUP BY uid\n", "  FROM ev GROUP BY merchant, uid\n"),
        ("  SELECT uid, goal_events > 0 AS converted,", "  SELECT merchant, uid, goal_events > 0 AS converted,"),
        ("FROM ev JOIN coh USING (uid)", "FROM ev JOIN coh USING (merchant, uid)"),
        ("  SELECT uid, converted, is_conversion, hc,", "  SELECT merchant, uid, converted, is_conversion, hc,"),
        ("  SELECT uid, converted, feature, sum(cnt)::BIGINT AS n, min(min_hc) AS first_hc\n"
         "  FROM (SELECT uid, converted, cnt, min_hc, unnest(ks) AS feature FROM keyed)\n"
         "  GROUP BY uid, converted, feature",
         "  SELECT merchant, uid, converted, feature, sum(cnt)::BIGINT AS n, min(min_hc) AS first_hc\n"
         "  FROM (SELECT merchant, uid, converted, cnt, min_hc, unnest(ks) AS feature FROM keyed)\n"
         "  GROUP BY merchant, uid, converted, feature"),
        ("  SELECT uid, converted, ", "  SELECT merchant, uid, converted, "),
        ("  SELECT count(*) FILTER (WHERE converted) AS converters_total,",
         "  SELECT merchant, count(*) FILTER (WHERE converted) AS converters_total,"),
        ("  FROM coh\n),\nsupport", "  FROM coh GROUP BY merchant\n),\nsupport"),
        ("  SELECT feature,\n         count(*) FILTER (WHERE converted) AS converters_with,",
         "  SELECT merchant, feature,\n         count(*) FILTER (WHERE converted) AS converters_with,"),
        ("  FROM ftab, totals GROUP BY feature", "  FROM ftab JOIN totals USING (merchant) GROUP BY merchant, feature"),
        ("  SELECT f.feature, f.n,", "  SELECT f.merchant, f.feature, f.n,"),
        ("  FROM ftab f JOIN support s USING (feature) GROUP BY f.feature, f.n",
         "  FROM ftab f JOIN support s USING (merchant, feature) GROUP BY f.merchant, f.feature, f.n"),
        ("  SELECT feature, 0, converters_total", "  SELECT merchant, feature, 0, converters_total"),
        ("bounds AS (SELECT feature, min(n) AS lo, max(n) AS hi FROM hist GROUP BY feature)",
         "bounds AS (SELECT merchant, feature, min(n) AS lo, max(n) AS hi FROM hist GROUP BY merchant, feature)"),
        ("  SELECT b.feature, g.i,", "  SELECT b.merchant, b.feature, g.i,"),
        ("FROM hist h WHERE h.feature = b.feature AND h.n >= g.i)::BIGINT AS tp",
         "FROM hist h WHERE h.merchant = b.merchant AND h.feature = b.feature AND h.n >= g.i)::BIGINT AS tp"),
        ("FROM hist h WHERE h.feature = b.feature AND h.n >= g.i)::BIGINT AS fp",
         "FROM hist h WHERE h.merchant = b.merchant AND h.feature = b.feature AND h.n >= g.i)::BIGINT AS fp"),
        ("  SELECT c.feature, c.i::BIGINT AS i,", "  SELECT c.merchant, c.feature, c.i::BIGINT AS i,"),
        ("  FROM confusion c JOIN support s USING (feature)", "  FROM confusion c JOIN support s USING (merchant, feature)"),
        ("  SELECT feature, i, tp, fp, tn, fn,\n    (tp::DOUBLE", "  SELECT merchant, feature, i, tp, fp, tn, fn,\n    (tp::DOUBLE"),
        ("  SELECT feature, i, tp, fp, tn, fn, mcc, mcc * mcc * nn AS significance,",
         "  SELECT merchant, feature, i, tp, fp, tn, fn, mcc, mcc * mcc * nn AS significance,"),
        ("sig AS (SELECT feature FROM curves GROUP BY feature HAVING max(significance) >= 2.5)",
         "sig AS (SELECT merchant, feature FROM curves GROUP BY merchant, feature HAVING max(significance) >= 2.5)"),
        ("row_number() OVER (PARTITION BY feature ORDER BY abs(mcc) DESC, i ASC) AS rn",
         "row_number() OVER (PARTITION BY merchant, feature ORDER BY abs(mcc) DESC, i ASC) AS rn"),
    ]:
        assert old in out, old
        out = out.replace(old, new)
    top_old = out[out.index("top AS ("):]
    top_new = """top AS (
  SELECT * FROM (
    SELECT row_number() OVER (PARTITION BY merchant ORDER BY abs(mcc) DESC, feature ASC)::INTEGER AS rank, w.*
    FROM mcc_win w JOIN sig USING (merchant, feature)
  ) WHERE rank <= 500
)
"""
    return out.replace(top_old, top_new)


DRIVERS_PER_MERCHANT_SQL = _per_merchant(RUN_CTES) + """
SELECT merchant, rank, feature, i, tp, fp, tn, fn, mcc, significance, scaled_mcc FROM top
"""


# ---- pixel hits and display times ------------------------------------------------------------
def _q(key: str) -> str:
    """Raw value of the first ``key=`` piece of the query (NULL when absent)."""
    first = f"list_filter(string_split(query, '&'), lambda p: split_part(p, '=', 1) = '{key}')[1]"
    return f"CASE WHEN strpos({first}, '=') > 0 THEN substr({first}, strpos({first}, '=') + 1) END"


def _dq(key: str) -> str:
    """Decoded value; NULL for a malformed escape (a ``%`` not followed by two hex digits)."""
    raw = _q(key)
    bad = f"regexp_matches({raw}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')"
    return f"CASE WHEN {bad} THEN NULL ELSE TRY(url_decode({raw})) END"


_PIXEL_TEXT = ["url", "title", "element", "element_txt", "path", "href", "img_src", "label", "input_type",
               "value_attr", "order_id", "can_url"]

DECODE_PIXEL_HITS_SQL = f"""
WITH h AS (
  SELECT hit_id, any_value(log_time) AS log_time, any_value(ip_address) AS ip_address,
         any_value(user_agent) AS user_agent, any_value(query) AS query
  FROM pixel_hits GROUP BY hit_id
),
d AS (
  SELECT hit_id, log_time, ip_address, user_agent, query, {_dq("acct_id")} AS acct_id, {_dq("cookie")} AS cookie,
         {_dq("type")} AS etype, {_dq("ref")} AS referrer, {_dq("cssclass")} AS css_class, {_dq("name")} AS name_attr,
         {", ".join(f"{_dq(k)} AS {k}" for k in _PIXEL_TEXT)},
         TRY_CAST({_dq("is_conversion")} AS INTEGER) AS is_conversion,
         TRY_CAST({_dq("basket_value")} AS DOUBLE) AS basket_value,
         TRY_CAST({_dq("tzo")} AS INTEGER) AS tzo,
         TRY_CAST({_dq("time")} AS BIGINT) AS elapsed_ms,
         {_dq("rc")} = '1' AS has_canonical
  FROM h
)
SELECT hit_id, log_time, ip_address, user_agent, m.merchant,
       CASE WHEN starts_with(split_part(cookie, ':', 1), 'uid=') AND length(split_part(cookie, ':', 1)) > 4
            THEN substr(split_part(cookie, ':', 1), 5) END AS uid,
       etype, url, referrer, title, element, element_txt, css_class, path, href, img_src, label, name_attr,
       input_type, value_attr, is_conversion, order_id, basket_value, tzo, elapsed_ms, can_url, has_canonical,
       ends_with(query, '&tr=1') OR coalesce(ends_with(url, '~~'), false) AS truncated
FROM d LEFT JOIN merchants m ON m.acct_id = d.acct_id
"""

_COOKIE_CTES = f"""
WITH c AS (
  SELECT hit_id, cookie FROM (
    SELECT hit_id, {_dq("cookie")} AS cookie FROM (SELECT hit_id, any_value(query) AS query FROM pixel_hits GROUP BY hit_id)
  ) WHERE cookie IS NOT NULL AND cookie <> ''
),
e AS (
  SELECT hit_id, list_transform(list_filter(string_split(cookie, ':'), lambda x: x <> ''),
         lambda x: {{'k': split_part(x, '=', 1), 'v': CASE WHEN strpos(x, '=') > 0 THEN substr(x, strpos(x, '=') + 1) END}})
         AS entries
  FROM c
),
cookies AS (
  SELECT hit_id,
         list_filter(entries, lambda x: x.k = 'uid')[1].v AS uid,
         list_transform(list_filter(entries, lambda x: x.k = '_uid'), lambda x: x.v) AS legacy_uids,
         list_filter(entries, lambda x: x.k = 'v')[1].v AS version,
         TRY_CAST(list_filter(entries, lambda x: x.k = 'ts')[1].v AS BIGINT) AS first_seen_ms,
         TRY_CAST(list_filter(entries, lambda x: x.k = 'hc')[1].v AS INTEGER) AS cookie_hc
  FROM e
)
"""

DECODE_VISITOR_COOKIES_SQL = _COOKIE_CTES + "SELECT * FROM cookies"

LEGACY_UID_LINKS_SQL = _COOKIE_CTES + f""",
hits AS ({DECODE_PIXEL_HITS_SQL})
SELECT h.merchant, l.legacy_uid, c.uid, min(h.log_time) AS first_log_time, count(DISTINCT h.hit_id) AS hits
FROM cookies c, unnest(c.legacy_uids) AS l(legacy_uid), hits h
WHERE h.hit_id = c.hit_id AND l.legacy_uid IS NOT NULL AND l.legacy_uid <> '' AND c.uid IS NOT NULL AND c.uid <> ''
GROUP BY ALL
"""

CONVERSION_ORDERS_SQL = f"""
WITH d AS ({DECODE_PIXEL_HITS_SQL}),
o AS (SELECT * FROM d WHERE is_conversion = 1 AND order_id IS NOT NULL AND order_id <> '')
SELECT merchant, order_id,
       arg_min(uid, (log_time, hit_id)) AS uid,
       arg_min(basket_value, (log_time, hit_id)) AS basket_value,
       min(log_time) AS first_log_time,
       count(DISTINCT hit_id) AS hits, count(DISTINCT basket_value) AS "values"
FROM o GROUP BY merchant, order_id
"""

FORMAT_EVENT_TIMES_SQL = """
SELECT log_time, strftime(timezone('America/Chicago', make_timestamptz(log_time * 1000)), '%Y-%m-%d %H:%M:%S') AS shown
FROM (SELECT DISTINCT log_time FROM visit_events)
"""


NEXT_EVENTS_AFTER_ANCHOR_SQL = NEXT_EVENTS_REPORT_SQL.replace(
    "WHERE a.name_attr = 'add_to_cart'", "WHERE a.name_attr = 'add_to_cart' AND b.log_time > a.log_time"
)
