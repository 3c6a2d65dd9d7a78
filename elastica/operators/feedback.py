"""Overrides, actual demand and the loop back into training data.

Matching is by recommendation id (an equi-join) and by the time span in
which a recommendation was the active one for its series (the next issue of
the same series ends it). Logs are append-only; "latest wins" is applied
when reading, with a window or a ``max`` over a struct per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from elastica.config import CONFIDENCE_PRESETS
from elastica.operators.cleaning import SALES_COLUMNS


def active_recommendations(log: DataFrame) -> DataFrame:
    """The recommendation in force per series and priced day; reruns supersede earlier issues."""
    key = ["series_id", "price_date"]
    w = Window.partitionBy(*key).orderBy(F.col("issued_at").desc(), F.col("recommendation_id").desc())
    staged = log.withColumn("_rank", F.row_number().over(w)).withColumn(
        "superseded", F.count(F.lit(1)).over(Window.partitionBy(*key)) - 1
    )
    return staged.filter(F.col("_rank") == 1).drop("_rank")


def active_spans(log: DataFrame) -> DataFrame:
    """Each recommendation with the end of its active span (the next issue of its series)."""
    w = Window.partitionBy("series_id").orderBy("issued_at", "recommendation_id")
    return log.withColumn("active_until", F.lead("issued_at").over(w))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One request per ``request_id``: the earliest received copy (repeats and retries count once).

    Copies received at the same instant are ordered by submission time, then
    recommendation id, then a copy that carries a price (and notes, reviewer)
    before one that does not, so the choice never depends on row order. The
    ``min`` over a struct is combined map-side before the shuffle.
    """
    ordered = F.struct(
        "received_at",
        "submitted_at",
        "recommendation_id",
        F.col("human_price").isNull().alias("_no_price"),
        "human_price",
        F.col("notes").isNull().alias("_no_notes"),
        "notes",
        F.col("reviewer_name").isNull().alias("_no_reviewer"),
        "reviewer_name",
    )
    first = requests.groupBy("request_id").agg(F.min(ordered).alias("r"))
    return first.select(
        "request_id",
        *[F.col(f"r.{c}").alias(c) for c in
          ("received_at", "submitted_at", "recommendation_id", "human_price", "notes", "reviewer_name")],
    )


OVERRIDE_COLUMNS = [
    "override_id",
    "request_id",
    "recommendation_id",
    "human_price",
    "original_price",
    "price_difference",
    "submitted_at",
    "notes",
    "reviewer_name",
    "status",
    "reason",
]


def match_overrides(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Judge deduplicated requests against the recommendation log.

    Accepted (``OVERRIDDEN``) when the id equals a recommendation exactly, the
    request was submitted while it was active, and the price is positive.
    Otherwise ``REJECTED`` with ``unknown_recommendation`` or ``bad_price``,
    checked in that order.
    """
    spans = active_spans(log).select(
        "recommendation_id",
        F.col("series_id").alias("_series"),
        F.col("issued_at").alias("_issued"),
        F.col("active_until").alias("_until"),
        F.col("optimal_price").alias("_optimal"),
        F.col("forecasted_demand").alias("_forecast"),
        F.col("confidence_score").alias("_confidence"),
        F.col("anomaly_detected").alias("_anomaly"),
    )
    joined = requests.join(spans, "recommendation_id", "left")
    in_span = (
        F.col("_issued").isNotNull()
        & (F.col("submitted_at") >= F.col("_issued"))
        & (F.col("_until").isNull() | (F.col("submitted_at") < F.col("_until")))
    )
    matched = joined.withColumn("_matched", F.coalesce(in_span, F.lit(False)))
    good_price = F.coalesce(F.col("human_price") > 0, F.lit(False))
    status = F.when(F.col("_matched") & good_price, F.lit("OVERRIDDEN")).otherwise(F.lit("REJECTED"))
    reason = F.when(~F.col("_matched"), F.lit("unknown_recommendation")).when(~good_price, F.lit("bad_price"))
    return matched.select(
        F.concat(F.lit("ovr-"), F.col("request_id")).alias("override_id"),
        "request_id",
        "recommendation_id",
        "human_price",
        F.when(F.col("_matched"), F.col("_optimal")).alias("original_price"),
        F.when(status == "OVERRIDDEN", F.col("human_price") - F.col("_optimal")).alias("price_difference"),
        "submitted_at",
        "notes",
        "reviewer_name",
        status.alias("status"),
        reason.alias("reason"),
        F.when(F.col("_matched"), F.col("_series")).alias("series_id"),
        F.when(F.col("_matched"), F.col("_forecast")).alias("forecasted_demand"),
        F.when(F.col("_matched"), F.col("_confidence")).alias("confidence_score"),
        F.when(F.col("_matched"), F.col("_anomaly")).alias("anomaly_detected"),
    )


def apply_overrides(requests: DataFrame, log: DataFrame) -> DataFrame:
    """One judged row per request id, accepted or rejected with a reason."""
    return match_overrides(dedupe_requests(requests), log)


FEEDBACK_RECORD_COLUMNS = [
    "override_id",
    "recommendation_id",
    "series_id",
    "logged_at",
    "date",
    "original_price",
    "final_price",
    "forecasted_demand",
    "actual_demand",
    "confidence_score",
    "anomaly_detected",
    "human_override",
    "reviewer_name",
    "notes",
]


def feedback_records(judged: DataFrame) -> DataFrame:
    """Feedback rows of accepted overrides, dated the day after the override, no actual demand yet."""
    ok = judged.filter(F.col("status") == "OVERRIDDEN")
    return ok.select(
        "override_id",
        "recommendation_id",
        "series_id",
        F.col("submitted_at").alias("logged_at"),
        F.date_add(F.to_date("submitted_at"), 1).alias("date"),
        "original_price",
        F.col("human_price").alias("final_price"),
        "forecasted_demand",
        F.lit(None).cast("double").alias("actual_demand"),
        "confidence_score",
        "anomaly_detected",
        F.lit(True).alias("human_override"),
        "reviewer_name",
        "notes",
    )


def overrides_for_run(judged: DataFrame, log: DataFrame, decisions: DataFrame) -> DataFrame:
    """The latest accepted human price of each series, for the day and series a run has priced.

    An override of an earlier day's recommendation says nothing about this run,
    and a series whose pricing failed has no price to override.
    """
    priced = decisions.filter(F.col("status") == "completed").select("series_id", F.col("date").alias("price_date"))
    days = log.select("recommendation_id", "price_date")
    accepted = judged.filter(F.col("status") == "OVERRIDDEN").select("recommendation_id", "series_id", "human_price", "submitted_at", "request_id")
    current = accepted.join(days, "recommendation_id").join(priced, ["series_id", "price_date"])
    return current.groupBy("series_id").agg(F.max_by("human_price", F.struct("submitted_at", "request_id")).alias("human_price"))


def latest_override(judged: DataFrame) -> DataFrame:
    """``recommendation_id, human_price``: the accepted override of each recommendation that was submitted last."""
    accepted = judged.filter(F.col("status") == "OVERRIDDEN")
    return accepted.groupBy("recommendation_id").agg(F.max_by("human_price", F.struct("submitted_at", "request_id")).alias("human_price"))


def override_impact(judged: DataFrame, actuals: DataFrame, posterior: DataFrame) -> DataFrame:
    """Revenue of each human price, and what the recommended price would have earned that day.

    Demand at the recommended price follows from the observed demand and the
    series' price slope; without a slope that revenue is null.
    """
    slopes = posterior.select("series_id", F.col("elasticity_mean").alias("_slope"))
    observed = actuals.filter("valid").select(
        "recommendation_id", "series_id", F.col("optimal_price").alias("recommended_price"), "actual_demand"
    )
    rows = latest_override(judged).join(observed, "recommendation_id").join(slopes, "series_id", "left")
    shifted = F.col("actual_demand") + F.col("_slope") * (F.col("recommended_price") - F.col("human_price"))
    return rows.select(
        "recommendation_id",
        "series_id",
        "human_price",
        "recommended_price",
        "actual_demand",
        (F.col("human_price") * F.col("actual_demand")).alias("human_revenue"),
        F.when(shifted.isNotNull(), F.col("recommended_price") * F.greatest(shifted, F.lit(0.0))).alias("recommended_revenue"),
    )


def price_in_force(sales_price: DataFrame, log: DataFrame, judged: DataFrame) -> DataFrame:
    """``series_id, date, current_price, price_source``: the price that holds now and the next day to price.

    ``sales_price`` has the latest sales price and its day (``last_date``). A
    recommendation for a later day replaces it, and the last accepted override
    of that recommendation replaces the recommended price.
    """
    published = active_recommendations(log).filter(F.col("optimal_price") > 0)
    ahead = published.join(sales_price.select("series_id", "last_date"), "series_id").filter(F.col("price_date") > F.col("last_date"))
    newest = ahead.groupBy("series_id").agg(F.max(F.struct("price_date", "recommendation_id", "optimal_price")).alias("_r"))
    newest = newest.select("series_id", "_r.*").join(latest_override(judged), "recommendation_id", "left")
    source = F.when(F.col("human_price").isNotNull(), "override").when(F.col("optimal_price").isNotNull(), "recommendation")
    return sales_price.join(newest, "series_id", "left").select(
        "series_id",
        F.date_add(F.coalesce("price_date", "last_date"), 1).alias("date"),
        F.coalesce("human_price", "optimal_price", "current_price").alias("current_price"),
        F.coalesce(source, F.lit("sales")).alias("price_source"),
    )


def recent_feedback(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest records (ties: greater line number), returned oldest first with a rank."""
    if n < 0:
        raise ValueError("n must not be negative")
    if n == 0:
        return records.limit(0).select(
            "line_no", F.lit(1).alias("rank"), "logged_at", "date", "final_price", "reviewer_name"
        )
    top = records.orderBy(F.col("logged_at").desc_nulls_last(), F.col("line_no").desc()).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col("logged_at").asc_nulls_first(), F.col("line_no").asc())
    return top.select(
        "line_no", F.row_number().over(w).alias("rank"), "logged_at", "date", "final_price", "reviewer_name"
    )


def attach_actuals(reports: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest report per known recommendation id, and the reports whose id is unknown."""
    ids = log.select("recommendation_id", "series_id", "price_date", "forecasted_demand", "optimal_price")
    latest = reports.groupBy("recommendation_id").agg(
        F.max(F.struct("reported_at", "actual_demand")).alias("r")
    )
    matched = latest.join(ids, "recommendation_id").select(
        "recommendation_id",
        "series_id",
        "price_date",
        "forecasted_demand",
        "optimal_price",
        F.col("r.actual_demand").alias("actual_demand"),
        F.col("r.reported_at").alias("reported_at"),
        (F.col("r.actual_demand").isNotNull() & (F.col("r.actual_demand") >= 0)).alias("valid"),
    )
    unknown = reports.join(ids.select("recommendation_id"), "recommendation_id", "left_anti")
    return matched, unknown


def policy_replay(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Review load and forecast quality that each approval preset would have given on the log.

    Each preset is replayed with and without sending every anomaly to a person.
    Always one row per preset and choice, also over an empty log.
    """
    choices = [(name, flag, high) for name, (high, _) in CONFIDENCE_PRESETS.items() for flag in (False, True)]
    presets = log.sparkSession.createDataFrame(choices, "preset string, review_anomalies boolean, _high double")
    literal = F.array(*[F.struct(F.lit(p).alias("preset"), F.lit(r).alias("review_anomalies"), F.lit(h).alias("high")) for p, r, h in choices])
    actuals = attach_actuals(reports, log)[0].filter("valid").select("recommendation_id", "actual_demand")
    rows = active_recommendations(log).join(actuals, "recommendation_id", "left").select("*", F.explode(literal).alias("_c"))
    failed = (F.col("forecasted_demand") == 0) & (F.col("demand_lower") == 0) & (F.col("demand_upper") == 0)
    calm = ~F.col("_c.review_anomalies") | ~F.coalesce(F.col("anomaly_detected"), F.lit(True))
    approved = F.coalesce((F.col("confidence_score") >= F.col("_c.high")) & ~failed & calm, F.lit(False))
    seen = F.col("_approved") & F.col("actual_demand").isNotNull()
    hit = F.col("actual_demand").between(F.col("demand_lower"), F.col("demand_upper"))
    replayed = rows.withColumn("_approved", approved).groupBy("_c.preset", "_c.review_anomalies").agg(
        F.count_if("_approved").alias("approved"),
        F.count_if(~F.col("_approved")).alias("reviewed"),
        F.count_if(F.col("_approved") & F.col("anomaly_detected")).alias("approved_anomalies"),
        F.count_if(seen).alias("n_actuals"),
        F.avg(F.when(seen, F.coalesce(hit, F.lit(False)).cast("double"))).alias("hit_rate"),
        F.avg(F.when(seen, F.abs(F.col("actual_demand") - F.col("forecasted_demand")))).alias("mae"),
    )
    counts = ["approved", "reviewed", "approved_anomalies", "n_actuals"]
    return presets.drop("_high").join(replayed, ["preset", "review_anomalies"], "left").fillna(0, counts)


def training_rows(records: DataFrame, policies: DataFrame) -> DataFrame:
    """Sales rows built from feedback with observed demand, latest record per series-day.

    Price is the final price, quantity the whole units of demand, weather a
    dry, sunny 70 °F placeholder, ``loaded_at`` the feedback time.
    """
    usable = records.filter(
        F.col("series_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("actual_demand").isNotNull()
        & (F.col("actual_demand") >= 0)
    )
    latest = usable.groupBy("series_id", "date").agg(
        F.max(F.struct("logged_at", "line_no", "final_price", "actual_demand")).alias("r")
    )
    qty = F.floor(F.col("r.actual_demand")).cast("long")
    dow = F.weekday("date")
    rows = latest.join(policies.select("series_id", "store_id", "product_code"), "series_id", "left").select(
        "series_id",
        "store_id",
        "product_code",
        "date",
        F.col("r.final_price").alias("price"),
        qty.alias("quantity_sold"),
        (F.col("r.final_price") * qty).alias("revenue"),
        F.lit(False).alias("is_raining"),
        F.lit(True).alias("is_sunny"),
        F.lit(70.0).alias("temperature"),
        dow.cast("long").alias("day_of_week"),
        (dow >= 5).alias("is_weekend"),
        F.month("date").cast("long").alias("month"),
        F.year("date").cast("long").alias("year"),
        F.col("r.logged_at").alias("loaded_at"),
    )
    return rows.select(*SALES_COLUMNS)


def extend_training(records: DataFrame, clean: DataFrame, policies: DataFrame) -> DataFrame:
    """Feedback rows for series-days the clean history lacks (so appending twice adds nothing)."""
    new = training_rows(records, policies)
    return new.join(clean.select("series_id", "date"), ["series_id", "date"], "left_anti")


def review_queue(log: DataFrame, judged: DataFrame) -> DataFrame:
    """Active recommendations needing review that have no accepted override yet."""
    active = active_recommendations(log).filter(F.col("requires_review"))
    done = judged.filter(F.col("status") == "OVERRIDDEN").select("recommendation_id").distinct()
    waiting = active.join(done, "recommendation_id", "left_anti")
    w = Window.partitionBy("series_id").orderBy("issued_at", "recommendation_id")
    return waiting.select(
        "recommendation_id",
        "series_id",
        "price_date",
        "optimal_price",
        "confidence_level",
        F.row_number().over(w).alias("waiting_rank"),
    )


def reviewer_key(name: F.Column) -> F.Column:
    """Reviewer name folded for grouping: no-break spaces as spaces, runs of space collapsed, trimmed, lower case."""
    spaced = F.regexp_replace(F.regexp_replace(name, "\u00a0", " "), "\\s+", " ")
    return F.lower(F.trim(spaced))


def reviewer_stats(judged: DataFrame) -> DataFrame:
    """Per reviewer: accepted overrides, mean price change against the recommendation, share above it.

    Names are folded with :func:`reviewer_key`; requests without a reviewer
    form their own group with a null name. The aggregation is combined
    map-side, so a reviewer who writes a large share of the requests is one
    partial row per task before the shuffle.
    """
    accepted = judged.filter(F.col("status") == "OVERRIDDEN")
    return accepted.groupBy(reviewer_key(F.col("reviewer_name")).alias("reviewer")).agg(
        F.count(F.lit(1)).alias("n_overrides"),
        F.avg("price_difference").alias("mean_price_difference"),
        F.avg(F.col("price_difference") / F.col("original_price")).alias("mean_change_pct"),
        F.avg((F.col("price_difference") > 0).cast("double")).alias("share_above"),
    )


def recommendation_accuracy(actuals: DataFrame, log: DataFrame, judged: DataFrame) -> DataFrame:
    """Per series: error and interval hit rate of published forecasts, and overridden count."""
    rec = log.select("recommendation_id", "demand_lower", "demand_upper")
    over = judged.filter(F.col("status") == "OVERRIDDEN").select("recommendation_id").distinct().withColumn(
        "_over", F.lit(1)
    )
    rows = (
        actuals.filter(F.col("valid"))
        .join(rec, "recommendation_id")
        .filter(~((F.col("forecasted_demand") == 0) & (F.col("demand_lower") == 0) & (F.col("demand_upper") == 0)))
        .join(over, "recommendation_id", "left")
    )
    hit = (F.col("actual_demand") >= F.col("demand_lower")) & (F.col("actual_demand") <= F.col("demand_upper"))
    return rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("actual_demand") - F.col("forecasted_demand"))).alias("mae"),
        F.avg(hit.cast("double")).alias("hit_rate"),
        F.count("_over").alias("overridden"),
    )


# Reference SQL (DuckDB) of the log queries.
ACTIVE_RECOMMENDATIONS_SQL = """
SELECT recommendation_id, series_id, price_date, issued_at, optimal_price, confidence_level,
       requires_review, superseded FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, price_date
                               ORDER BY issued_at DESC, recommendation_id DESC) AS rk_,
         count(*) OVER (PARTITION BY series_id, price_date) - 1 AS superseded
  FROM recommendation_log) WHERE rk_ = 1
"""

_OVERRIDES_CTE = """
req AS (
  SELECT * EXCLUDE (rk_) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY received_at, submitted_at, recommendation_id,
                                          human_price IS NULL, human_price, notes IS NULL, notes,
                                          reviewer_name IS NULL, reviewer_name) AS rk_
    FROM override_requests) WHERE rk_ = 1),
spans AS (
  SELECT *, lead(issued_at) OVER (PARTITION BY series_id ORDER BY issued_at, recommendation_id) AS until_
  FROM recommendation_log),
judged AS (
  SELECT 'ovr-' || r.request_id AS override_id, r.request_id, r.recommendation_id, r.human_price,
         CASE WHEN s.recommendation_id IS NOT NULL THEN s.optimal_price END AS original_price,
         CASE WHEN s.recommendation_id IS NOT NULL AND r.human_price > 0
              THEN r.human_price - s.optimal_price END AS price_difference,
         r.submitted_at, r.notes, r.reviewer_name,
         CASE WHEN s.recommendation_id IS NOT NULL AND r.human_price > 0 THEN 'OVERRIDDEN' ELSE 'REJECTED' END AS status,
         CASE WHEN s.recommendation_id IS NULL THEN 'unknown_recommendation'
              WHEN r.human_price IS NULL OR r.human_price <= 0 THEN 'bad_price' END AS reason,
         s.series_id, s.forecasted_demand, s.confidence_score, s.anomaly_detected
  FROM req r LEFT JOIN spans s
    ON r.recommendation_id = s.recommendation_id AND r.submitted_at >= s.issued_at
   AND (s.until_ IS NULL OR r.submitted_at < s.until_))
"""

APPLY_OVERRIDES_SQL = (
    "WITH"
    + _OVERRIDES_CTE
    + "SELECT override_id, request_id, recommendation_id, human_price, original_price, price_difference, "
    "submitted_at, notes, reviewer_name, status, reason FROM judged"
)

FEEDBACK_RECORDS_SQL = (
    "WITH"
    + _OVERRIDES_CTE
    + """
SELECT override_id, recommendation_id, series_id, submitted_at AS logged_at,
       CAST(CAST(submitted_at AS DATE) + 1 AS DATE) AS date, original_price, human_price AS final_price,
       forecasted_demand, CAST(NULL AS DOUBLE) AS actual_demand, confidence_score, anomaly_detected,
       true AS human_override, reviewer_name, notes
FROM judged WHERE status = 'OVERRIDDEN'
"""
)

REVIEW_QUEUE_SQL = (
    "WITH"
    + _OVERRIDES_CTE
    + """,
act AS ("""
    + ACTIVE_RECOMMENDATIONS_SQL
    + """)
SELECT recommendation_id, series_id, price_date, optimal_price, confidence_level,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY issued_at, recommendation_id) AS INTEGER) AS waiting_rank
FROM act
WHERE requires_review
  AND recommendation_id NOT IN (SELECT recommendation_id FROM judged WHERE status = 'OVERRIDDEN')
"""
)

_ACTUALS_CTE = """
lat AS (
  SELECT recommendation_id, actual_demand, reported_at FROM (
    SELECT *, row_number() OVER (PARTITION BY recommendation_id
                                 ORDER BY reported_at DESC, actual_demand DESC NULLS LAST) AS rk_
    FROM actual_reports) WHERE rk_ = 1),
att AS (
  SELECT l.recommendation_id, g.series_id, g.price_date, g.forecasted_demand, g.optimal_price,
         l.actual_demand, l.reported_at,
         coalesce(l.actual_demand IS NOT NULL AND l.actual_demand >= 0, false) AS valid
  FROM lat l JOIN recommendation_log g ON l.recommendation_id = g.recommendation_id)
"""

ATTACH_ACTUALS_SQL = "WITH" + _ACTUALS_CTE + "SELECT * FROM att"

RECOMMENDATION_ACCURACY_SQL = (
    "WITH"
    + _OVERRIDES_CTE
    + ","
    + _ACTUALS_CTE
    + """
SELECT a.series_id, count(*) AS n, avg(abs(a.actual_demand - a.forecasted_demand)) AS mae,
       avg(CASE WHEN a.actual_demand BETWEEN g.demand_lower AND g.demand_upper THEN 1.0 ELSE 0.0 END) AS hit_rate,
       count_if(a.recommendation_id IN (SELECT recommendation_id FROM judged WHERE status = 'OVERRIDDEN')) AS overridden
FROM att a JOIN recommendation_log g ON a.recommendation_id = g.recommendation_id
WHERE a.valid AND NOT (a.forecasted_demand = 0 AND g.demand_lower = 0 AND g.demand_upper = 0)
GROUP BY a.series_id
"""
)

REVIEWER_STATS_SQL = (
    "WITH"
    + _OVERRIDES_CTE
    + """
SELECT lower(trim(regexp_replace(replace(reviewer_name, chr(160), ' '), '\\s+', ' ', 'g'))) AS reviewer,
       count(*) AS n_overrides, avg(price_difference) AS mean_price_difference,
       avg(price_difference / original_price) AS mean_change_pct,
       avg(CASE WHEN price_difference > 0 THEN 1.0 ELSE 0.0 END) AS share_above
FROM judged WHERE status = 'OVERRIDDEN'
GROUP BY 1
"""
)

POLICY_REPLAY_SQL = (
    "WITH"
    + _ACTUALS_CTE
    + """,
active AS (
  SELECT * FROM recommendation_log
  QUALIFY row_number() OVER (PARTITION BY series_id, price_date ORDER BY issued_at DESC, recommendation_id DESC) = 1),
choices AS (
  SELECT * FROM (VALUES ('conservative', 0.95), ('balanced', 0.9), ('aggressive', 0.8)) p(preset, high),
                (VALUES (false), (true)) r(review_anomalies)),
judged AS (
  SELECT c.preset, c.review_anomalies, a.*, t.actual_demand,
         a.confidence_score >= c.high AND NOT (a.forecasted_demand = 0 AND a.demand_lower = 0 AND a.demand_upper = 0)
         AND (NOT c.review_anomalies OR NOT a.anomaly_detected) AS ok
  FROM choices c CROSS JOIN active a LEFT JOIN (SELECT * FROM att WHERE valid) t USING (recommendation_id))
SELECT preset, review_anomalies, count_if(ok) AS approved, count_if(ok IS NOT TRUE) AS reviewed,
       count_if(ok AND anomaly_detected) AS approved_anomalies, count(actual_demand) FILTER (ok) AS n_actuals,
       avg(CASE WHEN actual_demand BETWEEN demand_lower AND demand_upper THEN 1.0 ELSE 0.0 END)
         FILTER (ok AND actual_demand IS NOT NULL) AS hit_rate,
       avg(abs(actual_demand - forecasted_demand)) FILTER (ok) AS mae
FROM judged GROUP BY preset, review_anomalies
"""
)
