"""What the sales history showed when a recommendation was issued.

Sales arrive late and are restated, so the history that a price was based on
differs from the history of today. Every load of a series-day holds from the
moment it was loaded until the next load of that day. A recommendation sees
the loads that held when it was issued.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from elastica.session import ship_library

#: An instant after every other one, in microseconds.
FOREVER = 2**63 - 1

_FOUND = "recommendation_id string, series_id string, current_price double, known_day int, known_price double, age_days int, changed_days long"


def load_spans(raw: DataFrame) -> DataFrame:
    """Every load of a series-day with the instants (microseconds) from and until which it held.

    Of loads at one instant the one with the greater quantity, then the greater
    price holds; the others hold for no time. ``holds`` marks the load that holds today.
    """
    w = Window.partitionBy("series_id").orderBy("date", "loaded_at", "quantity_sold", "price")
    following = F.when(F.lead("date").over(w) == F.col("date"), F.lead(F.unix_micros("loaded_at")).over(w))
    usable = F.coalesce((F.col("price") > 0) & (F.col("quantity_sold") >= 0), F.lit(False))
    return raw.select(
        "series_id",
        F.unix_date("date").alias("day"),
        F.unix_micros("loaded_at").alias("since"),
        F.coalesce(following, F.lit(FOREVER)).alias("until"),
        following.isNull().alias("holds"),
        "price",
        usable.alias("usable"),
    )


def _look_back(recommendations: pd.DataFrame, loads: pd.DataFrame) -> pd.DataFrame:
    """Audit the recommendations of one series, which has a few loads for each of its days."""
    loads = loads[loads["usable"]].sort_values("day", kind="stable")
    day, since, price = loads["day"].to_numpy(), loads["since"].to_numpy(), loads["price"].to_numpy()
    until, today = loads["until"].to_numpy(), loads["holds"].to_numpy()
    rows = []
    for r in recommendations.itertuples(index=False):
        before = day < r.price_day
        known = np.flatnonzero(before & (since <= r.issued) & (r.issued < until))
        last = known[-1] if len(known) else None
        found = (None, None, None) if last is None else (int(day[last]), float(price[last]), int(r.price_day - day[last]))
        rows.append((r.recommendation_id, r.series_id, r.current_price, *found, int((before & today & (since > r.issued)).sum())))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _FOUND.split(", ")]).astype({"known_day": "Int32", "age_days": "Int32"})


def recommendation_audit(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per recommendation: the latest sales day and price known when it was issued, and the days changed since.

    ``changed_days`` counts the days before the priced one whose present value
    arrived after the issue. Without a known day, date, price and age are null.
    """
    ship_library(raw.sparkSession)
    issued = log.select(
        "recommendation_id", "series_id", "current_price", F.unix_micros("issued_at").alias("issued"), F.unix_date("price_date").alias("price_day")
    )
    both = issued.groupBy("series_id").cogroup(load_spans(raw).groupBy("series_id"))
    found = both.applyInPandas(_look_back, _FOUND)
    return found.select(
        "recommendation_id", "series_id", "current_price", F.date_from_unix_date("known_day").alias("known_date"), "known_price", "age_days", "changed_days"
    )


# Reference SQL (DuckDB).
RECOMMENDATION_AUDIT_SQL = """
WITH seen AS (
  SELECT r.recommendation_id, s.date, s.price, s.quantity_sold
  FROM recommendation_log r JOIN daily_sales s
    ON s.series_id = r.series_id AND s.date < r.price_date AND s.loaded_at <= r.issued_at
  QUALIFY row_number() OVER (PARTITION BY r.recommendation_id, s.date
    ORDER BY s.loaded_at DESC, s.quantity_sold DESC NULLS LAST, s.price DESC NULLS LAST) = 1),
known AS (
  SELECT recommendation_id, max(date) AS known_date, arg_max(price, date) AS known_price
  FROM seen WHERE price > 0 AND quantity_sold >= 0 GROUP BY recommendation_id),
today AS (
  SELECT * FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY series_id, date
    ORDER BY loaded_at DESC, quantity_sold DESC NULLS LAST, price DESC NULLS LAST) = 1),
changed AS (
  SELECT r.recommendation_id, count(*) AS changed_days
  FROM recommendation_log r JOIN today t
    ON t.series_id = r.series_id AND t.date < r.price_date AND t.loaded_at > r.issued_at
  WHERE t.price > 0 AND t.quantity_sold >= 0 GROUP BY r.recommendation_id)
SELECT r.recommendation_id, r.series_id, r.current_price, k.known_date, k.known_price,
       CAST(r.price_date - k.known_date AS INTEGER) AS age_days, coalesce(c.changed_days, 0) AS changed_days
FROM recommendation_log r LEFT JOIN known k USING (recommendation_id) LEFT JOIN changed c USING (recommendation_id)
"""
