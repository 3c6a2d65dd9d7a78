"""Days on which stock ran out, told from the readings taken through the day.

On such a day sales stop early, so its quantity says how much there was to sell,
not how much was asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def intraday_sellout(readings: DataFrame, clean: DataFrame) -> DataFrame:
    """``series_id, date, sold_out_at, quantity_sold`` of every series-day that ends sold out.

    A day ends sold out if at least its last two readings show no stock and the
    day's final sales; ``sold_out_at`` is the first of these closing readings.
    Readings without a stock count are left out, and a negative count is an
    empty stock. ``quantity_sold`` is null for a day without clean sales.
    """
    known = readings.filter(F.col("on_hand").isNotNull()).select("series_id", F.to_date("read_at").alias("date"), "read_at", "on_hand", "sold_today").distinct()
    day = Window.partitionBy("series_id", "date")
    whole = day.orderBy("read_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    closed = (F.col("on_hand") <= 0) & (F.col("sold_today") == F.last("sold_today").over(whole))
    rows = known.withColumn("_closed", closed).withColumn("_open", F.max(F.when(~F.col("_closed"), F.col("read_at"))).over(day))
    run = rows.filter(F.col("_open").isNull() | (F.col("read_at") > F.col("_open"))).groupBy("series_id", "date")
    found = run.agg(F.min("read_at").alias("sold_out_at"), F.count("*").alias("_n")).filter("_n >= 2").drop("_n")
    return found.join(clean.select("series_id", "date", "quantity_sold"), ["series_id", "date"], "left")


def mark_sellouts(clean: DataFrame, sellouts: DataFrame) -> DataFrame:
    """Clean sales with ``sold_out``, so that model fits can leave such days out."""
    days = sellouts.select("series_id", "date", F.lit(True).alias("sold_out"))
    return clean.join(days, ["series_id", "date"], "left").fillna(False, ["sold_out"])


# Reference SQL (DuckDB); %s stands for the clean sales.
INTRADAY_SELLOUT_SQL = """
WITH clean AS (%s),
reading AS (SELECT DISTINCT series_id, CAST(read_at AS DATE) AS date, read_at, on_hand, sold_today FROM stock_readings WHERE on_hand IS NOT NULL),
listed AS (SELECT series_id, date, list({'at': read_at, 'hand': on_hand, 'sold': sold_today} ORDER BY read_at DESC) AS r FROM reading GROUP BY ALL),
closing AS (
  SELECT series_id, date, r,
         coalesce(list_position(list_transform(r, lambda x: x.hand > 0 OR x.sold <> r[1].sold), true) - 1, len(r)) AS n
  FROM listed)
SELECT c.series_id, c.date, r[n].at AS sold_out_at, s.quantity_sold
FROM closing c LEFT JOIN clean s ON s.series_id = c.series_id AND s.date = c.date WHERE n >= 2
"""
