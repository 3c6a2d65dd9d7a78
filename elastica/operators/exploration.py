"""Price exploration: try each candidate price as often as the evidence favours it.

Every posterior draw of a series' demand curve is one possible truth, and favours
the candidate price that would earn most if it were true. Choosing a price with the
share of draws that favour it (Thompson sampling) earns well where the draws
agree and learns where they don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_exploration(draws: DataFrame, bounds: DataFrame, candidates: int = 11, seed: int = 42) -> DataFrame:
    """Per series, weather and candidate price: the share of draws that favour it, and one candidate chosen by these shares.

    Candidates are evenly spaced from ``lo`` to ``hi`` of ``bounds``; series
    without a feasible price or without finite draws are left out. Of prices
    that earn the same, the lowest is favoured. The choice depends on the seed and the
    series only, and never falls on a candidate that no draw favours.
    """
    if candidates < 2:
        raise ValueError("at least two candidate prices are needed")
    value = lambda name: F.max(F.when(F.col("param") == name, F.col("value"))).alias(name)
    curves = draws.groupBy("series_id", "chain", "draw").agg(*map(value, ("alpha", "beta", "gamma")))
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("alpha", "beta", "gamma")]
    share = lambda i: F.when(i == candidates - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * i / (candidates - 1))
    prices = F.transform(F.sequence(F.lit(0), F.lit(candidates - 1)), lambda i: F.struct(i.alias("candidate"), share(i).alias("price")))
    offers = bounds.filter("feasible").select("series_id", prices.alias("prices"))

    weather = F.explode(F.array(F.lit(True), F.lit(False))).alias("sunny")
    rows = curves.filter(finite[0] & finite[1] & finite[2]).join(offers, "series_id").select("*", weather)
    shift = F.col("alpha") + F.when(F.col("sunny"), F.col("gamma")).otherwise(0.0)
    earned = F.transform(
        "prices", lambda p: F.struct((p["price"] * F.greatest(shift + F.col("beta") * p["price"], F.lit(0.0))).alias("revenue"), (-p["candidate"]).alias("low"))
    )
    favoured = rows.select("series_id", "sunny", (-F.array_max(earned)["low"]).alias("candidate")).groupBy("series_id", "sunny", "candidate").agg(F.count("*").alias("n"))

    asked = favoured.select("series_id", "sunny").distinct().join(offers, "series_id").select("series_id", "sunny", F.explode("prices").alias("p")).select("series_id", "sunny", "p.*")
    group = Window.partitionBy("series_id", "sunny")
    counted = asked.join(favoured, ["series_id", "sunny", "candidate"], "left").fillna(0, ["n"])
    counted = counted.withColumns({"total": F.sum("n").over(group), "upto": F.sum("n").over(group.orderBy("candidate"))})
    ticket = F.pmod(F.xxhash64(F.lit(seed), "series_id", "sunny"), F.col("total"))
    chosen = (ticket < F.col("upto")) & (ticket >= F.col("upto") - F.col("n"))
    return counted.select("series_id", "sunny", "candidate", "price", (F.col("n") / F.col("total")).alias("probability"), chosen.alias("is_chosen"))


# Reference SQL (DuckDB) of the shares; %s stands for the price bounds.
FAVOURED_PRICES_SQL = """
WITH bounds AS (%s),
curve AS (
  SELECT series_id, chain, draw, max(value) FILTER (param = 'alpha') AS a, max(value) FILTER (param = 'beta') AS b,
         max(value) FILTER (param = 'gamma') AS g
  FROM posterior_draws GROUP BY ALL HAVING isfinite(a) AND isfinite(b) AND isfinite(g)),
offer AS (
  SELECT series_id, CAST(i AS INTEGER) AS candidate, CASE WHEN i = 10 THEN hi ELSE lo + (hi - lo) * i / 10 END AS price
  FROM bounds, range(11) r(i) WHERE lo <= hi),
earned AS (
  SELECT series_id, chain, draw, sunny, candidate, price, price * greatest(a + b * price + CASE WHEN sunny THEN g ELSE 0 END, 0) AS revenue
  FROM curve JOIN offer USING (series_id), (VALUES (true), (false)) w(sunny)),
favoured AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, chain, draw, sunny ORDER BY revenue DESC, candidate) = 1 AS best FROM earned)
SELECT series_id, sunny, candidate, any_value(price) AS price, count(*) FILTER (best) / count(*) AS probability
FROM favoured GROUP BY series_id, sunny, candidate
"""
