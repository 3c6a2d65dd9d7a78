"""One price plan for all products of a store: the most revenue that still keeps its customers.

Priced one by one, products may all become dearer at once and drive customers
away. The plan keeps a share of the demand that the current prices would have.
Each unit of demand is given a worth on top of its price, the same for the
whole store; with linear demand, a higher worth moves each price down at a steady rate
until it meets its bound. The smallest worth that keeps enough demand gives the
best plan, since every other plan with as much demand earns less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from elastica.functions.optimum import demand

#: Halvings of the interval that holds the worth of a unit of demand.
HALVINGS = 50


def _price_at(worth: Column, item: Column) -> Column:
    """The best price of a product when each unit of demand has this worth on top of its price."""
    falls = F.greatest(item["lo"], F.least(item["vertex"] - worth / 2.0, item["hi"]))
    return F.when(item["idle"], item["start"]).when(item["slope"] < 0, falls).otherwise(item["hi"])


def _demand_at(price: Column, item: Column) -> Column:
    return demand(price, item["forecast"], item["slope"], item["base"])


def store_price_plan(priced: DataFrame, stores: DataFrame, keep: float = 0.95) -> DataFrame:
    """Prices of all series of each store that earn most and keep ``keep`` of the demand.

    ``priced`` has, for each series with a feasible price, ``series_id,
    current_price, lo, hi, forecast, slope, base_price``; ``stores`` has
    ``series_id, store_id``. The demand to keep is a share of that at the
    current prices, each first moved into its bounds. If no plan keeps so much
    (``keep`` above 1), the one that keeps most is given. A series without demand at
    any allowed price stays as near its current price as it may.

    A store has at most one series for each product, so its series fit into one row.
    """
    start = F.least(F.greatest("current_price", "lo"), "hi")
    none = lambda price: demand(F.col(price), F.col("forecast"), F.col("slope"), F.col("base_price")) <= 0
    vertex = F.when(F.col("slope") < 0, (F.col("base_price") - F.col("forecast") / F.col("slope")) / 2.0)
    item = F.struct(
        "series_id", "current_price", "lo", "hi", "forecast", "slope", F.col("base_price").alias("base"),
        start.alias("start"), vertex.alias("vertex"), (none("lo") & none("hi")).alias("idle"),
    )
    grouped = priced.join(stores.select("series_id", "store_id"), "series_id").groupBy("store_id").agg(F.collect_list(item).alias("items"))
    total = lambda price: F.aggregate("items", F.lit(0.0), lambda s, x: s + _demand_at(price(x), x))
    # At this worth every falling price has met its lower bound.
    most = F.array_max(F.transform("items", lambda x: F.coalesce(2.0 * F.greatest(x["vertex"] - x["lo"], F.lit(0.0)), F.lit(0.0))))
    goal = grouped.select("*", (F.lit(float(keep)) * total(lambda x: x["start"])).alias("goal"), most.alias("most"))
    enough = lambda worth: total(lambda x: _price_at(worth, x)) >= F.col("goal") * (1 - 1e-12)

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2.0
        kept = enough(middle)
        return F.struct(F.when(kept, span["low"]).otherwise(middle).alias("low"), F.when(kept, middle).otherwise(span["high"]).alias("high"))

    span = F.struct(F.lit(0.0).alias("low"), F.col("most").alias("high"))
    searched = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), span, halve, lambda s: s["high"])
    solved = goal.withColumn("worth", F.when(enough(F.lit(0.0)), F.lit(0.0)).otherwise(searched))
    rows = solved.select("store_id", F.explode(F.transform("items", lambda x: F.struct(x.alias("x"), _price_at(F.col("worth"), x).alias("price")))).alias("r"))
    rows = rows.withColumn("units", _demand_at(F.col("r.price"), F.col("r.x")))
    return rows.select(
        "store_id", "r.x.series_id", "r.x.current_price", F.col("r.price").alias("optimal_price"),
        F.col("units").alias("expected_demand"), (F.col("r.price") * F.col("units")).alias("expected_revenue"),
    )
