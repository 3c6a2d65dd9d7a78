"""Forecasts of series, stores, products and the whole business that add up.

Each of these nodes is forecast on its own, and the forecasts disagree: the
stores' do not add up to the total. Reconciling changes them as little as
possible, in squares weighted by one over a node's number of series, so that
every node becomes the sum of its series.

The least-squares conditions say that a series' forecast plus the mean
forecasts of its store, its product and the business is a known number. Store
means follow from product means and the reverse, so the two are worked out in
turn; each pass leaves at most a quarter of the error whatever the data, and a
few percent of it in common ones. No pass handles more than averages per store,
product and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from elastica.config import ForecastSettings
from elastica.operators.forecast import demand_forecast, seasonal_naive
from elastica.session import written

#: A series takes part if it has a row in this many days up to the latest one.
RECENT_DAYS = 7
#: Passes in one Spark job, and the most jobs: 24 passes leave less than 1e-14 of any error.
PASSES, MAX_JOBS = 4, 6
LEVELS = {"series": "series_id", "store": "store_id", "product": "product_code", "total": None}


def current_members(clean: DataFrame, series: DataFrame) -> DataFrame:
    """Series that still sell, with the store and product of their latest row: ``series_id, store_id, product_code, first, latest``.

    ``latest`` is the latest day of all series, the same in every row.
    """
    spans = series.groupBy("series_id").agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    latest = spans.agg(F.max("last")).first()[0]
    place = clean.groupBy("series_id").agg(F.max_by(F.struct("store_id", "product_code"), "date").alias("place"))
    recent = spans.where(F.date_add("last", RECENT_DAYS) > F.lit(latest))
    return recent.join(place, "series_id").select("series_id", "place.*", "first", F.lit(latest).cast("date").alias("latest"))


def _nodes() -> F.Column:
    """The four nodes that a series belongs to, as an array of ``level, id``."""
    ids = {level: F.col(column).cast("string") if column else F.lit("all") for level, column in LEVELS.items()}
    return F.array(*[F.struct(F.lit(level).alias("level"), id_col.alias("id")) for level, id_col in ids.items()])


def node_history(series: DataFrame, members: DataFrame) -> DataFrame:
    """Demand of every node by day: ``level, id, ds, y``.

    Quantities are added up per date. If some of the series that have started by
    then lack a row on that date, the sum is scaled up to all of them, or a gap
    in the data would look like a drop in demand.
    """
    rows = series.join(members, "series_id").select(F.explode(_nodes()).alias("node"), "ds", "y", (F.col("ds") == F.col("first")).cast("int").alias("starts"))
    days = rows.groupBy("node", "ds").agg(F.sum("y").alias("y"), F.count("*").alias("n"), F.sum("starts").alias("starts"))
    started = F.sum("starts").over(Window.partitionBy("node").orderBy("ds"))
    return days.select("node.*", "ds", (F.col("y") * started / F.col("n")).alias("y"))


def node_forecasts(history: DataFrame, members: DataFrame, models: tuple[str, ...], horizon: int) -> DataFrame:
    """Every node's own forecast for the days after the latest one: ``level, id, date, base_forecast``.

    A node for which the model fails takes the seasonal naive forecast.
    """
    # Series may end up to six days before the latest day, and are forecast that much further.
    settings = ForecastSettings(horizon=horizon + RECENT_DAYS - 1)
    keyed = history.select(F.to_json(F.struct("level", "id")).alias("series_id"), "ds", "y")
    naive = seasonal_naive(keyed, settings).select("series_id", "date", F.col("forecast").alias("naive"))
    own = demand_forecast(keyed, models, settings).select("series_id", "date", "forecast")
    both = naive.join(own, ["series_id", "date"], "left")
    latest = members.agg(F.max("latest")).first()[0]
    wanted = both.where((F.col("date") > F.lit(latest)) & (F.col("date") <= F.date_add(F.lit(latest), horizon)))
    node = F.from_json("series_id", "level string, id string")
    return wanted.select(node.alias("node"), "date", F.coalesce("forecast", "naive").alias("base_forecast")).select("node.*", "date", "base_forecast")


def _means(rows: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """Mean forecasts by ``key`` and date, if those by ``other_key`` are as in ``others``."""
    left = (F.col("known") - F.col("mean")) / 2
    return rows.join(others, [other_key, "date"]).groupBy(key, "date").agg(F.avg(left).alias("mean"))


def settle_series(targets: DataFrame) -> DataFrame:
    """Solve ``x + mean of x by store + by product + by date = target`` for every row's ``x``, named ``found``.

    The mean by date is a quarter of the mean target. Starting from it, only
    differences between products are left to the passes.
    """
    overall = targets.groupBy("date").agg((F.avg("target") / 4).alias("overall"))
    rows = written(targets.join(overall, "date").withColumn("known", F.col("target") - F.col("overall")), "known-sums")
    size = rows.agg(F.sum(F.col("known") * F.col("known"))).first()[0] or 0.0
    by_product = rows.groupBy("product_code", "date").agg(F.first("overall").alias("mean"))
    for _ in range(MAX_JOBS):
        before = by_product.withColumnRenamed("mean", "before")
        for _ in range(PASSES):
            by_product = _means(rows, "product_code", _means(rows, "store_id", by_product, "product_code"), "store_id")
        by_product = written(by_product.join(before, ["product_code", "date"]), "product-means")
        moved = by_product.agg(F.sum(F.pow(F.col("mean") - F.col("before"), 2))).first()[0] or 0.0
        by_product = by_product.drop("before")
        if moved <= size * 1e-24:
            break
    by_store = _means(rows, "store_id", by_product, "product_code").withColumnRenamed("mean", "by_store")
    both = rows.join(by_product, ["product_code", "date"]).join(by_store, ["store_id", "date"])
    return both.select("series_id", "store_id", "product_code", "date", (F.col("known") - F.col("mean") - F.col("by_store")).alias("found"))


def reconcile(members: DataFrame, base: DataFrame) -> DataFrame:
    """Forecasts that add up and are nearest to ``base`` (``level, id, date, base_forecast``).

    ``members`` has ``series_id, store_id, product_code``. Every node of every
    series needs a base forecast for the same dates. Returns ``level, id, date,
    n_series, base_forecast, forecast``; negative forecasts are kept.
    """
    belongs = members.select("series_id", "store_id", "product_code", F.explode(_nodes()).alias("node")).select("*", "node.*").drop("node")
    sizes = belongs.groupBy("level", "id").agg(F.count("*").alias("n_series"))
    base = written(base.join(sizes, ["level", "id"]), "base-forecasts")
    shares = belongs.join(base, ["level", "id"]).groupBy("series_id", "store_id", "product_code", "date")
    settled = settle_series(shares.agg(F.sum(F.col("base_forecast") / F.col("n_series")).alias("target")))
    sums = settled.select("date", "found", F.explode(_nodes()).alias("node")).groupBy("node.level", "node.id", "date").agg(F.sum("found").alias("forecast"))
    return base.join(sums, ["level", "id", "date"]).select("level", "id", "date", "n_series", "base_forecast", "forecast")


def reconciled_forecast(clean: DataFrame, series: DataFrame, models: tuple[str, ...] = ("auto_arima",), horizon: int = 7) -> DataFrame:
    """One row per node and day of the next week; ``clean`` and ``series`` are best read from a written table."""
    members = written(current_members(clean, series), "members")
    history = written(node_history(series, members), "node-history")
    return reconcile(members, node_forecasts(history, members, models, horizon))
