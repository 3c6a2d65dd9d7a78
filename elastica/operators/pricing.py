"""Price optimisation per series and everything derived from it.

Inputs are per-series tables joined on ``series_id``: the current price
(``latest_price``), the forecast (one row per step), the fitted slope and the
price policy. Policy nulls mean "use the default limit". Every optimum is the
closed-form candidate search of :mod:`elastica.functions.optimum`; price
paths fold it over the forecast steps with ``aggregate``, so a week (or a
30-day backtest) is one expression per series, not a loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from elastica.config import OPTIMIZER_LIMITS, PIPELINE_LIMITS, PriceLimits
from elastica.functions.optimum import best_price, bounds, demand

_MAX_RELATIVE = {"high": 0.15, "medium": 0.30}


def policy_limits(policies: DataFrame, limits: PriceLimits = OPTIMIZER_LIMITS) -> DataFrame:
    """Per-series limits with nulls replaced by the defaults of ``limits``."""
    return policies.select(
        "series_id",
        F.coalesce("min_price", F.lit(limits.min_price)).alias("min_price"),
        F.coalesce("max_price", F.lit(limits.max_price)).alias("max_price"),
        F.coalesce("max_change", F.lit(limits.max_change)).alias("max_change"),
        F.coalesce("break_even_price", F.lit(limits.break_even_price)).alias("break_even_price"),
        F.coalesce("base_price", F.lit(limits.base_price)).alias("base_price"),
        "competitor_price",
        F.coalesce("competitor_weight", F.lit(limits.competitor_weight)).alias("competitor_weight"),
    )


def _lo_hi(p0: Column) -> tuple[Column, Column]:
    return bounds(p0, F.col("min_price"), F.col("max_price"), F.col("max_change"), F.col("break_even_price"))


def price_bounds(current: DataFrame, policies: DataFrame, limits: PriceLimits = OPTIMIZER_LIMITS) -> DataFrame:
    joined = current.join(policy_limits(policies, limits), "series_id")
    lo, hi = _lo_hi(F.col("current_price"))
    return joined.select(
        "series_id", "current_price", lo.alias("lo"), hi.alias("hi"), (lo <= hi).alias("feasible")
    )


def slope_table(posterior: DataFrame) -> DataFrame:
    return posterior.select("series_id", F.col("elasticity_mean").alias("slope"))


def pricing_inputs(
    current: DataFrame,
    step_forecast: DataFrame,
    posterior: DataFrame,
    policies: DataFrame,
    limits: PriceLimits,
) -> DataFrame:
    """One row per series present in every input, with the limits resolved."""
    return (
        current.select("series_id", "current_price")
        .join(step_forecast, "series_id")
        .join(slope_table(posterior), "series_id")
        .join(policy_limits(policies, limits), "series_id")
    )


def _optimum_columns(df: DataFrame, with_competitor: bool) -> DataFrame:
    lo, hi = _lo_hi(F.col("current_price"))
    staged = df.withColumn("_lo", lo).withColumn("_hi", hi)
    comp = F.col("competitor_price") if with_competitor else None
    weight = F.col("competitor_weight") if with_competitor else None
    opt = best_price(
        F.col("current_price"), F.col("forecast"), F.col("slope"), F.col("base_price"),
        F.col("_lo"), F.col("_hi"), comp, weight,
    )
    staged = staged.withColumn("_opt", opt)
    return staged.select(
        "*",
        F.col("_opt.price").alias("optimal_price"),
        F.col("_opt.demand").alias("expected_demand"),
        F.col("_opt.revenue").alias("expected_revenue"),
        ((F.col("_opt.price") - F.col("current_price")) / F.col("current_price")).alias("price_change_pct"),
        F.col("_opt").isNotNull().alias("success"),
        F.when(F.col("_opt").isNotNull(), F.lit("optimal price found"))
        .when(
            F.col("_lo") > F.col("_hi"),
            F.format_string("no feasible price: lower bound %.4f exceeds upper bound %.4f", F.col("_lo"), F.col("_hi")),
        )
        .otherwise(F.lit("missing input"))
        .alias("message"),
    )


OPTIMUM_COLUMNS = [
    "series_id",
    "current_price",
    "optimal_price",
    "expected_demand",
    "expected_revenue",
    "price_change_pct",
    "success",
    "message",
]


def step_forecast(forecast: DataFrame, step: int = 1) -> DataFrame:
    return forecast.filter(F.col("step") == step).select(
        "series_id", "date", "forecast", "lower_bound", "upper_bound"
    )


def optimize_price(inputs: DataFrame) -> DataFrame:
    """Revenue-maximising price within limits; infeasible series give ``success = false``."""
    return _optimum_columns(inputs, with_competitor=False).select(*OPTIMUM_COLUMNS)


def slope_and_price(inputs: DataFrame) -> DataFrame:
    """The slope each series was priced with, and its optimal price."""
    return _optimum_columns(inputs, with_competitor=False).select("series_id", "slope", "optimal_price")


def store_plan_inputs(inputs: DataFrame) -> DataFrame:
    """The series of ``inputs`` with a feasible price, and what a store's plan needs of them."""
    priced = _optimum_columns(inputs, with_competitor=False).filter("success")
    return priced.select("series_id", "current_price", F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), "forecast", "slope", "base_price")


def new_series_price(
    clean: DataFrame, policies: DataFrame, products: DataFrame, catalog: DataFrame, limits: PriceLimits = OPTIMIZER_LIMITS, min_rows: int = 30, max_price: float = 100.0
) -> DataFrame:
    """Price series with fewer than ``min_rows`` sales days, by the price slope of their product.

    ``products`` has a pooled ``slope`` per ``product_code``, in percent of mean
    demand. Demand is measured from the series' own mean price; a series
    without usable days starts from the catalog's list price and has no expected
    demand. Series of a product without slope, or without any price, are left out.
    """
    usable = F.col("price") <= max_price
    seen = clean.groupBy("series_id").agg(
        F.count("*").alias("_rows"), F.count_if(usable).alias("n_days"),
        F.max_by(F.when(usable, F.col("price")), F.when(usable, F.col("date"))).alias("_price"),
        F.avg(F.when(usable, F.col("price"))).alias("_mean_price"), F.avg(F.when(usable, F.col("quantity_sold"))).alias("_mean"),
    )
    listed = policy_limits(policies, limits).join(policies.select("series_id", "product_code"), "series_id")
    joined = (
        listed.join(seen, "series_id", "left").filter(F.coalesce("_rows", F.lit(0)) < min_rows)
        .join(products.select("product_code", "slope"), "product_code")
        .join(catalog.select("product_code", "list_price"), "product_code", "left")
        .withColumn("current_price", F.coalesce("_price", "list_price"))
        .filter(F.col("current_price").isNotNull())
    )
    lo, hi = _lo_hi(F.col("current_price"))
    best = best_price(F.col("current_price"), F.lit(100.0), F.col("slope"), F.coalesce("_mean_price", "list_price"), lo, hi)
    priced = joined.withColumn("_best", best).withColumn("expected_demand", F.col("_mean") * F.col("_best.demand") / 100.0)
    return priced.select(
        "series_id", F.coalesce("n_days", F.lit(0)).alias("n_days"), "current_price", F.col("_best.price").alias("optimal_price"),
        "expected_demand", (F.col("_best.price") * F.col("expected_demand")).alias("expected_revenue"),
    )


def price_next_day(in_force: DataFrame, forecast: DataFrame, posterior: DataFrame, policies: DataFrame) -> DataFrame:
    """Optimal price for the day after the one whose price is in force.

    ``in_force`` has ``series_id, date, current_price, price_source``. A day
    that the forecast does not reach has no price.
    """
    covered = forecast.filter(F.col("step") == 1).select("series_id")
    day = in_force.join(covered, "series_id").join(forecast.select("series_id", "date", "forecast"), ["series_id", "date"], "left")
    inputs = pricing_inputs(in_force, day.select("series_id", "date", "forecast", "price_source"), posterior, policies, OPTIMIZER_LIMITS)
    return _optimum_columns(inputs, with_competitor=False).select(
        "series_id", "date", "current_price", "price_source", "optimal_price", "expected_demand", "expected_revenue", "success"
    )


def optimize_with_competitor(inputs: DataFrame) -> DataFrame:
    """As :func:`optimize_price`, penalising the part of a price above the competitor's."""
    return _optimum_columns(inputs, with_competitor=True).select(*OPTIMUM_COLUMNS)


def demand_at_price(current: DataFrame, forecast: DataFrame, posterior: DataFrame, policies: DataFrame) -> DataFrame:
    """Demand at the current price for every forecast step."""
    joined = (
        current.select("series_id", "current_price")
        .join(forecast.select("series_id", "step", "forecast"), "series_id")
        .join(slope_table(posterior), "series_id")
        .join(policy_limits(policies), "series_id")
    )
    return joined.select(
        "series_id",
        F.col("step").cast("int"),
        F.col("current_price").alias("price"),
        demand(F.col("current_price"), F.col("forecast"), F.col("slope"), F.col("base_price")).alias("demand"),
    )


GRID_POINTS = 100
GRID_LOW = 5.0
GRID_HIGH = 50.0


def _grid_prices() -> Column:
    step = (GRID_HIGH - GRID_LOW) / (GRID_POINTS - 1)
    return F.transform(
        F.sequence(F.lit(0), F.lit(GRID_POINTS - 1)),
        lambda i: F.struct(i.alias("point"), (F.lit(GRID_LOW) + i.cast("double") * F.lit(step)).alias("price")),
    )


def revenue_curve(inputs: DataFrame, units: Callable[[Column], Column] | None = None) -> DataFrame:
    """Demand and revenue on 100 prices from 5 to 50, marking the best grid price.

    ``units`` gives the demand at a price and may use the columns of
    ``inputs``; without it demand is linear around the forecast.
    """
    units = units or (lambda p: demand(p, F.col("forecast"), F.col("slope"), F.col("base_price")))
    grid = F.transform(
        _grid_prices(),
        lambda g: F.struct(
            g["point"].alias("point"),
            g["price"].alias("price"),
            F.greatest(units(g["price"]), F.lit(0.0)).alias("demand"),
        ),
    )
    staged = inputs.withColumn(
        "_grid",
        F.transform(grid, lambda g: g.withField("revenue", g["price"] * g["demand"])),
    )
    staged = staged.withColumn(
        "_best",
        F.array_max(F.transform("_grid", lambda g: F.struct(g["revenue"].alias("r"), (-g["point"]).alias("p"))))["p"],
    )
    return staged.select("series_id", "current_price", "_best", F.explode("_grid").alias("g")).select(
        "series_id",
        F.col("g.point").cast("int").alias("point"),
        F.col("g.price").alias("price"),
        F.col("g.demand").alias("demand"),
        F.col("g.revenue").alias("revenue"),
        "current_price",
        (F.col("g.point") == -F.col("_best")).alias("is_best"),
    )


def relative_width(lower: Column, upper: Column, forecast: Column) -> Column:
    return (upper - lower) / F.greatest(forecast, F.lit(1.0))


def width_label(rel: Column) -> Column:
    """``high`` under 0.15 relative width, ``medium`` under 0.30, else ``low``."""
    return (
        F.when(rel.isNull(), F.lit(None).cast("string"))
        .when(rel < _MAX_RELATIVE["high"], F.lit("high"))
        .when(rel < _MAX_RELATIVE["medium"], F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def interval_label(forecast: DataFrame) -> DataFrame:
    rel = relative_width(F.col("lower_bound"), F.col("upper_bound"), F.col("forecast"))
    return forecast.select(
        "series_id", F.col("step").cast("int"), rel.alias("relative_width"), width_label(rel).alias("confidence")
    )


def price_for_step(
    current: DataFrame,
    forecast: DataFrame,
    posterior: DataFrame,
    policies: DataFrame,
    step: int = 1,
    horizon: int = 7,
    limits: PriceLimits = PIPELINE_LIMITS,
) -> DataFrame:
    """Price one forecast step per series, with its demand band and interval label."""
    if not 1 <= step <= horizon:
        raise ValueError(f"step must lie in 1..{horizon}, got {step}")
    inputs = pricing_inputs(current, step_forecast(forecast, step), posterior, policies, limits)
    priced = _optimum_columns(inputs, with_competitor=False)
    rel = relative_width(F.col("lower_bound"), F.col("upper_bound"), F.col("forecast"))
    return priced.select(
        "series_id",
        "date",
        F.col("forecast").alias("forecasted_demand"),
        F.col("lower_bound").alias("demand_lower"),
        F.col("upper_bound").alias("demand_upper"),
        "optimal_price",
        "expected_revenue",
        "price_change_pct",
        width_label(rel).alias("confidence"),
        "current_price",
        "success",
        "message",
    )


PRICE_FOR_STEP_COLUMNS = [
    "series_id",
    "date",
    "forecasted_demand",
    "demand_lower",
    "demand_upper",
    "optimal_price",
    "expected_revenue",
    "price_change_pct",
    "confidence",
]


def _chain(steps: Column, p0: Column) -> Column:
    """Fold the optimum over ``steps`` (structs with ``forecast``): each optimum is the next current price.

    Once a step is infeasible its price is null and so are all later steps.
    """
    init = F.struct(p0.alias("cur"), F.array().cast("array<struct<step:int,date:date,forecast:double,"
                                                    "current_price:double,optimal_price:double,"
                                                    "expected_revenue:double>>").alias("out"))

    def step_fn(acc: Column, x: Column) -> Column:
        cur = acc["cur"]
        lo, hi = _lo_hi(cur)
        opt = best_price(cur, x["forecast"], F.col("slope"), F.col("base_price"), lo, hi)
        row = F.struct(
            x["step"].cast("int").alias("step"),
            x["date"].alias("date"),
            x["forecast"].alias("forecast"),
            cur.alias("current_price"),
            opt["price"].alias("optimal_price"),
            opt["revenue"].alias("expected_revenue"),
        )
        return F.struct(opt["price"].alias("cur"), F.concat(acc["out"], F.array(row)).alias("out"))

    return F.aggregate(steps, init, step_fn)["out"]


def _path_inputs(current, forecast, posterior, policies, limits) -> DataFrame:
    steps = forecast.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("step", "date", "forecast"))).alias("_steps")
    )
    return (
        current.select("series_id", "current_price")
        .join(steps, "series_id")
        .join(slope_table(posterior), "series_id")
        .join(policy_limits(policies, limits), "series_id")
    )


PATH_COLUMNS = ["series_id", "step", "date", "forecasted_demand", "current_price", "optimal_price", "expected_revenue"]


def _explode_path(df: DataFrame) -> DataFrame:
    return df.select("series_id", F.explode("_path").alias("s")).select(
        "series_id",
        F.col("s.step").alias("step"),
        F.col("s.date").alias("date"),
        F.col("s.forecast").alias("forecasted_demand"),
        F.col("s.current_price").alias("current_price"),
        F.col("s.optimal_price").alias("optimal_price"),
        F.col("s.expected_revenue").alias("expected_revenue"),
    )


def price_path(current, forecast, posterior, policies, limits: PriceLimits = PIPELINE_LIMITS) -> DataFrame:
    """Chained prices over the forecast week, one row per series and step."""
    inputs = _path_inputs(current, forecast, posterior, policies, limits)
    return _explode_path(inputs.withColumn("_path", _chain(F.col("_steps"), F.col("current_price"))))


def price_path_flat(current, forecast, posterior, policies, limits: PriceLimits = PIPELINE_LIMITS) -> DataFrame:
    """Chained prices where every step reuses the step-1 forecast (the published weekly plan)."""
    inputs = _path_inputs(current, forecast, posterior, policies, limits)
    first = F.element_at("_steps", 1)
    flat = F.transform("_steps", lambda s: s.withField("forecast", first["forecast"]))
    return _explode_path(inputs.withColumn("_path", _chain(flat, F.col("current_price"))))


def revenue_uplift(inputs: DataFrame) -> DataFrame:
    """Percent revenue gain of the optimum over keeping the current price."""
    # Keep the series whose optimum exists before computing it: a filter on the
    # optimum itself would be pushed below the projection that builds it.
    lo, hi = _lo_hi(F.col("current_price"))
    feasible = inputs.filter(
        (lo <= hi) & F.col("current_price").isNotNull() & F.col("forecast").isNotNull() & F.col("slope").isNotNull()
    )
    priced = _optimum_columns(feasible, with_competitor=False)
    q0 = demand(F.col("current_price"), F.col("forecast"), F.col("slope"), F.col("base_price"))
    cur = F.col("current_price") * q0
    return priced.select(
        "series_id",
        cur.alias("current_revenue"),
        F.col("expected_revenue").alias("optimal_revenue"),
        F.when(cur != 0, F.lit(100.0) * (F.col("expected_revenue") - cur) / cur).alias("uplift_pct"),
    )


def revenue_band(inputs: DataFrame) -> DataFrame:
    """Best expected and best worst-case grid price inside ``[lo, hi]`` with revenue bounds."""
    lo, hi = _lo_hi(F.col("current_price"))

    def at(price: Column, f: str) -> Column:
        return price * demand(price, F.col(f), F.col("slope"), F.col("base_price"))

    grid = F.filter(_grid_prices(), lambda g: (g["price"] >= lo) & (g["price"] <= hi))
    rows = F.transform(
        grid,
        lambda g: F.struct(
            g["price"].alias("price"),
            at(g["price"], "lower_bound").alias("lower"),
            at(g["price"], "forecast").alias("mid"),
            at(g["price"], "upper_bound").alias("upper"),
        ),
    )
    staged = inputs.withColumn("_rows", rows).filter(F.size("_rows") > 0)
    best = F.array_max(F.transform("_rows", lambda r: F.struct(r["mid"].alias("k"), (-r["price"]).alias("t"), r.alias("r"))))["r"]
    safe = F.array_max(F.transform("_rows", lambda r: F.struct(r["lower"].alias("k"), (-r["price"]).alias("t"), r.alias("r"))))["r"]
    staged = staged.withColumn("_best", best).withColumn("_safe", safe)
    return staged.select(
        "series_id",
        F.col("_best.price").alias("best_price"),
        F.col("_best.lower").alias("best_revenue_lower"),
        F.col("_best.mid").alias("best_revenue"),
        F.col("_best.upper").alias("best_revenue_upper"),
        F.col("_safe.price").alias("safe_price"),
        F.col("_safe.lower").alias("safe_revenue_lower"),
        F.col("_safe.mid").alias("safe_revenue"),
        F.col("_safe.upper").alias("safe_revenue_upper"),
    )


def pricing_backtest(
    series: DataFrame,
    clean: DataFrame,
    posterior: DataFrame,
    policies: DataFrame,
    test_days: int = 30,
    season: int = 7,
    limits: PriceLimits = PIPELINE_LIMITS,
) -> DataFrame:
    """Replay chained pricing over each series' last ``test_days`` rows against actual demand.

    The forecast is the step-1 seasonal naive value of the training part, used
    for every test day; the chain starts from the last training price. Series
    need at least twice ``test_days`` rows.
    """
    w = Window.partitionBy("series_id").orderBy("ds")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prices = clean.select("series_id", F.col("date").alias("ds"), "price")
    staged = (
        series.join(prices, ["series_id", "ds"])
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(w_all))
        .filter(F.col("_n") >= 2 * test_days)
    )
    t_last = F.col("_n") - test_days
    per_series = staged.groupBy("series_id").agg(
        F.max(F.when(F.col("_pos") == t_last - season + 1, F.col("y"))).alias("forecast"),
        F.max(F.when(F.col("_pos") == t_last, F.col("price"))).alias("current_price"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("_pos") > t_last,
                    F.struct(
                        (F.col("_pos") - t_last).cast("int").alias("step"),
                        F.col("ds").alias("date"),
                        F.col("y").alias("actual"),
                    ),
                )
            )
        ).alias("_test"),
    )
    joined = per_series.join(slope_table(posterior), "series_id").join(policy_limits(policies, limits), "series_id")
    steps = F.transform("_test", lambda s: F.struct(s["step"].alias("step"), s["date"].alias("date"), F.col("forecast").alias("forecast")))
    staged = joined.withColumn("_path", _chain(steps, F.col("current_price")))
    paired = F.arrays_zip(F.col("_path"), F.col("_test"))
    staged = staged.withColumn("_pairs", paired)
    pyp = F.aggregate("_pairs", F.lit(0.0), lambda acc, r: acc + r["_path"]["optimal_price"] * r["_test"]["actual"])
    sy = F.aggregate("_pairs", F.lit(0.0), lambda acc, r: acc + r["_test"]["actual"])
    infeasible = F.exists("_path", lambda s: s["optimal_price"].isNull())
    days = F.lit(test_days)
    return staged.select(
        "series_id",
        days.cast("int").alias("days"),
        F.when(~infeasible, pyp / days).alias("mean_revenue"),
        F.when(~infeasible, sy / days).alias("mean_demand"),
        F.when(~infeasible, F.when(sy == 0, F.lit(0.0)).otherwise(pyp / sy)).alias("weighted_price"),
    )


def backtest_rows(clean: DataFrame, test_days: int = 30, min_rows: int = 30, max_price: float = 100.0) -> DataFrame:
    """Clean rows of series long enough to replay, with ``is_test`` for each series' last ``test_days`` rows.

    Rows priced above ``max_price`` are misprints and left out.
    """
    everything = Window.partitionBy("series_id")
    usable = clean.withColumn("_all", F.count("*").over(everything)).filter((F.col("_all") >= min_rows) & (F.col("price") <= max_price))
    placed = usable.withColumn("_n", F.count("*").over(everything)).filter(F.col("_n") >= 2 * test_days)
    place = F.row_number().over(everything.orderBy("date"))
    return placed.withColumn("is_test", place > F.col("_n") - test_days).drop("_all", "_n")


def strategy_backtest(
    tested: DataFrame,
    current: DataFrame,
    forecast: DataFrame,
    posterior: DataFrame,
    policies: DataFrame,
    limits: PriceLimits = PIPELINE_LIMITS,
) -> DataFrame:
    """Revenue of the chained prices over the test days, with demand reacting to them, and of the prices charged.

    ``current``, ``forecast`` (one season, which repeats) and ``posterior``
    come from the days before. A day without a feasible price leaves the
    model's revenue and mean price null.
    """
    season = forecast.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("step", "forecast"))).alias("_season"))
    days = tested.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("date", F.col("quantity_sold").cast("double").alias("y"), F.col("price").alias("c")))).alias("_days")
    )
    joined = days.join(current.select("series_id", "current_price", "last_date"), "series_id").join(season, "series_id")
    joined = joined.join(slope_table(posterior), "series_id").join(policy_limits(policies, limits), "series_id")

    def step(day: Column) -> Column:
        ahead = F.date_diff(day["date"], F.col("last_date"))
        value = F.element_at("_season", ((ahead - 1) % F.size("_season") + 1).cast("int"))["forecast"]
        return F.struct(ahead.alias("step"), day["date"].alias("date"), value.alias("forecast"))

    path = joined.withColumn("_path", _chain(F.transform("_days", step), F.col("current_price")))
    rows = path.select("series_id", "slope", F.explode(F.arrays_zip("_path", "_days")).alias("_r"))
    p, y, c = F.col("_r._path.optimal_price"), F.col("_r._days.y"), F.col("_r._days.c")
    every_day = F.count(p) == F.count("*")
    return rows.groupBy("series_id").agg(
        F.count("*").cast("int").alias("days"),
        F.when(every_day, F.sum(p * F.greatest(y + F.col("slope") * (p - c), F.lit(0.0)))).alias("model_revenue"),
        F.sum(c * y).alias("charged_revenue"),
        F.when(every_day, F.avg(p)).alias("mean_price"),
    )
