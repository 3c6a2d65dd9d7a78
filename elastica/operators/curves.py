"""Choice of a demand curve per series among several shapes.

A curve is a straight line after price and demand are transformed, so all
curves of all series are fitted by one aggregation. Held-out days decide which
curve describes a series best.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from elastica.operators.cleaning import to_series

#: Steps between the lowest and the highest price at which a curve without known peaks is tried.
PRICE_STEPS = 1_000


@dataclass(frozen=True)
class DemandCurve:
    """A demand function of price.

    ``demand(price, a, b)`` gives units; ``a`` and ``b`` are fitted so that
    ``of_demand(q)`` is near ``a + b * of_price(p)``. A function without
    parameters may ignore both. ``peak(a, b)`` is the price at which revenue
    peaks, or null if it only rises or falls; without ``peak`` a fine grid of
    prices is searched.
    """

    name: str
    demand: Callable[[Column, Column, Column], Column]
    of_price: Callable[[Column], Column] = lambda p: p
    of_demand: Callable[[Column], Column] = lambda q: q
    peak: Callable[[Column, Column], Column] | None = None


def _log(q: Column) -> Column:
    return F.when(q > 0, F.ln(q))


LINEAR = DemandCurve("linear", lambda p, a, b: a + b * p, peak=lambda a, b: F.when(b != 0, -a / (2 * b)))
EXPONENTIAL = DemandCurve(
    "exponential", lambda p, a, b: F.exp(a + b * p), of_demand=_log, peak=lambda a, b: F.when(b != 0, -1 / b)
)
CONSTANT_ELASTICITY = DemandCurve(
    "constant_elasticity", lambda p, a, b: F.exp(a + b * F.ln(p)), _log, _log, peak=lambda a, b: F.lit(None).cast("double")
)
CURVES = (LINEAR, EXPONENTIAL, CONSTANT_ELASTICITY)


def fitted_curves(clean: DataFrame, curves: Sequence[DemandCurve] = CURVES, train_share: float = 0.8, max_price: float = 100.0) -> DataFrame:
    """``series_id, place, a, b, rmse``: each curve fitted to the earlier days and tried on the later ones.

    ``place`` is the curve's position in ``curves``. A curve whose rows have a single price has no row.
    """
    priced = clean.filter(F.col("price") <= max_price).select(
        "series_id", F.col("date").alias("ds"), F.col("price").alias("p"), F.col("quantity_sold").cast("double").alias("q")
    )
    w = Window.partitionBy("series_id")
    days = priced.join(to_series(clean).select("series_id").distinct(), "series_id", "left_semi")
    days = days.withColumn("_fits", F.row_number().over(w.orderBy("ds")) <= F.floor(F.count("*").over(w) * F.lit(train_share)))

    def line(place: int, curve: DemandCurve) -> Column:
        x, y = curve.of_price(F.col("p")), curve.of_demand(F.col("q"))
        used = F.when(x.isNotNull() & y.isNotNull(), F.col("p"))
        several = F.min(used) < F.max(used)
        return F.when(several, F.struct(F.lit(place).alias("place"), F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b")))

    lines = F.array_compact(F.array(*[line(k, c) for k, c in enumerate(curves)]))
    fits = days.filter("_fits").groupBy("series_id").agg(lines.alias("_lines"))
    tried = days.filter(~F.col("_fits")).join(fits, "series_id").select("series_id", "p", "q", F.explode("_lines").alias("_l"))
    error = F.col("q") - demand_on(curves, F.col("_l.place"), F.col("p"), F.col("_l.a"), F.col("_l.b"))
    scored = tried.groupBy("series_id", "_l").agg(F.sqrt(F.avg(error * error)).alias("rmse"))
    return scored.select("series_id", "_l.*", "rmse")


def demand_on(curves: Sequence[DemandCurve], place: Column, price: Column, a: Column, b: Column) -> Column:
    """Units demanded at ``price``, never below 0, on the curve at ``place``."""
    units = F.lit(None).cast("double")
    for k, curve in enumerate(curves):
        units = F.when(place == k, F.greatest(curve.demand(price, a, b), F.lit(0.0))).otherwise(units)
    return units


def demand_curve_choice(clean: DataFrame, bounds: DataFrame, curves: Sequence[DemandCurve] = CURVES) -> DataFrame:
    """Every curve of every series with its error, the best one marked, and its revenue-maximising price.

    ``bounds`` has ``series_id, current_price, lo, hi, feasible``. Of equally good
    prices the one nearest to the current price is taken, then the lower. A
    series without bounds or without a feasible price has no best price.
    """
    place, a, b = F.col("place"), F.col("a"), F.col("b")
    lo, hi, p0 = F.col("lo"), F.col("hi"), F.col("current_price")
    steps = F.transform(F.sequence(F.lit(0), F.lit(PRICE_STEPS)), lambda k: lo + (hi - lo) * k / PRICE_STEPS)
    prices = F.array().cast("array<double>")
    for k, curve in enumerate(curves):
        prices = F.when(place == k, F.array(curve.peak(a, b)) if curve.peak else steps).otherwise(prices)
    inside = F.transform(F.array_compact(F.concat(F.array(lo, hi, p0), prices)), lambda p: F.least(F.greatest(p, lo), hi))
    ranked = F.transform(
        "_prices",
        lambda p: F.struct(
            (p * demand_on(curves, place, p, a, b)).alias("revenue"), (-F.abs(p - p0)).alias("near"), (-p).alias("low"), p.alias("price")
        ),
    )
    found = fitted_curves(clean, curves).join(bounds.filter("feasible"), "series_id", "left")
    found = found.withColumn("_prices", F.when(F.col("feasible"), inside)).withColumn("_best", F.array_max(ranked))
    order = Window.partitionBy("series_id").orderBy("rmse", "place")
    return found.select(
        "series_id",
        F.element_at(F.array(*[F.lit(c.name) for c in curves]), place + 1).alias("curve"),
        "a",
        "b",
        "rmse",
        (F.row_number().over(order) == 1).alias("is_best"),
        F.col("_best.price").alias("best_price"),
        F.col("_best.revenue").alias("best_revenue"),
    )
