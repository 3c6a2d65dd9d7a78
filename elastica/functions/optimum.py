"""Exact revenue-maximising price under a linear demand curve, as column algebra.

Demand is ``Q(p) = max(a + b p, 0)`` with ``a = forecast - b * base``. The
objective ``(p - w * max(0, p - k)) * Q(p)`` (``k`` a competitor price, ``w``
its weight; plain revenue when ``k`` is null) is piecewise quadratic, so its
maximum over ``[lo, hi]`` lies at an end, at the current price, at a kink
(``k``) or at a stationary point of one of the two pieces. Evaluating those
few candidates replaces an iterative solver and works inside array
higher-order functions, where a price path folds one step into the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounds(p0: Column, min_price: Column, max_price: Column, cap: Column, break_even: Column):
    """Feasible range ``[lo, hi]`` from absolute limits, break-even price and change cap."""
    lo = F.greatest(min_price, p0 * (F.lit(1.0) - cap), break_even)
    hi = F.least(max_price, p0 * (F.lit(1.0) + cap))
    return lo, hi


def demand(price: Column, forecast: Column, slope: Column, base: Column) -> Column:
    """``max(forecast + slope * (price - base), 0)``."""
    return F.greatest(forecast + slope * (price - base), F.lit(0.0))


def objective(price: Column, q: Column, comp: Column | None, weight: Column | None) -> Column:
    if comp is None:
        return price * q
    penalty = F.coalesce(weight * F.greatest(F.lit(0.0), price - comp), F.lit(0.0))
    return (price - penalty) * q


def best_price(
    p0: Column,
    forecast: Column,
    slope: Column,
    base: Column,
    lo: Column,
    hi: Column,
    comp: Column | None = None,
    weight: Column | None = None,
) -> Column:
    """Struct ``(price, demand, revenue)`` of the optimum, or null when ``lo > hi``.

    Ties go to the price nearest ``p0``, then to the lower price. Revenue is
    price times demand, without the competitor penalty. Null inputs give null.
    """
    a = forecast - slope * base
    vertex = F.when(slope != 0, -a / (2.0 * slope))
    candidates = [lo, hi, p0, vertex]
    if comp is not None:
        candidates.append(comp)
        candidates.append(
            F.when(
                (slope != 0) & comp.isNotNull() & (weight != 1.0),
                -a / (2.0 * slope) - weight * comp / (2.0 * (F.lit(1.0) - weight)),
            )
        )
    # Staged through arrays so each candidate's price is computed once and
    # referenced by name, keeping the expression small.
    known = F.filter(F.array(*candidates), lambda c: c.isNotNull())
    clamped = F.transform(known, lambda c: F.least(F.greatest(c, lo), hi))
    with_demand = F.transform(
        clamped, lambda p: F.struct(p.alias("p"), demand(p, forecast, slope, base).alias("q"))
    )
    scored = F.transform(
        with_demand,
        lambda s: F.struct(
            objective(s["p"], s["q"], comp, weight).alias("obj"),
            (-F.abs(s["p"] - p0)).alias("near"),
            (-s["p"]).alias("low"),
            s["p"].alias("price"),
            s["q"].alias("demand"),
        ),
    )
    ranked = F.array_max(scored)
    ok = (lo <= hi) & p0.isNotNull() & forecast.isNotNull() & slope.isNotNull()
    return F.when(
        ok,
        F.struct(
            ranked["price"].alias("price"),
            ranked["demand"].alias("demand"),
            (ranked["price"] * ranked["demand"]).alias("revenue"),
        ),
    )
