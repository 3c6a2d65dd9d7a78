"""What moves demand besides the forecast: price, pooled over a product's stores, and the weather.

Demand is measured in percent of the series' mean, so that series of any size
compare. Every operator reduces rows per series, or per store and day, before
anything is grouped by store or product, so a large store or a popular product
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from elastica.operators.cleaning import CLEAN_SALES_CTE
from elastica.session import spread_if_large


def with_relative_demand(clean: DataFrame) -> DataFrame:
    """``clean`` with ``y``, demand in percent of the series' mean; null if that mean is 0."""
    mean = F.avg("quantity_sold").over(Window.partitionBy("series_id"))
    return clean.withColumn("y", F.when(mean > 0, 100.0 * F.col("quantity_sold") / mean))


def slope_and_error(n: Column, sxx: Column, sxy: Column, syy: Column) -> tuple[Column, Column]:
    """Least-squares slope with an intercept, and its standard error."""
    slope = sxy / sxx
    return slope, F.sqrt(F.greatest(syy - slope * sxy, F.lit(0.0)) / (n - 2) / sxx)


def store_weather_effect(clean: DataFrame) -> DataFrame:
    """Mean demand on sunny (rainy) days less that on other days, per store.

    A store's weather on a day is what its rows agree on; rows without a flag
    follow the others. Days on which they disagree, or say nothing, are left out.
    """
    days = with_relative_demand(clean).groupBy("store_id", "date").agg(
        *[F.when(F.min(c) == F.max(c), F.max(c)).alias(c) for c in ("is_sunny", "is_raining")],
        F.sum("y").alias("total"),
        F.count("y").alias("rows"),
    )

    def lift(flag: str) -> Column:
        mean = lambda on: F.sum(F.when(on, F.col("total"))) / F.nullif(F.sum(F.when(on, F.col("rows"))), F.lit(0))
        return mean(F.col(flag)) - mean(~F.col(flag))

    return days.groupBy("store_id").agg(
        F.count_if("is_sunny").alias("sunny_days"),
        F.count_if("is_raining").alias("rainy_days"),
        lift("is_sunny").alias("sunny_lift"),
        lift("is_raining").alias("rainy_lift"),
    )


def series_slopes(clean: DataFrame, max_price: float = 100.0, min_rows: int = 30) -> DataFrame:
    """``series_id, product_code, b, s``: each series' own price slope and its standard error."""
    q, p = F.col("quantity_sold").cast("double"), F.col("price")
    fits = clean.filter(p <= max_price).groupBy("series_id", "product_code").agg(
        F.count("*").alias("n"), F.avg(q).alias("mean"), F.min(p).alias("low"), F.max(p).alias("high"),
        F.regr_sxx(q, p).alias("sxx"), F.regr_sxy(q, p).alias("sxy"), F.regr_syy(q, p).alias("syy"),
    )
    slope, error = slope_and_error(F.col("n"), F.col("sxx"), F.col("sxy"), F.col("syy"))
    usable = fits.filter((F.col("n") >= min_rows) & (F.col("low") < F.col("high")) & (F.col("mean") > 0))
    scaled = usable.select("series_id", "product_code", (100.0 * slope / F.col("mean")).alias("b"), (100.0 * error / F.col("mean")).alias("s"))
    return scaled.filter(F.col("s") >= 1e-9)


def price_elasticity_by_product(slopes: DataFrame) -> DataFrame:
    """Random-effects pooling (DerSimonian and Laird) of ``series_slopes`` per product.

    ``between_std`` is how much the true slopes of a product's stores differ.
    """
    w = 1.0 / (F.col("s") * F.col("s"))
    sums = slopes.groupBy("product_code").agg(
        F.count("*").alias("n_series"), F.sum(w).alias("w1"), F.sum(w * w).alias("w2"), (F.sum(w * F.col("b")) / F.sum(w)).alias("m")
    )
    joined = slopes.join(sums, slopes["product_code"].eqNullSafe(sums["product_code"])).drop(slopes["product_code"])
    away = F.col("b") - F.col("m")
    spread = joined.groupBy("product_code", "n_series", "w1", "w2").agg(F.sum(w * away * away).alias("q"))
    excess = (F.col("q") - (F.col("n_series") - 1)) / (F.col("w1") - F.col("w2") / F.col("w1"))
    between = F.when(F.col("n_series") > 1, F.greatest(excess, F.lit(0.0))).otherwise(0.0)
    spread = spread.select(F.col("product_code").alias("_product"), between.alias("between"))
    pooled = slopes.join(spread, F.col("product_code").eqNullSafe(F.col("_product")))
    v = 1.0 / (F.col("s") * F.col("s") + F.col("between"))
    return pooled.groupBy("product_code").agg(
        F.count("*").alias("n_series"),
        (F.sum(v * F.col("b")) / F.sum(v)).alias("slope"),
        (1.0 / F.sqrt(F.sum(v))).alias("slope_std"),
        F.sqrt(F.first("between")).alias("between_std"),
    )


def slopes_for_pricing(policies: DataFrame, slopes: DataFrame, products: DataFrame) -> DataFrame:
    """A slope for every priced series: its own drawn towards its product's, or the product's if it has none."""
    own = slopes.select("series_id", "b", "s")
    joined = policies.select("series_id", "product_code").join(own, "series_id", "left").join(products, "product_code", "left")
    s2, t2 = F.col("s") * F.col("s"), F.col("between_std") * F.col("between_std")
    drawn = F.when(F.col("b").isNull(), F.col("slope")).otherwise((F.col("b") * t2 + F.col("slope") * s2) / (t2 + s2))
    return joined.select("series_id", "product_code", drawn.alias("slope"), F.col("b").isNotNull().alias("has_own_slope"))


def price_effect_did(clean: DataFrame, max_change: float = 0.3) -> DataFrame:
    """Effect of day-to-day price changes on demand per product, less what moved the store's other series.

    Changes above ``max_change`` of the earlier price count only as controls.
    """
    along = Window.partitionBy("series_id").orderBy("date")
    before = lambda c: F.when(F.lag("date").over(along) == F.date_sub("date", 1), F.lag(c).over(along))
    rows = with_relative_demand(spread_if_large(clean, "series_id")).filter(F.col("y").isNotNull())
    moves = rows.select(
        "store_id", "product_code", "date", before("price").alias("earlier"),
        (F.col("price") - before("price")).alias("dp"), (F.col("y") - before("y")).alias("dy"),
    ).filter(F.col("earlier").isNotNull())
    day = Window.partitionBy("store_id", "date")
    joined = spread_if_large(moves, "store_id", "date").select(
        "*", F.sum("dy").over(day).alias("total"), F.count("*").over(day).alias("series")
    )
    kept = joined.filter((F.col("series") > 1) & (F.round(F.abs("dp") / F.col("earlier"), 6) <= max_change))
    freed, dp = F.col("dy") - (F.col("total") - F.col("dy")) / (F.col("series") - 1), F.col("dp")
    fits = kept.groupBy("product_code").agg(
        F.count("*").alias("n"), F.min(dp).alias("low"), F.max(dp).alias("high"),
        F.regr_sxx(freed, dp).alias("sxx"), F.regr_sxy(freed, dp).alias("sxy"), F.regr_syy(freed, dp).alias("syy"),
    ).filter((F.col("n") >= 3) & (F.col("low") < F.col("high")))
    effect, error = slope_and_error(F.col("n"), F.col("sxx"), F.col("sxy"), F.col("syy"))
    return fits.select("product_code", "n", effect.alias("effect"), error.alias("effect_std"))


def cross_price_effects(clean: DataFrame, max_change: float = 0.3, min_pairs: int = 30) -> DataFrame:
    """How a product's demand moves with its own price and with that of another product at the same store.

    Day-to-day changes of demand (percent of the series' mean) are regressed on
    the price changes of both products over all stores. A store sells each product
    once, so a row meets at most as many others as there are products, and the
    pairs are summed before they are shuffled. Changes above ``max_change`` of the
    earlier price are left out.
    """
    along = Window.partitionBy("series_id").orderBy("date")
    before = lambda c: F.when(F.lag("date").over(along) == F.date_sub("date", 1), F.lag(c).over(along))
    moves = with_relative_demand(clean).filter(F.col("y").isNotNull()).select(
        "store_id", "date", "series_id", "product_code", before("price").alias("earlier"),
        (F.col("price") - before("price")).alias("dp"), (F.col("y") - before("y")).alias("dy"),
    )
    moves = moves.filter(F.round(F.abs(F.col("dp")) / F.col("earlier"), 6) <= max_change).drop("earlier")
    others = moves.select("store_id", "date", F.col("series_id").alias("_other"), F.col("product_code").alias("other_product"), F.col("dp").alias("dz"))
    pairs = moves.join(others, ["store_id", "date"]).filter(F.col("series_id") != F.col("_other"))
    covariance = {f"{a}{b}": F.covar_pop(f"d{a}", f"d{b}").alias(f"{a}{b}") for a, b in ("pp", "zz", "yy", "pz", "py", "zy")}
    fits = pairs.groupBy("product_code", "other_product").agg(F.count("*").alias("n"), *covariance.values())
    pp, zz, yy, pz, py, zy = map(F.col, covariance)
    free = pp * zz - pz * pz
    own, cross = (zz * py - pz * zy) / free, (pp * zy - pz * py) / free
    left = F.greatest(yy - own * py - cross * zy, F.lit(0.0))
    unique = fits.filter((F.col("n") >= min_pairs) & (free > 1e-9 * pp * zz))
    return unique.select(
        "product_code", "other_product", "n", own.alias("own_effect"), cross.alias("cross_effect"),
        F.sqrt(left * pp / free / (F.col("n") - 3)).alias("cross_std"),
    )


STORE_WEATHER_EFFECT_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """,
weather AS (
  SELECT store_id, date,
         CASE WHEN count(DISTINCT is_sunny) = 1 THEN bool_or(is_sunny) END AS sunny,
         CASE WHEN count(DISTINCT is_raining) = 1 THEN bool_or(is_raining) END AS rainy
  FROM clean GROUP BY store_id, date),
days AS (
  SELECT store_id, count_if(sunny) AS sunny_days, count_if(rainy) AS rainy_days FROM weather GROUP BY store_id),
demand AS (
  SELECT store_id, date, 100.0 * quantity_sold / nullif(avg(quantity_sold) OVER (PARTITION BY series_id), 0) AS y FROM clean)
SELECT c.store_id, any_value(d.sunny_days) AS sunny_days, any_value(d.rainy_days) AS rainy_days,
       avg(c.y) FILTER (w.sunny) - avg(c.y) FILTER (NOT w.sunny) AS sunny_lift,
       avg(c.y) FILTER (w.rainy) - avg(c.y) FILTER (NOT w.rainy) AS rainy_lift
FROM demand c JOIN weather w ON c.store_id IS NOT DISTINCT FROM w.store_id AND c.date = w.date
JOIN days d ON d.store_id IS NOT DISTINCT FROM c.store_id
GROUP BY c.store_id
"""
)

PRICE_ELASTICITY_BY_PRODUCT_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """,
demand AS (
  SELECT series_id, product_code, price, 100.0 * quantity_sold / nullif(avg(quantity_sold) OVER (PARTITION BY series_id), 0) AS y
  FROM clean WHERE price <= 100),
fits AS (
  SELECT series_id, product_code, regr_slope(y, price) AS b,
         sqrt(greatest(regr_syy(y, price) - regr_sxy(y, price) ^ 2 / regr_sxx(y, price), 0) / (count(*) - 2) / regr_sxx(y, price)) AS s
  FROM demand GROUP BY series_id, product_code
  HAVING count(*) >= 30 AND min(price) < max(price) AND count(y) > 0),
weighted AS (
  SELECT *, 1 / s ^ 2 AS w, sum(b / s ^ 2) OVER p / sum(1 / s ^ 2) OVER p AS m, count(*) OVER p AS k
  FROM fits WHERE s >= 1e-9 WINDOW p AS (PARTITION BY product_code)),
spread AS (
  SELECT product_code, CASE WHEN any_value(k) = 1 THEN 0
         ELSE greatest(0, (sum(w * (b - m) ^ 2) - (any_value(k) - 1)) / (sum(w) - sum(w ^ 2) / sum(w))) END AS between_var
  FROM weighted GROUP BY product_code)
SELECT f.product_code, count(*) AS n_series, sum(b / (s ^ 2 + between_var)) / sum(1 / (s ^ 2 + between_var)) AS slope,
       1 / sqrt(sum(1 / (s ^ 2 + between_var))) AS slope_std, sqrt(any_value(between_var)) AS between_std
FROM weighted f JOIN spread g ON f.product_code IS NOT DISTINCT FROM g.product_code
GROUP BY f.product_code
"""
)

PRICE_EFFECT_DID_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """,
demand AS (
  SELECT *, 100.0 * quantity_sold / nullif(avg(quantity_sold) OVER (PARTITION BY series_id), 0) AS y FROM clean),
moves AS (
  SELECT b.series_id, b.store_id, b.product_code, b.date, a.price AS earlier, b.price - a.price AS dp, b.y - a.y AS dy
  FROM demand a JOIN demand b ON a.series_id = b.series_id AND a.date + 1 = b.date WHERE a.y IS NOT NULL),
freed AS (
  SELECT *, dy - (sum(dy) OVER d - dy) / nullif(count(*) OVER d - 1, 0) AS z FROM moves WINDOW d AS (PARTITION BY store_id, date))
SELECT product_code, count(*) AS n, regr_slope(z, dp) AS effect,
       sqrt(greatest(regr_syy(z, dp) - regr_sxy(z, dp) ^ 2 / regr_sxx(z, dp), 0) / (count(*) - 2) / regr_sxx(z, dp)) AS effect_std
FROM freed WHERE z IS NOT NULL AND round(abs(dp) / earlier, 6) <= 0.3
GROUP BY product_code HAVING count(*) >= 3 AND min(dp) < max(dp)
"""
)

CROSS_PRICE_EFFECTS_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """,
relative AS (
  SELECT *, 100.0 * quantity_sold / nullif(avg(quantity_sold) OVER (PARTITION BY series_id), 0) AS y FROM clean),
change AS (
  SELECT a.store_id, a.date, a.series_id, a.product_code, a.price - b.price AS dp, a.y - b.y AS dy
  FROM relative a JOIN relative b ON b.series_id = a.series_id AND b.date = a.date - 1
  WHERE a.y IS NOT NULL AND round(abs(a.price - b.price) / b.price, 6) <= 0.3),
pair AS (
  SELECT a.product_code, b.product_code AS other_product, a.dy, a.dp, b.dp AS dz
  FROM change a JOIN change b ON b.store_id = a.store_id AND b.date = a.date AND b.series_id <> a.series_id),
-- The part of each product's price changes that the other's do not explain gives its slope.
fit AS (
  SELECT product_code, other_product, count(*) AS n, regr_slope(dp, dz) AS p_on_z, regr_slope(dz, dp) AS z_on_p,
         avg(dp) AS mp, avg(dz) AS mz, avg(dy) AS my FROM pair GROUP BY ALL HAVING count(*) >= 30),
slope AS (
  SELECT product_code, other_product, n, any_value(mp) AS mp, any_value(mz) AS mz, any_value(my) AS my,
         sum((dp - mp - p_on_z * (dz - mz)) * dy) / sum((dp - mp - p_on_z * (dz - mz)) ** 2) AS own_effect,
         sum((dz - mz - z_on_p * (dp - mp)) * dy) / sum((dz - mz - z_on_p * (dp - mp)) ** 2) AS cross_effect,
         sum((dz - mz - z_on_p * (dp - mp)) ** 2) AS free
  FROM pair JOIN fit USING (product_code, other_product) GROUP BY ALL)
SELECT product_code, other_product, n, own_effect, cross_effect,
       sqrt(sum((dy - my - own_effect * (dp - mp) - cross_effect * (dz - mz)) ** 2) / (n - 3) / free) AS cross_std
FROM pair JOIN slope USING (product_code, other_product) GROUP BY product_code, other_product, n, own_effect, cross_effect, free
"""
)
