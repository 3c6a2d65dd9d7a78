"""Small made-up tables for worked cases."""

import datetime as dt

from elastica.schemas import DAILY_SALES

DAY = dt.date(2024, 3, 4)
POLICY = (
    "series_id string, store_id long, product_code string, min_price double, max_price double, max_change double, "
    "break_even_price double, base_price double, competitor_price double, competitor_weight double"
)


def at(day, hour=0):
    return dt.datetime.combine(DAY, dt.time()) + dt.timedelta(days=day, hours=hour)


def sales(spark, rows):
    """Made-up sales from (series, day, price, quantity, load instant)."""
    names = [f.name for f in DAILY_SALES.fields]
    given = lambda s, k, p, q, loaded: {
        "series_id": s, "store_id": 1, "product_code": "x", "date": DAY + dt.timedelta(days=k), "price": p, "quantity_sold": q,
        "revenue": None if p is None or q is None else p * q, "is_raining": False, "is_sunny": k % 3 == 0, "temperature": 60.0,
        "day_of_week": 0, "is_weekend": False, "month": 3, "year": (DAY + dt.timedelta(days=k)).year, "loaded_at": loaded,
    }
    return spark.createDataFrame([tuple(given(*r)[n] for n in names) for r in rows], DAILY_SALES)


def policies(spark, *series):
    return spark.createDataFrame([(s, 1, "x", *[None] * 6, 0.3) for s in series], POLICY)
