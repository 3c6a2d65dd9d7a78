"""Streaming jobs across restarts: sales ingest equals the batch load; the anomaly stream marks late rows.

The sales rows are made up for the tests: restatements, late rows, an exact
repeat, a latest load with a bad price and a demand spike.
"""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd

from elastica.operators import anomaly, cleaning
from elastica.schemas import DAILY_SALES, OVERRIDE_REQUESTS, RECOMMENDATION_LOG
from elastica.streaming import anomaly_check, overrides, sales_ingest


def _row(series, day, qty, price, loaded):
    d = dt.date(2024, 3, 1) + dt.timedelta(days=day)
    return {
        "series_id": series, "store_id": 1, "product_code": series[-7:], "date": d, "price": price,
        "quantity_sold": qty, "revenue": None if price is None else price * qty, "is_raining": False,
        "is_sunny": True, "temperature": 70.0, "day_of_week": d.weekday(), "is_weekend": d.weekday() >= 5,
        "month": d.month, "year": d.year, "loaded_at": dt.datetime(2024, 3, 2) + dt.timedelta(days=loaded),
    }


def _write(spark, rows, folder):
    spark.createDataFrame(pd.DataFrame(rows), DAILY_SALES).coalesce(1).write.parquet(folder)


def test_stream_equals_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    source, changes, ckpt = (os.path.join(root, x) for x in ("in", "changes", "ckpt"))
    first = [_row("1-WX-0001", d, 100 + d, 15.0, d) for d in range(5)] + [
        _row("2-WX-0002", d, 50, 12.0, d) for d in range(3)
    ]
    second = [
        _row("1-WX-0001", 2, 999, 15.5, 10),  # restatement: the later load wins
        _row("1-WX-0001", 5, 105, 15.0, 10),
        _row("2-WX-0002", 1, 50, 12.0, 1),  # exact repeat of an earlier row
        _row("2-WX-0002", 0, 40, None, 11),  # later load with no price: the day is quarantined
        _row("2-WX-0002", 3, 60, 12.0, 11),
    ]
    _write(spark, first, os.path.join(source, "part-0"))
    sales_ingest.start_sales_ingest(spark, source + "/*", changes, ckpt)
    _write(spark, second, os.path.join(source, "part-1"))
    sales_ingest.start_sales_ingest(spark, source + "/*", changes, ckpt)
    sales_ingest.start_sales_ingest(spark, source + "/*", changes, ckpt)  # nothing new: no change

    clean, quarantine = sales_ingest.publish_history(spark, changes, os.path.join(root, "history"))
    streamed = clean.toPandas()
    batch = cleaning.clean_sales(spark.createDataFrame(pd.DataFrame(first + second), DAILY_SALES)).toPandas()
    key = ["series_id", "date"]
    streamed = streamed.sort_values(key).reset_index(drop=True)
    batch = batch[streamed.columns].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(streamed, batch, check_dtype=False)
    assert len(streamed) == 6 + 3
    restated = streamed[(streamed.series_id == "1-WX-0001") & (streamed.date == dt.date(2024, 3, 3))]
    assert restated.quantity_sold.iloc[0] == 999
    assert list(quarantine.toPandas().reason) == ["bad_price"]


def test_anomaly_stream_marks_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-anomaly-")
    source, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    # 60 training days before the cutoff (2024-04-30), then arrivals after it.
    history = [_row("1-WX-0001", d, 100 + (d % 7) * 3, 15.0, d) for d in range(60)]
    series = cleaning.to_series(cleaning.clean_sales(spark.createDataFrame(pd.DataFrame(history), DAILY_SALES)))
    paths = anomaly_check.fit_stream_model(series, "2024-04-30", os.path.join(root, "model"))
    restated = [_row("1-WX-0001", 61, 700, 15.0, 66)]  # stands before the first load of its day
    first = restated + [_row("1-WX-0001", d, 110, 15.0, d) for d in (64, 61, 60, 63)]
    second = [
        _row("1-WX-0001", 62, 110, 15.0, 70),  # first arrival, but day 64 is already accepted: late
        _row("1-WX-0001", 63, 500, 15.0, 70),  # restatement of an accepted day: no new row
        _row("1-WX-0001", 65, 400, 15.0, 70),  # a spike, scored
    ]
    _write(spark, first, os.path.join(source, "part-0"))
    anomaly_check.start_anomaly_stream(spark, source + "/*", paths, "2024-04-30", out, ckpt)
    _write(spark, second, os.path.join(source, "part-1"))
    anomaly_check.start_anomaly_stream(spark, source + "/*", paths, "2024-04-30", out, ckpt)
    got = anomaly_check.read_stream_scores(spark, out).toPandas().sort_values("date")
    day = {(r.date - dt.date(2024, 3, 1)).days: r for r in got.itertuples()}
    assert sorted(day) == [60, 61, 62, 63, 64, 65]
    assert day[62].status == "late" and pd.isna(day[62].score)
    assert day[63].quantity_sold == day[61].quantity_sold == 110
    assert all(day[d].status == "scored" for d in (60, 61, 63, 64, 65))
    assert day[65].is_anomaly and not day[60].is_anomaly


def test_arrivals_are_judged_as_in_batch_with_one_state_for_many_series(spark, monkeypatch):
    monkeypatch.setattr(anomaly_check, "BUCKETS", 1)
    root = tempfile.mkdtemp(prefix="stream-anomaly-")
    demand = lambda s, d: 100 + (d * d + 31 * s) % 17 * 3
    rows = [_row(f"{s}-WX-000{s}", d, demand(s, d), 15.0, d) for s in (1, 2, 3) for d in range(70)]
    series = cleaning.to_series(cleaning.clean_sales(spark.createDataFrame(pd.DataFrame(rows), DAILY_SALES)))
    paths = anomaly_check.fit_stream_model(series, "2024-04-30", f"{root}/model")
    for part, days in enumerate((range(60, 66), range(66, 70))):
        _write(spark, [r for r in rows if (r["date"] - dt.date(2024, 3, 1)).days in days], f"{root}/in/part-{part}")
        query = anomaly_check.start_anomaly_stream(spark, f"{root}/in/*", paths, "2024-04-30", f"{root}/out", f"{root}/ckpt")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    got = anomaly_check.read_stream_scores(spark, f"{root}/out").toPandas().sort_values(["series_id", "date"])
    batch = anomaly.anomaly_labels(series, "2024-04-30").toPandas().sort_values(["series_id", "ds"])
    assert len(got) == 30 and np.allclose(got[["score", "threshold"]], batch[["score", "threshold"]])
    assert list(got.is_anomaly) == list(batch.is_anomaly)


def test_override_requests_count_once_with_one_state_for_many(spark, monkeypatch):
    """Made-up requests: a copy in the same file, where the earlier one counts, and a retry after a restart."""
    monkeypatch.setattr(overrides, "BUCKETS", 1)
    root = tempfile.mkdtemp(prefix="stream-overrides-")
    at = lambda hour: dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)
    blank = {f.name: None for f in OVERRIDE_REQUESTS.fields}
    request = lambda name, price, hour: tuple((blank | {"request_id": name, "recommendation_id": "r", "human_price": price, "submitted_at": at(1), "received_at": at(hour)}).values())
    log = spark.createDataFrame([tuple(({f.name: None for f in RECOMMENDATION_LOG.fields} | {"recommendation_id": "r", "series_id": "s", "issued_at": at(0), "optimal_price": 9.0}).values())], RECOMMENDATION_LOG)
    for part, arrived in enumerate(([request("a", 5.0, 3), request("a", 4.0, 2), request("b", -1.0, 2)], [request("a", 6.0, 5), request("c", 7.0, 5)])):
        spark.createDataFrame(arrived, OVERRIDE_REQUESTS).coalesce(1).write.parquet(f"{root}/in/{part}")
        query = overrides.start_override_stream(spark, f"{root}/in/*", log, f"{root}/judged", f"{root}/feedback", f"{root}/ckpt")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    judged = {(r.request_id, r.human_price, r.status) for r in overrides.read_judged(spark, f"{root}/judged").collect()}
    assert judged == {("a", 4.0, "OVERRIDDEN"), ("b", -1.0, "REJECTED"), ("c", 7.0, "OVERRIDDEN")}
    assert overrides.read_judged(spark, f"{root}/judged").count() == 3
