"""elastica: demand-based pricing as Spark DataFrame operators.

Every operator takes DataFrames keyed by ``series_id`` (one product at one
store) and returns DataFrames, so one plan prices every series at once.
Fitted models (price slopes, forecasts, anomaly detectors) are tables joined
back on the key rather than Python objects held on the driver.
"""

__version__ = "0.1.0"
