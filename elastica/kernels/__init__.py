"""Numeric kernels run on one series inside a grouped pandas task.

Spark partitions the work by ``series_id`` and ships each series as one
Arrow batch; a kernel only sees arrays of that single series, whose length
is bounded by its number of days.
"""
