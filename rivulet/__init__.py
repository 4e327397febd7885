"""rivulet: ordered event processing on Spark.

Operators are plain functions over DataFrames (``op(df, ..., by=..., order_by=...)``).
Jobs in :mod:`rivulet.plans` read the raw tables of an ordered-event service and
return result DataFrames; :mod:`rivulet.streaming` runs the continuous forms.
"""

__version__ = "0.1.0"
