"""eventflow: event-stream analytics as composable Spark DataFrame jobs.

Operators take and return DataFrames (``df.transform`` friendly); jobs in
``eventflow.plans`` read the raw tables and return one result each.
"""

__version__ = "0.1.0"
