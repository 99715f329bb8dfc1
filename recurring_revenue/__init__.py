"""Annual recurring revenue (ARR) analytics on Spark.

From raw CRM extracts (accounts, products, subscriptions, subscription lines
and their commercial lineage) this package builds month-end Ending ARR,
classifies each account's monthly change, answers metric queries that never
sum a balance across time, and checks and reconciles the results. Every step
is a function from DataFrames to DataFrames with exact decimal money.
"""

from recurring_revenue.config import ARR_CURRENCY, PRODUCTION_WINDOW, ReportingWindow, WindowError

__all__ = ["ARR_CURRENCY", "PRODUCTION_WINDOW", "ReportingWindow", "WindowError"]
