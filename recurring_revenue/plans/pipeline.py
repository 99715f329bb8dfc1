"""The revenue pipeline as one lazy object: raw extracts in, facts out.

Each property composes DataFrames, and Spark plans the whole chain at once,
pruning columns and pushing filters into the Parquet scans. Before an action,
only subscriptions and accounts are counted, to set the number of tasks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_revenue.config import ARR_CURRENCY, PRODUCTION_WINDOW, ReportingWindow
from recurring_revenue.operators import movements as mv
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.operators import staging as st
from recurring_revenue.operators import valuation as va
from recurring_revenue.operators.currencies import currency_code
from recurring_revenue.sources.raw import RawTables


class RevenuePipeline:
    """Staged relations, valued lines, snapshot and movements of one folder
    of raw extracts under one reporting window."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window: ReportingWindow = PRODUCTION_WINDOW,
        currency: str = ARR_CURRENCY,
    ):
        self.spark = spark
        self.root = root
        self.window = window
        self.currency = currency
        self.raw = RawTables(spark, root)

    # staged relations
    @property
    def accounts(self) -> DataFrame:
        return st.stage_accounts(self.raw.accounts)

    @property
    def products(self) -> DataFrame:
        return st.stage_products(self.raw.products)

    @property
    def subscriptions(self) -> DataFrame:
        return st.stage_subscriptions(self.raw.subscriptions)

    @property
    def subscription_lines(self) -> DataFrame:
        return st.stage_subscription_lines(self.raw.subscription_lines)

    @property
    def account_dimension(self) -> DataFrame:
        return st.account_dimension(self.accounts)

    # valuation
    @property
    def enriched_lines(self) -> DataFrame:
        return va.enrich_lines(self.subscription_lines, self.subscriptions, self.products)

    @property
    def valued_lines(self) -> DataFrame:
        return va.annualize_lines(self.enriched_lines, self.currency)

    # calendar
    @property
    def day_spine(self) -> DataFrame:
        return sn.day_spine(self.spark, self.window)

    @property
    def month_ends(self) -> DataFrame:
        return sn.month_ends(self.day_spine)

    @cached_property
    def month_end_frame(self) -> DataFrame:
        return sn.month_end_frame(self.spark, self.window)

    # facts
    @property
    def active_lines(self) -> DataFrame:
        return sn.active_lines(self.valued_lines, self.window)

    @property
    def snapshot(self) -> DataFrame:
        return sn.folded_snapshot(self.subscription_lines, self.subscriptions, self.products, self.window, self.currency)

    def proposed_snapshot(self, window: ReportingWindow | None = None) -> DataFrame:
        """The snapshot under the proposed definition, which counts a repeated
        line once and accepts the currency in any case and with blanks around
        it."""
        return sn.folded_snapshot(
            self.subscription_lines.dropDuplicates(["subscription_line_id"]),
            self.subscriptions.withColumn("currency", currency_code(F.col("currency"))),
            self.products,
            window or self.window,
            self.currency,
        )

    @property
    def arr_by_account(self) -> DataFrame:
        return mv.arr_by_account(self.snapshot)

    @property
    def movements(self) -> DataFrame:
        return mv.arr_movements(self.snapshot, self.account_dimension, self.window)

    @property
    def dense_balances(self) -> DataFrame:
        return mv.dense_balances(self.account_dimension, self.arr_by_account, self.window)
