"""The whole revenue model over one set of raw tables, built once and shared by its reports.

``RevenueModel`` builds each relation lazily and at most once. ``refresh`` materializes
the order-level financial metrics and the seller-grain relations as tables under an
output folder (cutting lineage, so every later report reads a few files instead of
re-running the joins), registers the eight model views, writes the five exports and
returns the leadership risk report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from marketlens.config import DEFAULT, ModelConfig
from marketlens.operators.lineage import materialize
from marketlens.plans import delivery, master, revenue, risk, sellers
from marketlens.sources.exports import export_reports
from marketlens.sources.outputs import publish, write_table
from marketlens.sources.tables import MarketTables
from marketlens.sources.views import register_views

VIEW_NAMES = [
    "master_orders", "financial_metrics", "seller_profitability", "seller_operations", "regional_delay",
    "monthly_revenue_trend", "revenue_volatility", "margin_risk_scores",
]

REPORT_NAMES = ["monthly_revenue", "region_operations", "seller_financials", "seller_operations",
                "seller_risk_scores"]


class RevenueModel:
    """Lazily built relations of the revenue model over ``tables``."""

    def __init__(self, tables: MarketTables, config: ModelConfig = DEFAULT):
        self.tables = tables
        self.config = config

    @cached_property
    def master_orders(self) -> DataFrame:
        return master.master_orders(self.tables)

    @cached_property
    def financial_metrics(self) -> DataFrame:
        return master.financial_metrics(self.master_orders, self.config)

    @cached_property
    def seller_stats(self) -> DataFrame:
        """Seller-grain statistics, written once: every seller relation reads them."""
        return materialize(sellers.seller_stats(self.financial_metrics))

    @cached_property
    def seller_profitability(self) -> DataFrame:
        return sellers.profitability_from_stats(self.seller_stats, self.config)

    @cached_property
    def seller_operations(self) -> DataFrame:
        return delivery.operations_from_stats(self.seller_stats, self.config)

    @cached_property
    def regional_delay(self) -> DataFrame:
        return delivery.regional_delay(self.financial_metrics, self.config)

    @cached_property
    def monthly_revenue_trend(self) -> DataFrame:
        return revenue.monthly_revenue_trend(self.financial_metrics, self.config)

    @cached_property
    def revenue_volatility(self) -> DataFrame:
        return revenue.revenue_volatility(self.monthly_revenue_trend, self.config)

    @cached_property
    def margin_risk_scores(self) -> DataFrame:
        return risk.margin_risk_scores(self.seller_profitability, self.seller_operations, self.config)

    @cached_property
    def leadership_risk_report(self) -> DataFrame:
        return risk.leadership_risk_report(self.margin_risk_scores, self.config.report_size)

    def views(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in VIEW_NAMES}

    def reports(self) -> dict[str, DataFrame]:
        return {
            "monthly_revenue": revenue.monthly_revenue_export(self.monthly_revenue_trend),
            "region_operations": delivery.region_operations_export(self.regional_delay),
            "seller_financials": self.seller_profitability,
            "seller_operations": self.seller_operations,
            "seller_risk_scores": self.margin_risk_scores,
        }


class MaterializedModel(RevenueModel):
    """A model whose order-level and seller-level relations are read from written tables."""

    def __init__(self, tables: MarketTables, target: str, config: ModelConfig = DEFAULT):
        super().__init__(tables, config)
        self.target = target.rstrip("/")
        self._written: dict[str, str] = {}

    def _materialize(self, name: str, df: DataFrame) -> DataFrame:
        self._written[name] = write_table(df, f"{self.target}/tables/{name}")
        return df.sparkSession.read.parquet(self._written[name])

    def publish(self) -> None:
        """Write all tables of the model, then publish each at ``<target>/tables/<name>``; the model reads them from there."""
        _ = self.margin_risk_scores, self.seller_operations  # built from all the others
        spark = self.tables.market_orders.sparkSession
        published = {name: publish(spark, version, f"{self.target}/tables/{name}") for name, version in self._written.items()}
        for name in [n for n, value in vars(self).items() if isinstance(value, DataFrame)]:
            del self.__dict__[name]
        vars(self).update({name: spark.read.parquet(path) for name, path in published.items()})

    @cached_property
    def master_orders(self) -> DataFrame:
        return self._materialize("master_orders", master.master_orders(self.tables))

    @cached_property
    def financial_metrics(self) -> DataFrame:
        return self._materialize("financial_metrics",
                                 master.financial_metrics(self.master_orders, self.config))

    @cached_property
    def seller_stats(self) -> DataFrame:
        return self._materialize("seller_stats", sellers.seller_stats(self.financial_metrics))

    @cached_property
    def seller_profitability(self) -> DataFrame:
        return self._materialize("seller_profitability",
                                 sellers.profitability_from_stats(self.seller_stats, self.config))

    @cached_property
    def seller_operations(self) -> DataFrame:
        return self._materialize("seller_operations",
                                 delivery.operations_from_stats(self.seller_stats, self.config))

    @cached_property
    def margin_risk_scores(self) -> DataFrame:
        return self._materialize("margin_risk_scores", risk.margin_risk_scores(
            self.seller_profitability, self.seller_operations, self.config))


def refresh(tables: MarketTables, target: str, config: ModelConfig = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild the model under ``target``: tables, eight views, five exports.

    Returns (leadership report, view row counts, export row counts). A rerun replaces
    every earlier output, and one that fails while it computes leaves them as they were.
    """
    model = MaterializedModel(tables, target, config)
    model.publish()
    views = register_views(model.views())
    exports = export_reports(model.reports(), f"{target}/exports")
    return materialize(model.leadership_risk_report), views, exports
