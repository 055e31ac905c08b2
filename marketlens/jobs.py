"""Runnable jobs: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is the folder holding the six raw extracts (``<table>.parquet``). Jobs
that write (tables, exports, quarantine, curated copies) put their outputs under the
session's shared folder (``spark.checkpoint.dir``), in a sub-folder per input location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import DEFAULT
from marketlens.operators.lineage import materialize
from marketlens.plans import (
    approx,
    customers,
    delivery,
    finance,
    learning,
    master,
    payments,
    reach,
    revenue,
    reviews,
    risk,
    sellers,
)
from marketlens.plans.model import MaterializedModel, RevenueModel, refresh
from marketlens.session import location_key, work_dir
from marketlens.sources import buckets, quality, tables as sources
from marketlens.sources.exports import export_packs, export_reports
from marketlens.sources.outputs import write_table
from marketlens.sources.views import register_views


def _model(spark: SparkSession, location: str) -> RevenueModel:
    return RevenueModel(sources.load_tables(spark, location), DEFAULT)


def _fm(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).financial_metrics


def _products(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/products.parquet").dropDuplicates(["product_id"])


def output_dir(spark: SparkSession, location: str, *parts: str) -> str:
    """Where jobs over ``location`` write: ``<shared folder>/marketlens/<location key>/...``."""
    return work_dir(spark, location_key(location), *parts)


def _written_model(spark: SparkSession, location: str) -> MaterializedModel:
    """A model whose order and seller relations are written once, for jobs that read them several times."""
    return MaterializedModel(sources.load_tables(spark, location), output_dir(spark, location, "model"))


# Sources and sinks ----------------------------------------------------------------

def load_marketplace_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows read and distinct rows of each extract, after checking declared schemas."""
    return sources.load_report(sources.load_tables(spark, location))


def input_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Counts of the eight input checks; failing rows go to the quarantine folder."""
    return quality.input_quality_report(sources.load_tables(spark, location),
                                        output_dir(spark, location, "quarantine"))


def curated_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    """De-duplicated copies of the six extracts, with rows read and written."""
    return quality.curated_raw_tables(sources.load_tables(spark, location),
                                      output_dir(spark, location, "curated"))


def register_model_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the eight model relations as temp views; row count per view."""
    return register_views(_written_model(spark, location).views())


def export_reports_job(spark: SparkSession, location: str) -> DataFrame:
    """Write the five CSV reports; row count per report."""
    return export_reports(_written_model(spark, location).reports(), output_dir(spark, location, "exports"))


def revenue_model_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the whole model (tables, views, exports) and return the leadership report."""
    report, _views, exports = refresh(sources.load_tables(spark, location), output_dir(spark, location, "model"))
    exports.collect()
    return report


# Core model -----------------------------------------------------------------------

def master_orders(spark: SparkSession, location: str) -> DataFrame:
    """Build and write the master order table; return it as written."""
    return _written_model(spark, location).master_orders


def bucketed_master_orders(spark: SparkSession, location: str) -> DataFrame:
    """Store the extracts for joins by order, and build the master table from what is stored.

    Later runs can start from ``buckets.read_stored`` and then move no order, item, payment or review between machines.
    """
    size = buckets.buckets_for(spark, [f"{location.rstrip('/')}/{name}.parquet" for name in buckets.ORDER_TABLES])
    stored = buckets.store_tables(sources.load_tables(spark, location), output_dir(spark, location, "stored"), size)
    return master.master_orders(stored)


def master_validation(spark: SparkSession, location: str) -> DataFrame:
    return master.master_validation(_model(spark, location).master_orders)


def financial_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Build and write the financial metrics table; return it as written."""
    return _written_model(spark, location).financial_metrics


def monthly_financial_summary(spark: SparkSession, location: str) -> DataFrame:
    return finance.monthly_financial_summary(_fm(spark, location))


def quarterly_financial_summary(spark: SparkSession, location: str) -> DataFrame:
    return finance.quarterly_financial_summary(_fm(spark, location))


def month_completeness(spark: SparkSession, location: str) -> DataFrame:
    return finance.month_completeness(_fm(spark, location))


def headline_kpis(spark: SparkSession, location: str) -> DataFrame:
    return finance.headline_kpis(_fm(spark, location))


def seller_profitability(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).seller_profitability


def renegotiation_candidates(spark: SparkSession, location: str) -> DataFrame:
    return sellers.renegotiation_candidates(_model(spark, location).seller_profitability)


def segment_summary(spark: SparkSession, location: str) -> DataFrame:
    return sellers.segment_summary(_model(spark, location).seller_profitability)


def margin_uplift(spark: SparkSession, location: str) -> DataFrame:
    return sellers.margin_uplift(_model(spark, location).seller_profitability)


def priority_renegotiation_list(spark: SparkSession, location: str) -> DataFrame:
    return _priority_list(_model(spark, location))


def profit_growth_bridge(spark: SparkSession, location: str) -> DataFrame:
    return sellers.profit_growth_bridge(_fm(spark, location))


def seller_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return sellers.seller_cohort_retention(_fm(spark, location))


def _priority_list(model: RevenueModel) -> DataFrame:
    return sellers.priority_renegotiation_list(sellers.margin_uplift(model.seller_profitability), DEFAULT.priority_size)


def renegotiation_packs(spark: SparkSession, location: str) -> DataFrame:
    """Publish one CSV pack for each seller of the priority list, in place of all earlier packs; return all of them.

    Also reads the products table of ``location``.
    """
    model = _written_model(spark, location)
    items = model.tables.once("order_items", ["product_id", "price", "freight_value"], by=["order_id"])
    products = _products(spark, location)
    lines = sellers.product_line_profits(model.financial_metrics, items, products)
    packs = materialize(sellers.renegotiation_packs(_priority_list(model), model.seller_profitability, lines))
    export_packs(packs, output_dir(spark, location, "exports", "renegotiation_packs"), "seller_id")
    return packs


def cost_rate_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    return sellers.cost_rate_sensitivity(_fm(spark, location))


def seller_exit_impact(spark: SparkSession, location: str) -> DataFrame:
    model = _written_model(spark, location)
    return risk.seller_exit_impact(model.margin_risk_scores, model.financial_metrics)


def late_delivery_churn(spark: SparkSession, location: str) -> DataFrame:
    model = _model(spark, location)
    return customers.late_delivery_churn(model.financial_metrics, model.tables)


def seller_state_margin_mix(spark: SparkSession, location: str) -> DataFrame:
    """Also reads the products table of ``location``."""
    tables = sources.load_tables(spark, location)
    products = _products(spark, location)
    return sellers.seller_state_margin_mix(RevenueModel(tables, DEFAULT).financial_metrics,
                                           tables.once("order_items", ["product_id", "price", "freight_value"], by=["order_id"]), products)


def risk_score_drivers(spark: SparkSession, location: str) -> DataFrame:
    return risk.risk_score_drivers(_model(spark, location).margin_risk_scores)


def seller_operations(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).seller_operations


def regional_delay(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).regional_delay


def regional_delay_clean_states(spark: SparkSession, location: str) -> DataFrame:
    return delivery.regional_delay_clean_states(_fm(spark, location))


def delay_bucket_impact(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delay_bucket_impact(_fm(spark, location))


def delay_review_impact(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delay_review_impact(_fm(spark, location))


def late_delivery_root_cause(spark: SparkSession, location: str) -> DataFrame:
    tables = sources.load_tables(spark, location)
    orders = tables.once("market_orders", ["order_approved_at", "order_delivered_carrier_date"])
    return delivery.late_delivery_root_cause(RevenueModel(tables, DEFAULT).financial_metrics, orders)


def overdue_open_orders(spark: SparkSession, location: str) -> DataFrame:
    return delivery.overdue_open_orders(sources.load_tables(spark, location))


def seller_deadline_compliance(spark: SparkSession, location: str) -> DataFrame:
    return delivery.seller_deadline_compliance(sources.load_tables(spark, location))


def seller_freight_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Also reads the products table of ``location``."""
    return delivery.seller_freight_benchmark(sources.load_tables(spark, location), _products(spark, location))


def above_average_delay_regions(spark: SparkSession, location: str) -> DataFrame:
    return delivery.above_average_delay_regions(_model(spark, location).regional_delay, DEFAULT.min_orders)


def region_operations_export(spark: SparkSession, location: str) -> DataFrame:
    """Regional delay in export shape; also written as the ``region_operations`` CSV."""
    df = materialize(delivery.region_operations_export(_model(spark, location).regional_delay))
    export_reports({"region_operations": df}, output_dir(spark, location, "exports")).collect()
    return df


def monthly_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).monthly_revenue_trend


def revenue_volatility(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).revenue_volatility


def monthly_revenue_export(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue in export shape; also written as the ``monthly_revenue`` CSV."""
    df = materialize(revenue.monthly_revenue_export(_model(spark, location).monthly_revenue_trend))
    export_reports({"monthly_revenue": df}, output_dir(spark, location, "exports")).collect()
    return df


def revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    return revenue.revenue_concentration(_fm(spark, location))


def top_seller_share(spark: SparkSession, location: str) -> DataFrame:
    return revenue.top_seller_share(revenue.revenue_concentration(_fm(spark, location)), DEFAULT.top_sellers)


def margin_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).margin_risk_scores


def leadership_risk_report(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).leadership_risk_report


def risk_weight_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    return risk.risk_weight_sensitivity(_model(spark, location).margin_risk_scores)


def risk_score_history(spark: SparkSession, location: str) -> DataFrame:
    """Monthly risk snapshots, written as a history table; returned as written."""
    path = output_dir(spark, location, "model", "tables", "risk_score_history")
    return spark.read.parquet(write_table(risk.risk_score_history(_fm(spark, location)), path))


def risk_category_changes(spark: SparkSession, location: str) -> DataFrame:
    return risk.risk_category_changes(risk.risk_score_history(_fm(spark, location)))


# Further analyses -------------------------------------------------------------------

def seller_item_revenue(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return sellers.seller_item_revenue(m.tables, m.master_orders)


def multi_seller_orders(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return sellers.multi_seller_orders(m.tables, m.master_orders)


def seller_segment_by_quarter(spark: SparkSession, location: str) -> DataFrame:
    return sellers.seller_segment_by_quarter(_fm(spark, location))


def seller_segment_transitions(spark: SparkSession, location: str) -> DataFrame:
    return sellers.seller_segment_transitions(_fm(spark, location))


def customer_state_delay(spark: SparkSession, location: str) -> DataFrame:
    return delivery.customer_state_delay(_fm(spark, location))


def state_to_state_flows(spark: SparkSession, location: str) -> DataFrame:
    return delivery.state_to_state_flows(_fm(spark, location))


def state_monthly_delay_trend(spark: SparkSession, location: str) -> DataFrame:
    return delivery.state_monthly_delay_trend(_fm(spark, location))


def delivery_time_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_time_percentiles(_fm(spark, location))


def review_score_distribution(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return delivery.review_score_distribution(m.financial_metrics, m.tables)


def freight_burden_by_state(spark: SparkSession, location: str) -> DataFrame:
    return finance.freight_burden_by_state(_fm(spark, location))


def product_revenue_pareto(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return revenue.product_revenue_pareto(m.tables, m.master_orders)


def seller_monthly_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    return revenue.seller_monthly_revenue_trend(_fm(spark, location))


def seller_revenue_volatility(spark: SparkSession, location: str) -> DataFrame:
    return revenue.seller_revenue_volatility(revenue.seller_monthly_revenue_trend(_fm(spark, location)))


def repeat_buyer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return customers.repeat_buyer_cohorts(m.financial_metrics, m.tables)


def buyer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return customers.buyer_lifetime_value(m.financial_metrics, m.tables)


def city_order_summary(spark: SparkSession, location: str) -> DataFrame:
    return customers.city_order_summary(_fm(spark, location))


def payment_mix(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return payments.payment_mix(m.tables, m.master_orders)


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    m = _model(spark, location)
    return payments.payment_reconciliation(m.tables, m.master_orders)


def review_response_time(spark: SparkSession, location: str) -> DataFrame:
    return reviews.review_response_time(sources.load_tables(spark, location))


def order_status_by_month(spark: SparkSession, location: str) -> DataFrame:
    return finance.order_status_by_month(sources.load_tables(spark, location))


def approx_buyers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_buyers_by_month(sources.load_tables(spark, location))


def reach_by_month_range(spark: SparkSession, location: str) -> DataFrame:
    """Write one summary per month, and answer every range of months from the summaries."""
    model = _model(spark, location)
    summaries = write_table(reach.monthly_reach(model.financial_metrics, model.tables), output_dir(spark, location, "model", "tables", "monthly_reach"))
    return reach.reach_by_month_range(spark.read.parquet(summaries))


def approx_delivery_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return delivery.approx_delivery_percentiles(_fm(spark, location))


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_products(sources.load_tables(spark, location))


def approx_seller_segments(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_seller_segments(_fm(spark, location))


# Models ---------------------------------------------------------------------------------

def late_delivery_model(spark: SparkSession, location: str) -> DataFrame:
    """Late-arrival probability of orders purchased from the cut-off on (model and held-out
    ROC area written to the output folder)."""
    fitted = learning.late_delivery_model(_fm(spark, location), out_dir=output_dir(spark, location, "late_delivery"))
    return fitted.scores


def low_review_model(spark: SparkSession, location: str) -> DataFrame:
    """Low-review probability of reviewed orders purchased from the cut-off on."""
    fitted = learning.low_review_model(_fm(spark, location), out_dir=output_dir(spark, location, "low_review"))
    return fitted.scores


def delivery_days_model(spark: SparkSession, location: str) -> DataFrame:
    """Predicted purchase-to-delivery days of orders purchased from the cut-off on."""
    fitted = learning.delivery_days_model(_fm(spark, location), out_dir=output_dir(spark, location, "delivery_days"))
    return fitted.scores


def monthly_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Revenue forecast for the three purchase months after the last one."""
    return learning.monthly_revenue_forecast(_fm(spark, location))


def seller_clusters(spark: SparkSession, location: str) -> DataFrame:
    """k-means seller groups, with each seller's median segment alongside."""
    model = _model(spark, location)
    return learning.seller_clusters(model.seller_stats, model.seller_profitability,
                                    out_dir=output_dir(spark, location, "seller_clusters"))
