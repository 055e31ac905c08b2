"""Seller segments, ranks and risk scores on sellers made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff, duckdb_over
from marketlens import schemas
from marketlens.plans import customers, finance, risk, sellers
from marketlens.sources.exports import export_packs
from marketlens.sources.tables import from_frames

STATS = [  # seller_id, total_revenue, avg_cm_pct
    (1, 400.0, 30.0), (2, 300.0, 10.0), (3, 200.0, 20.0), (4, 100.0, 25.0), (5, 100.0, 5.0),
]


@pytest.fixture(scope="module")
def profitability(spark):
    rows = [(i, "SP", "x", r, r / 2, r / 2, m, 1, 4.0) for i, r, m in STATS]
    stats = spark.createDataFrame(rows, "seller_id long, seller_state string, seller_city string, total_revenue double, total_cost double, "
                                        "total_profit double, avg_cm_pct double, order_count long, avg_review_score double")
    return sellers.profitability_from_stats(stats)


def test_segments_and_ranks(profitability):
    got = {r.seller_id: (r.seller_segment.split()[0], r.revenue_rank, r.margin_rank) for r in profitability.collect()}
    assert got == {1: ("Star", 1, 1), 2: ("Risk", 2, 4), 3: ("Star", 3, 3), 4: ("Growth", 4, 2), 5: ("Exit", 4, 5)}


def test_risk_scores_and_drivers(spark, profitability):
    late = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.5), (5, 2.0, 0.25)], "seller_id long, avg_delay_days double, delay_frequency double")
    scores = risk.margin_risk_scores(profitability, late)
    # Margin, delay and revenue, each scaled to 0-1 over all sellers, count 40, 35 and 25 points.
    want = {1: 25.0, 2: 40 * 0.8 + 35 + 25 * 2 / 3, 3: 40 * 0.4 + 25 / 3, 4: 40 * 0.2, 5: 40 + 17.5}
    assert {r.seller_id: r.margin_risk_score for r in scores.collect()} == pytest.approx(want)
    drivers = {r.seller_id: r.main_driver for r in risk.risk_score_drivers(scores).collect()}
    assert drivers == {1: "revenue", 2: "delay", 3: "margin", 4: "margin", 5: "margin"}


def test_cohort_retention(spark):
    fm = spark.sql("select * from values (1, date'2020-01-01'), (1, date'2020-03-01'), (2, date'2020-01-01'), (3, date'2020-02-01'), "
                   "(3, date'2020-02-01') t(seller_id, order_month)")
    got = sorted(tuple(r)[1:] for r in sellers.seller_cohort_retention(fm).collect())
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (1, 1, 0, 0.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5)]


def test_state_margin_mix(spark):
    fm = spark.sql("select * from values (1L, ' sp', 110.00BD, 1BD), (2L, 'SP', 10.00BD, 1BD), (3L, '', 5.00BD, null), (4L, ' ', 7.00BD, 1BD) "
                   "t(order_id, seller_state, revenue, profit)").selectExpr("*", "1L seller_id")
    items = spark.sql("select order_id, product_id, cast(price as decimal(18,2)) price, cast(freight as decimal(18,2)) freight_value from values "
                      "(1L, 1L, 80, 20), (1L, 2L, 10, null), (2L, 1L, 0, 0), (2L, 3L, null, 0), (3L, 1L, 5, 5), (4L, 9L, 0, 7) t(order_id, product_id, price, freight)")
    products = spark.sql("select * from values (1L, ' Toys '), (2L, 'toys'), (3L, '  ') t(product_id, product_category)")
    got = {(r.seller_state, r.product_line): tuple(r)[2:] for r in sellers.seller_state_margin_mix(fm, items, products).collect()}
    # Order 1 is all toys: 110 - 0.7 x 90 - 20 = 27. Order 2 has no prices, so each line gets half of 10.
    assert got == {("SP", "toys"): (2, 3, pytest.approx(115), 20, pytest.approx(32), pytest.approx(3200 / 115), pytest.approx(2000 / 115)),
                   ("SP", None): (1, 1, 5.0, 0, 5.0, 100.0, 0.0), (None, None): (1, 1, 7.0, 7, 0.0, 0.0, 100.0)}


def test_renegotiation_targets_and_uplift(profitability):
    assert [r.seller_id for r in sellers.renegotiation_candidates(profitability).collect()] == [2]
    summary = {r.seller_segment.split()[0]: r.seller_count for r in sellers.segment_summary(profitability).collect()}
    assert summary == {"Star": 2, "Risk": 1, "Growth": 1, "Exit": 1}
    uplift = sellers.margin_uplift(profitability)
    # The Stars' mean margin is 25%, so the Risk seller could earn 15% more of its 300.
    assert [tuple(r) for r in uplift.collect()] == [(2, 300.0, 10.0, 25.0, 15.0, 45.0, 45.0)]
    assert [r.seller_id for r in sellers.priority_renegotiation_list(uplift).collect()] == [2]


def test_leadership_report_rounds_and_recommends(spark, profitability):
    late = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.5), (5, 2.0, 0.25)], "seller_id long, avg_delay_days double, delay_frequency double")
    report = risk.leadership_risk_report(risk.margin_risk_scores(profitability, late), 2).collect()
    assert [(r.risk_rank, r.seller_id, r.margin_risk_score, r.risk_category, r.margin_pct, r.delay_rate_pct) for r in report] == [
        (1, 2, 83.7, "Critical", 10.0, 50.0), (2, 5, 57.5, "High", 5.0, 25.0)]


def test_exit_impact(spark):
    scores = spark.sql("select * from values (7L, 1, 'High'), (3L, 2, 'Low'), (5L, 2, 'Low') t(seller_id, risk_rank, risk_category)")
    fm = spark.sql("select seller_id, cast(revenue as decimal(28,2)) revenue, cast(profit as decimal(38,4)) profit, cast(cm as double) contribution_margin_pct, is_delayed "
                   "from values (7L, 10, 1, 10, 1), (7L, null, null, null, 0), (3L, 20, 5, 25, 1), (5L, 30, 6, 20, 0), (5L, 10, -1, -10, 1) t(seller_id, revenue, profit, cm, is_delayed)")
    got = sorted(tuple(r) for r in risk.seller_exit_impact(scores, fm).collect())
    assert got == [(1, 7, "High", 3, 60, 10, pytest.approx(35 / 3), pytest.approx(200 / 3)), (2, 3, "Low", 2, 40, 5, 5.0, 50.0), (3, 5, "Low", 0, 0, 0, None, None)]


def test_renegotiation_packs(spark, profitability):
    lines = spark.sql("select * from values (2L, 'toys', 100D, 10D), (2L, 'toys', 100D, 0D), (2L, null, 50D, 5D), (2L, 'art', 10D, 1D), (1L, 'toys', 100D, 40D), "
                      "(3L, 'toys', 300D, 40D), (1L, null, 10D, 1D), (4L, 'art', 10D, 9D) t(seller_id, product_line, revenue, profit)")
    listed = spark.createDataFrame([(2,)], "seller_id long")
    got = {r.product_line: tuple(r)[2:] for r in sellers.renegotiation_packs(listed, profitability, lines).collect()}
    assert got == {"toys": (200.0, 5.0, 20.0, 15.0, 30.0), None: (50.0, 10.0, 10.0, 0.0, 0.0), "art": (10.0, 10.0, None, None, None)}


def test_packs_of_sellers_no_longer_listed_disappear(spark, scratch_dir):
    path = f"{scratch_dir}/packs"
    for listed in ([(1, "toys", 2.5), (2, None, 1.0)], [(2, "art", 3.0), (3, "toys", None)]):
        export_packs(spark.createDataFrame(listed, "seller_id long, product_line string, uplift double"), path, "seller_id")
    back = spark.read.csv(path, header=True, schema="product_line string, uplift double, seller_id long")
    assert sorted(tuple(r) for r in back.collect()) == [("art", 3.0, 2), ("toys", None, 3)]
    assert spark.read.csv(f"{path}/seller_id=2", header=True).columns == ["product_line", "uplift"]


def test_returns_after_deliveries(spark):
    """Ties, several accounts of a person, wrong clocks and orders of any status."""
    def at(text):
        return dt.datetime.fromisoformat(text)

    people = [(1, 10), (2, 10), (3, 30), (4, 40), (5, 50)]
    placed = [(1, 1, "2020-01-01"), (2, 2, "2020-03-01"),       # back with another account
              (3, 3, "2020-01-01"), (4, 3, "2020-01-11"),       # the next order comes at the moment of delivery, not after it
              (5, 4, "2020-01-20"),                             # delivered before it was bought
              (6, 5, "2020-01-01"), (7, 5, "2020-07-09"), (8, 9, "2021-01-01")]
    delivered = [(1, 1, "2020-01-10", 0), (3, 3, "2020-01-11", 0), (5, 4, "2020-01-10", 1), (6, 5, "2020-01-11", 1), (2, 2, "2020-12-01", 1)]
    orders = spark.createDataFrame([(o, c, "shipped", at(t)) for o, c, t in placed] * 2, "order_id long, customer_id long, order_status string, order_purchase_timestamp timestamp_ntz")
    known = {"market_orders": orders, "customers": spark.createDataFrame(people, "customer_id long, customer_unique_id long")}
    frames = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    frames = {name: known[name].unionByName(df, allowMissingColumns=True) if name in known else df for name, df in frames.items()}
    bought = {o: at(t) for o, _, t in placed}
    fm = spark.createDataFrame([(o, c, bought[o], at(t), late) for o, c, t, late in delivered],
                               "order_id long, customer_id long, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, is_delayed int")
    # Order 7 comes exactly 180 days after the delivery of order 6; order 2 was delivered too late to count.
    assert tuple(customers.late_delivery_churn(fm, from_frames(frames)).first()) == (2, 2, 0.5, 0.5, 0.0)


def test_profit_change_by_cause(spark):
    orders = [(1, 2019, 100, 10), (1, 2019, 100, 30), (1, 2020, 150, 30), (1, 2020, 150, 30), (1, 2020, 150, 30), (1, 2021, 999, 999), (2, 2019, 50, -5),
              (3, 2020, 70, 7), (4, 2019, 0, -2), (4, 2020, 10, 1), (4, 2020, 10, None)]
    fm = spark.createDataFrame(orders, "seller_id long, order_year int, revenue int, profit int").selectExpr(
        "seller_id", "order_year", "cast(revenue as decimal(28,2)) revenue", "cast(profit as decimal(38,4)) profit")
    got = {r.seller_id: tuple(r)[1:] for r in sellers.profit_growth_bridge(fm).collect()}
    # Seller 1: one order more at 20 each, then 150 more revenue at 20%, then 450 at no better margin.
    assert got == {1: ("kept", 40, 90, 50, 20.0, pytest.approx(30), pytest.approx(0, abs=1e-9)), 2: ("lost", -5, 0, 5, None, None, None),
                   3: ("new", 0, 7, 7, None, None, None), 4: ("kept", -2, 1, 3, 0.0, 0.0, 3.0)}


def test_months_fill_up_as_orders_arrive(spark):
    fm = spark.sql("select order_month, order_delivered_customer_date, cast(revenue as decimal(28,2)) revenue, is_delayed from values "
                   "(date'2020-01-01', timestamp_ntz'2020-01-31 23:59:59', 10, 0), (date'2020-01-01', timestamp_ntz'2019-12-01 00:00:00', null, 0), "
                   "(date'2020-01-01', timestamp_ntz'2020-03-01 00:00:00', 5, 1), (date'2020-02-01', timestamp_ntz'2020-03-09 00:00:00', null, 1) "
                   "t(order_month, order_delivered_customer_date, revenue, is_delayed)")
    got = sorted((r.order_month.month, r.as_of_month.month, *tuple(r)[2:]) for r in finance.month_completeness(fm).collect())
    assert got == [(1, 1, 2, 10, 0.0, pytest.approx(2 / 3)), (1, 3, 3, 15, pytest.approx(1 / 3), 1.0), (2, 3, 1, 0, 1.0, 1.0)]
