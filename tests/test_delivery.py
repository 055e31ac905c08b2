"""Causes of late deliveries and overdue orders, on orders made up for the test, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from marketlens import schemas
from marketlens.plans import delivery
from marketlens.sources.tables import from_frames

DAY = datetime(2020, 3, 1)


def _at(day):
    return None if day is None else DAY + timedelta(days=day)


def _tables(spark, **rows):
    """Tables with the given rows as dictionaries; columns not named are null, tables not named are empty."""
    return from_frames({name: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])], schema)
                        for name, schema in schemas.TABLES.items()})


def test_late_delivery_root_cause(spark):
    # order_id, days of approval, hand-over, delivery and promise. On time, both legs take two days at the median.
    orders = [(1, 0, 1, 2, 9), (2, 0, 2, 4, 9), (3, 0, 3, 6, 9), (4, 0, 8, 10, 9), (5, 0, 1, 11, 9), (6, 0, 5, 10, 9), (7, None, 3, 12, 9), (8, 0, None, 10, 9)]
    fm = spark.createDataFrame([(k, int(d > p), float(d - p), _at(d)) for k, _, _, d, p in orders],
                               "order_id long, is_delayed int, delivery_delay_days double, order_delivered_customer_date timestamp_ntz")
    dates = spark.createDataFrame([(k, _at(a), _at(h)) for k, a, h, *_ in orders],
                                  "order_id long, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in delivery.late_delivery_root_cause(fm, dates).collect()}
    assert got == {"hand-over": (2, 0.25, 1.0), "last mile": (1, 0.125, 2.0), "unknown": (2, 0.25, 2.0)}
    none = {tuple(r) for r in delivery.late_delivery_root_cause(fm.where("false"), dates).collect()}
    assert none == {(c, 0, None, None) for c in delivery.CAUSES}


def test_overdue_open_orders(spark):
    def order(k, status, promised, carrier=None, delivered=None, bought=0):
        return {"order_id": k, "customer_id": 1, "order_status": status, "order_purchase_timestamp": _at(bought),
                "order_delivered_carrier_date": _at(carrier), "order_delivered_customer_date": _at(delivered),
                "order_estimated_delivery_date": _at(promised)}

    orders = [order(1, "shipped", 5, carrier=2), order(1, "shipped", 5, carrier=2), order(2, " Processing", 9.5), order(3, " Canceled ", 5),
              order(4, "shipped", 5, delivered=7), order(5, "created", 10), order(6, "created", None, bought=10), order(7, "invoiced", 1)]
    items = [{"order_id": k, "order_item_id": n, "product_id": 1, "seller_id": s, "price": p, "freight_value": Decimal(1)}
             for k, n, s, p in [(1, 1, 8, Decimal(10)), (1, 2, 7, None), (2, 1, 9, Decimal(20)), (2, 1, 9, Decimal(20))]]
    payments = [{"order_id": 1, "payment_sequential": n, "payment_value": Decimal(n)} for n in (1, 2)]
    got = sorted(tuple(r) for r in delivery.overdue_open_orders(
        _tables(spark, market_orders=orders, order_items=items, order_payments=payments)).collect())
    assert got == [(1, "shipped", 7, "carrier", 5.0, Decimal(3)), (2, " Processing", 9, "seller", pytest.approx(0.5), Decimal(21)),
                   (7, "invoiced", None, "seller", 9.0, None)]


def test_deadlines_are_met_or_missed_by_each_seller_of_an_order(spark):
    def order(k, handed_over, delivered):
        return {"order_id": k, "customer_id": 1, "order_status": "delivered", "order_delivered_carrier_date": _at(handed_over),
                "order_delivered_customer_date": _at(delivered), "order_estimated_delivery_date": _at(10)}

    orders = [order(1, 3, 12), order(2, 3, 9), order(3, None, 12), order(4, 5, 11)]
    limits = [(1, 1, 7, 3), (1, 2, 8, 2.5), (1, 3, 8, 9), (2, 1, 7, 2), (2, 2, 8, None), (3, 1, 7, 1), (4, 1, 7, 6)]  # a hand-over at the limit is in time
    items = [{"order_id": k, "order_item_id": n, "seller_id": s, "shipping_limit_date": _at(limit)} for k, n, s, limit in limits]
    got = sorted(tuple(r) for r in delivery.seller_deadline_compliance(_tables(spark, market_orders=orders, order_items=items * 2)).collect())
    assert got == [(7, 3, 1, pytest.approx(1 / 3), 2, 2), (8, 1, 1, 1.0, 1, 0)]


def test_freight_is_compared_with_other_sellers_only(spark):
    orders = [{"order_id": k, "customer_id": k, "order_status": "delivered", "order_delivered_customer_date": _at(1), "order_estimated_delivery_date": _at(2)} for k in (1, 2)]
    lines = [(1, 7, 1, 10), (1, 7, 1, 20), (1, 8, 2, 6), (1, 9, 2, 8), (1, 9, 2, None), (2, 7, 1, 99), (2, 5, 4, 3), (2, 6, 4, 5)]
    items = [{"order_id": k, "order_item_id": n, "seller_id": s, "product_id": p, "freight_value": None if f is None else Decimal(f)} for n, (k, s, p, f) in enumerate(lines)]
    sellers = [{"seller_id": s, "seller_state": state} for s, state in ((7, "SP"), (8, "sp\t"), (9, " SP"), (6, ""))]  # seller 5 is unknown
    tables = _tables(spark, market_orders=orders, order_items=items, sellers=sellers, customers=[{"customer_id": 1, "customer_state": "RJ"}])
    products = spark.createDataFrame([(1, "Toys"), (2, "toys "), (3, "art")], "product_id long, product_category string")
    got = {r.seller_id: tuple(r)[1:] for r in delivery.seller_freight_benchmark(tables, products).collect()}
    # Seller 7's two lines face a mean of 7; no one else sends toys from SP to an unknown state.
    assert got == {7: (2, Decimal(30), 14.0, 16.0), 8: (1, Decimal(6), pytest.approx(38 / 3), pytest.approx(6 - 38 / 3)), 9: (1, Decimal(8), 12.0, -4.0),
                   5: (1, Decimal(3), 5.0, -2.0), 6: (1, Decimal(5), 3.0, 2.0)}
