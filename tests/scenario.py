"""A small made-up history of two customers, two orders and two lines over four runs."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from vaultframe.sources.feeds import CUSTOMER_FEED, LINE_FEED, MASTER_FEED, ORDER_FEED, Feeds

T1 = datetime(2024, 1, 1, 0, 0)
T2 = datetime(2024, 1, 2, 6, 0)
T3 = datetime(2024, 1, 2, 18, 0)
T4 = datetime(2024, 1, 5, 0, 0)
LATE = timedelta(minutes=5)


def _customer(key, name, segment, balance, ts, arrived=None):
    return (key, name, "1 Main St", 3, "555-0100", D(balance), segment, None, "ERP", ts, arrived or ts + LATE)


def _order(key, cust, status, order_date, ts, arrived=None):
    return (key, cust, status, D("500.00"), order_date, "1-URGENT", "Clerk#1", 0, None, "ERP", ts, arrived or ts + LATE)


def _line(order, part, price, discount, ship, ts, arrived=None):
    return (
        order, part, 1, 1, D("1.00"), D(price), D(discount), D("0.00"), "N", "O", ship, None, None,
        "NONE", "AIR", None, "ERP", ts, arrived or ts + LATE,
    )


def scenario_feeds(spark) -> Feeds:
    customers = [
        _customer(1, "Acme", "BUILDING", "100.00", T1),
        _customer(5, "Bolt", "MACHINERY", "50.00", T1),
        _customer(5, "Bolt", "MACHINERY", "50.00", T1),  # an exact repeat inside one file
        _customer(1, "Acme", "BUILDING", "150.00", T2),
        _customer(5, "Bolt", "MACHINERY", "50.00", T2),
        _customer(1, "Acme", "AUTOMOBILE", "150.00", T3),
        _customer(5, "Bolt", "MACHINERY", "50.00", T3),
        _customer(1, "Acme", "AUTOMOBILE", "100.00", T4),
        _customer(5, "Bolt", "MACHINERY", "50.00", T4),
        # a second delivery of run T2 with other content, landing after T4: rejected
        _customer(1, "Acme", "RETAIL", "999.00", T2, arrived=T4 + timedelta(hours=3)),
        # a file stamped before the latest loaded run: rejected
        _customer(5, "Bolt", "RETAIL", "1.00", T3 + timedelta(hours=1), arrived=T4 + timedelta(hours=4)),
    ]
    orders = [_order(10, 1, "O", date(1995, 1, 6), T1), _order(11, 5, "O", date(1995, 1, 8), T1)]
    for ts in (T2, T3, T4):
        orders += [_order(10, 1, "F", date(1995, 1, 6), ts), _order(11, 5, "F", date(1995, 1, 8), ts)]
    lines = [
        _line(10, 7, "100.00", "0.10", date(1995, 1, 10), T1),
        _line(11, 7, "300.00", "0.00", date(1995, 1, 9), T1),
    ]
    for ts in (T2, T3, T4):
        lines += [
            _line(10, 7, "100.00", "0.20", date(1995, 1, 10), ts),
            _line(11, 7, "300.00", "0.00", date(1995, 1, 9), ts),
        ]
    masters = [("0001", "KEY_ACCOUNT", True, 11, ts, ts + LATE) for ts in (T1, T2, T3, T4)]
    masters += [("n/a", "TRADE", False, 12, ts, ts + LATE) for ts in (T1, T2, T3, T4)]
    return Feeds(
        customer=spark.createDataFrame(customers, CUSTOMER_FEED),
        order=spark.createDataFrame(orders, ORDER_FEED),
        line=spark.createDataFrame(lines, LINE_FEED),
        master=spark.createDataFrame(masters, MASTER_FEED),
    )
