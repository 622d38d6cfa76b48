"""Selling options in turn, and returns after given days, against plain calculations."""

import datetime as dt
import math

import pandas as pd

from quantfold.operators import bars as B
from quantfold.operators import options as O
from quantfold.operators.timeseries import returns_after
from quantfold.plans import options


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def plain_account(offers: list, closes: dict, last: dt.date) -> list:
    """(sold_on, kind, quantity, settle_price, result) of one symbol, found by searching again after each sale."""
    sales, after, shares, paid = [], dt.date.min, 0, 0.0
    while True:
        kind = "call" if shares else "put"
        open_ = [o for o in offers if o["kind"] == kind and o["quote_date"] > after and (shares or o["quantity"] >= 1)]
        if not open_:
            return sales
        o = min(open_, key=lambda o: o["quote_date"])
        n = shares or 100 * o["quantity"]
        seen = [d for d in closes if o["quote_date"] <= d <= o["expiry"]]
        if not seen or o["expiry"] > last:
            return [*sales, (o["quote_date"], kind, n // 100, None, None)]
        price, result, after = closes[max(seen)], n * o["bid"], o["expiry"]
        if shares:
            result, shares = result + n * (min(price, o["strike"]) - paid), 0
        elif price < o["strike"]:
            shares, paid = n, o["strike"]
        sales.append((o["quote_date"], kind, n // 100, price, result))


def test_monthly_account_and_unsettled_sales(spark):
    offers = spark.createDataFrame(
        [("A", day(0), "put", 1, day(20), 10.0, 2, 1.0), ("A", day(20), "call", 2, day(40), 9.0, 1, 1.0), ("A", day(31), "call", 3, day(55), 9.0, 1, 0.5),
         ("A", day(60), "put", 4, day(90), 9.0, 1, 0.5), ("A", day(95), "put", 5, day(120), 9.0, 1, 0.5), ("B", day(0), "put", 6, day(20), 10.0, 1, 1.0)],
        "symbol string, quote_date date, kind string, quote_id long, expiry date, strike double, quantity long, bid double")
    closes = spark.createDataFrame([("A", day(-3), 50.0), ("A", day(19), 8.0), ("A", day(20), None), ("A", day(50), 12.0), ("A", day(80), None), ("B", day(-1), 9.0)],
                                   "symbol string, trade_date date, close double")
    sales = O.wheel_sales(O.with_settlement(offers, closes)).cache()
    got = {r.quote_id: (r.quantity, r.premium, r.settle_price, r.assigned, r.result) for r in sales.collect()}
    assert got == {1: (2, 200.0, 8.0, True, 200.0), 3: (2, 100.0, 12.0, True, -100.0), 4: (1, 50.0, None, None, None), 6: (1, 100.0, None, None, None)}
    months = [tuple(r)[1:] for r in O.monthly_account(sales, closes, 5000.0).collect()]
    # In January 200 shares bought at 10 are worth 8; in February they go at 9.
    assert months == [(2, 1, 300.0, 200.0, 10000.0 + 300 - 400), (1, 1, 100.0, -100.0, 10000.0 + 400 - 200), (1, 0, 50.0, 0.0, 10000.0 + 450 - 200)]


def test_returns_after_days(spark):
    closes = spark.createDataFrame([("A", day(d), c) for d, c in ((0, 1.0), (1, 2.0), (3, None), (4, 4.0), (20, 2.0))], "symbol string, trade_date date, close double")
    got = {(r.day - day(0)).days: r.return_1 for r in returns_after(closes, [1]).collect()}
    assert got == {**{d: 1.0 for d in range(-7, 0)}, 0: 1.0, 1: -0.5, 2: -0.5, 3: -0.5, **{d: None for d in range(13, 20)}}
