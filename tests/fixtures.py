"""A small, hand-checked set of order-line deliveries.

All rows are made up for the tests.  They include a redelivered line whose
later values win, an exact repeat, an impossible date, a line whose latest
delivery has a broken date, zero-padded and unpadded dates, a month without
sales, tied customers, a NULL customer, a NULL product and a half-cent value.

Current lines (latest delivery per row_id with a valid date)::

    row  customer  product  category/sub       region   date        sales  profit   discount
    1    A         P1       Furniture/Chairs   West     2016-01-15  100    20       0.10
    2    B         P2       Office/Paper       East     2016-01-20  100    -10      0.20
    5    C         P3       Tech/Phones        Central  2016-03-07  50     5.005    0.005
    6    NULL      P3       Tech/Phones        South    2016-03-09  10     1        0
    7    D         NULL     -                  West     2017-01-02  0      0        NULL

Rows 3 (2/30/2015) and 4 (latest delivery dated ``n/a``) are not current lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from salesmart.sources.tables import ORDER_LINES_SCHEMA

T1 = dt.datetime(2016, 4, 1, 0, 0, 0)
T2 = dt.datetime(2016, 5, 1, 0, 0, 0)


def _line(row_id, order_id, order_date, customer, product, category, sub, region, sales, profit, discount,
          loaded_at, source_file, quantity=1, name=None):
    return (row_id, order_id, order_date, order_date, "Ground", customer, f"Name {customer}" if customer else None,
            "Consumer", "United States", "Springfield", "Ohio", "01040", region, product, category, sub,
            name or (f"Product {product}" if product else None),
            None if sales is None else D(sales), quantity,
            None if discount is None else D(discount), None if profit is None else D(profit),
            source_file, loaded_at)


ROWS = [
    _line(1, "O-1", "1/15/2016", "A", "P1", "Furniture", "Chairs", "West", "50", "5", "0.1", T1, "drop1.csv"),
    _line(1, "O-1", "1/15/2016", "A", "P1", "Furniture", "Chairs", "West", "100", "20", "0.1", T2, "drop2.csv"),
    _line(2, "O-2", "1/20/2016", "B", "P2", "Office", "Paper", "East", "100", "-10", "0.2", T1, "drop1.csv"),
    _line(2, "O-2", "1/20/2016", "B", "P2", "Office", "Paper", "East", "100", "-10", "0.2", T1, "drop1.csv"),
    _line(3, "O-3", "2/30/2015", "C", "P1", "Furniture", "Chairs", "West", "999", "1", "0", T1, "drop1.csv"),
    _line(4, "O-4", "3/3/2016", "C", "P2", "Office", "Paper", "East", "40", "4", "0", T1, "drop1.csv"),
    _line(4, "O-4", "n/a", "C", "P2", "Office", "Paper", "East", "40", "4", "0", T2, "drop2.csv"),
    _line(5, "O-5", "03/07/2016", "C", "P3", "Tech", "Phones", "Central", "50", "5.005", "0.005", T1, "drop1.csv"),
    _line(6, "O-6", "3/9/2016", None, "P3", "Tech", "Phones", "South", "10", "1", "0", T1, "drop1.csv"),
    _line(7, "O-7", "1/2/2017", "D", None, None, None, "West", "0", "0", None, T2, "drop2.csv"),
]


def order_lines(spark):
    return spark.createDataFrame(ROWS, ORDER_LINES_SCHEMA)
