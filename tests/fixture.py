"""A small hand-built order book with known answers.

Made-up rows for the tests. Order 3 also has an older version (superseded) and
order 1 a header delivered twice; the first line of order 1 is re-delivered.
Order 2 crosses two midnights in 26 hours, order 3 is unshipped and sets the
as-of date, orders 5 and 6 ship before they are placed, order 8 has no
carrier, order 9 has no lines, order 10 has no customer, rep or country, and
February 2024 has no sales.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.sources.schemas import SCHEMAS


def _ts(text):
    if not text:
        return None
    return dt.datetime.fromisoformat(text if "T" in text else text + "T00:00:00")


def _dec(text):
    return None if text == "" else Decimal(text)


def _int(text):
    return None if text == "" else int(text)


def _str(text):
    return None if text == "" else text


ORDERS = """\
1,1,A,1,2023-11-15,2023-12-13,2023-11-16,1,10,FR
1,1,A,1,2023-11-15,2023-12-13,2023-11-16,1,10,FR
2,1,A,1,2023-12-31T23:00:00,2024-01-28,2024-01-02T01:00:00,1,20,FR
3,1,Z,9,2024-06-30,2024-07-28,,3,99,XX
3,2,A,2,2024-06-30,2024-07-28,,2,30,DE
4,1,B,1,2024-04-01,2024-04-29,2024-05-01,2,45,FR
5,1,C,2,2024-03-31,2024-04-28,2024-03-29,1,50,DE
6,1,D,2,2024-01-10T15:00:00,2024-02-07,2024-01-10T09:00:00,2,60,DE
7,1,D,1,2024-01-20,2024-02-17,2024-02-17,2,70,DE
8,1,E,2,2024-06-01,2024-06-29,2024-06-01,,80,US
9,1,F,1,2024-05-15,2024-06-12,2024-05-15,1,90,US
10,1,,,2024-05-20,2024-06-17,2024-05-25,1,0,
"""

LINES = """\
1,1,1,10,5,0
1,1,1,10,5,0
1,2,2,25,2,0
2,1,1,10,6,0
2,2,2,25,2,0.10
3,1,1,10,2,0
3,2,2,25,2,0
3,3,3,20,2,0
4,1,3,20,5,0.05
5,1,4,1,1,0
6,1,5,125,10,0.20
7,1,6,45,2,0
8,1,4,1,55,0
8,2,6,45,1,0
10,1,5,125,1,0.20
"""

PRODUCTS = """\
1,Tea,1,5,10,40,false
2,Coffee,1,10,10,0,false
3,Cheese,2,11,10,0,false
4,Mint,3,0,5,0,true
5,Truffle,3,0,0,0,false
6,Butter,2,,5,0,false
7,Juice,1,50,5,0,false
"""


def order_headers_rows(text: str = ORDERS):
    rows = []
    for line in text.strip().splitlines():
        f = line.split(",")
        order_date = _ts(f[4])
        rows.append((
            int(f[0]), int(f[1]), _str(f[2]), _int(f[3]), order_date, _ts(f[5]), _ts(f[6]),
            _int(f[7]), _dec(f[8]), "Ship", "Street 1", "City", None, None, _str(f[9]),
            order_date + dt.timedelta(hours=int(f[1])),
        ))
    return rows


def order_details_rows(text: str = LINES):
    rows = []
    for line in text.strip().splitlines():
        f = line.split(",")
        rows.append((int(f[0]), int(f[1]), int(f[2]), _dec(f[3]), _int(f[4]), _dec(f[5])))
    return rows


def products_rows(text: str = PRODUCTS):
    rows = []
    for line in text.strip().splitlines():
        f = line.split(",")
        rows.append((
            int(f[0]), f[1], int(f[2]), None, None, _int(f[3]), _int(f[5]), _int(f[4]), f[6] == "true",
        ))
    return rows


def build(spark, orders=None, lines=None, products=None):
    """The seven tables as DataFrames with their declared schemas."""
    frames = {
        "order_headers": order_headers_rows() if orders is None else orders,
        "order_details": order_details_rows() if lines is None else lines,
        "products": products_rows() if products is None else products,
        "categories": [(1, "Drinks", None), (2, "Dairy", None), (3, "Sweets", None)],
        "employees": [
            (1, "Ada", "Stone", "Representative", 2, dt.datetime(2020, 1, 1), "FR"),
            (2, "Kai", "Reed", "Manager", None, dt.datetime(2019, 1, 1), "DE"),
            (3, "Noa", "Vale", "Representative", 2, dt.datetime(2021, 1, 1), "US"),
        ],
        "shippers": [(1, "Swift", None), (2, "Steady", None), (3, "Idle", None)],
        "customer_accounts": [
            (c, f"Co {c}", "Contact", None, "Addr", "City", None, None, country, "555")
            for c, country in [("A", "FR"), ("B", "FR"), ("C", "DE"), ("D", "DE"), ("E", "US"), ("F", "US")]
        ],
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()}
