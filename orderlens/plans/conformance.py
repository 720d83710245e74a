"""Conforming free-text spellings: countries and duplicate customer accounts.

Country names arrive in several spellings (case, padding, decomposed accents).
Two spellings are the same country when their normal forms are equal (see
:mod:`orderlens.functions.text`). Normal forms are computed once per distinct
spelling, a vocabulary far smaller than the row count, and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import normal_form
from orderlens.plans.sql_blocks import WITH_CURRENT, WITH_JOINED
from orderlens.session import durable
from orderlens.sources import current_headers, orders_with_lines

MONEY_SUM = "decimal(38,8)"


def spelling_forms(spellings: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` with their normal form in ``form``."""
    return (
        spellings.select(F.col(column).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .distinct()
        .withColumn("form", normal_form("spelling"))
    )


def conform_countries(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Map every country spelling in customers and current orders to one canonical name.

    The canonical name of a form is its spelling used by most rows (customers
    plus current orders), ties going to the smallest spelling in binary order.
    """
    uses = (
        customers.select(F.col("country").alias("raw_country"))
        .unionAll(current_headers(headers).select(F.col("ship_country").alias("raw_country")))
        .where(F.col("raw_country").isNotNull())
        .groupBy("raw_country")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    formed = uses.withColumn("_form", normal_form("raw_country"))
    canonical = formed.groupBy("_form").agg(
        F.min(
            F.struct((-F.col("row_count")).alias("fewest_first"), F.col("raw_country").alias("spelling"))
        ).alias("_best")
    ).select("_form", F.col("_best.spelling").alias("canonical_country"))
    return formed.join(canonical, "_form").select("raw_country", "canonical_country", "row_count")


CONFORM_COUNTRIES_SQL = WITH_CURRENT + """,
u AS (SELECT country AS raw_country FROM customer_accounts
      UNION ALL SELECT ship_country FROM current_headers),
c AS (SELECT raw_country, count(*) AS row_count FROM u WHERE raw_country IS NOT NULL GROUP BY 1),
f AS (SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(raw_country),
             '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS form FROM c)
SELECT raw_country, first(raw_country) OVER (PARTITION BY form
           ORDER BY row_count DESC, raw_country ROWS BETWEEN UNBOUNDED PRECEDING
           AND UNBOUNDED FOLLOWING) AS canonical_country, row_count
FROM f
"""


def customer_country_revenue(headers: DataFrame, details: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue by the customer's home country from the customer master, conformed.

    Orders join accounts on the exact customer id; a NULL home country is one
    group with a NULL ``country_form``.
    """
    accounts = customers.select("customer_id", F.col("country").alias("spelling"))
    forms = spelling_forms(customers, "country")
    homes = accounts.join(forms, "spelling", "left").select(
        "customer_id", F.col("form").alias("country_form")
    )
    per_customer = (
        orders_with_lines(headers, details)
        .join(homes, "customer_id")
        .groupBy("country_form", "customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_amount").alias("_revenue"))
    )
    return per_customer.groupBy("country_form").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("_orders").cast("bigint").alias("order_count"),
        F.sum("_revenue").cast(MONEY_SUM).alias("net_revenue"),
    )


CUSTOMER_COUNTRY_REVENUE_SQL = WITH_JOINED + """,
a AS (SELECT customer_id, lower(regexp_replace(regexp_replace(nfc_normalize(country),
             '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS country_form FROM customer_accounts)
SELECT a.country_form, count(DISTINCT j.customer_id) AS customer_count,
       count(DISTINCT j.order_id) AS order_count, CAST(sum(j.net) AS DECIMAL(38,8)) AS net_revenue
FROM joined j JOIN a ON j.customer_id = a.customer_id GROUP BY 1
"""


def _compared_orders(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders with a ship country whose customer has a home country.

    Adds ``home_country`` and ``_foreign``: do the two normal forms differ.
    Normal forms are computed once per distinct spelling and joined back.
    """
    orders = current_headers(headers).where(F.col("ship_country").isNotNull()).select(
        "order_id", "customer_id", "ship_country"
    )
    homes = customers.where(F.col("country").isNotNull()).select(
        "customer_id", F.col("country").alias("home_country")
    )
    forms = spelling_forms(
        homes.select(F.col("home_country").alias("c")).unionAll(orders.select(F.col("ship_country").alias("c"))),
        "c",
    )
    home_form = forms.select(F.col("spelling").alias("home_country"), F.col("form").alias("_home_form"))
    ship_form = forms.select(F.col("spelling").alias("ship_country"), F.col("form").alias("_ship_form"))
    return (
        orders.join(homes, "customer_id")
        .join(home_form, "home_country")
        .join(ship_form, "ship_country")
        .withColumn("_foreign", F.col("_home_form") != F.col("_ship_form"))
    )


def foreign_ship_orders(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders shipped to a country other than the customer's home country."""
    return (
        _compared_orders(headers, customers)
        .where(F.col("_foreign"))
        .select("order_id", "customer_id", "home_country", "ship_country")
    )


def customer_ship_country_mismatch_rate(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: the share of its orders shipped outside its home country.

    Counts current orders with a ship country, for customers whose account
    has a home country; countries are compared by normal form, so spelling
    variants of one country are not a mismatch.
    """
    return _compared_orders(headers, customers).groupBy("customer_id", "home_country").agg(
        F.count(F.lit(1)).alias("compared_orders"),
        F.count_if(F.col("_foreign")).alias("foreign_orders"),
        (F.count_if(F.col("_foreign")) / F.count(F.lit(1))).cast("double").alias("foreign_share"),
    )


CUSTOMER_SHIP_COUNTRY_MISMATCH_RATE_SQL = WITH_CURRENT + """,
c AS (
    SELECT h.customer_id, a.country AS home_country,
           lower(regexp_replace(regexp_replace(nfc_normalize(h.ship_country), '^\\s+|\\s+$', '', 'g'),
                 '\\s+', ' ', 'g'))
        <> lower(regexp_replace(regexp_replace(nfc_normalize(a.country), '^\\s+|\\s+$', '', 'g'),
                 '\\s+', ' ', 'g')) AS is_foreign
    FROM current_headers h JOIN customer_accounts a ON h.customer_id = a.customer_id
    WHERE h.ship_country IS NOT NULL AND a.country IS NOT NULL)
SELECT customer_id, home_country, count(*) AS compared_orders,
       count(*) FILTER (WHERE is_foreign) AS foreign_orders,
       CAST(count(*) FILTER (WHERE is_foreign) AS DOUBLE) / count(*) AS foreign_share
FROM c GROUP BY 1, 2
"""


FOREIGN_SHIP_ORDERS_SQL = WITH_CURRENT + """
SELECT h.order_id, h.customer_id, a.country AS home_country, h.ship_country
FROM current_headers h JOIN customer_accounts a ON h.customer_id = a.customer_id
WHERE h.ship_country IS NOT NULL AND a.country IS NOT NULL
  AND lower(regexp_replace(regexp_replace(nfc_normalize(h.ship_country), '^\\s+|\\s+$', '', 'g'),
            '\\s+', ' ', 'g'))
   <> lower(regexp_replace(regexp_replace(nfc_normalize(a.country), '^\\s+|\\s+$', '', 'g'),
            '\\s+', ' ', 'g'))
"""


def duplicate_customer_accounts(customers: DataFrame) -> DataFrame:
    """Accounts that look like one business: equal normal forms of company, city, country.

    NULL equals only NULL. Groups are found with an aggregate (partial per task)
    and joined back null-safely, so a very large group is never gathered in one
    window partition. Company names hardly repeat, so normal forms are computed
    once per account and kept for both passes.
    """
    keyed = durable(customers.select(
        "customer_id",
        normal_form("company_name").alias("_company"),
        normal_form("city").alias("_city"),
        normal_form("country").alias("_country"),
    ))
    keys = ["_company", "_city", "_country"]
    groups = (
        keyed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("customer_id").alias("duplicate_of"))
        .where(F.col("group_size") >= 2)
    )
    g = groups.select(*[F.col(k).alias(f"{k}_g") for k in keys], "group_size", "duplicate_of")
    cond = None
    for k in keys:
        c = keyed[k].eqNullSafe(g[f"{k}_g"])
        cond = c if cond is None else cond & c
    return keyed.join(g, cond).select("customer_id", "duplicate_of", "group_size")


DUPLICATE_CUSTOMER_ACCOUNTS_SQL = """
WITH k AS (
    SELECT customer_id,
           lower(regexp_replace(regexp_replace(nfc_normalize(company_name), '^\\s+|\\s+$', '', 'g'),
                 '\\s+', ' ', 'g')) AS c1,
           lower(regexp_replace(regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g'),
                 '\\s+', ' ', 'g')) AS c2,
           lower(regexp_replace(regexp_replace(nfc_normalize(country), '^\\s+|\\s+$', '', 'g'),
                 '\\s+', ' ', 'g')) AS c3
    FROM customer_accounts)
SELECT customer_id, min(customer_id) OVER (PARTITION BY c1, c2, c3) AS duplicate_of,
       count(*) OVER (PARTITION BY c1, c2, c3) AS group_size
FROM k QUALIFY count(*) OVER (PARTITION BY c1, c2, c3) >= 2
"""
