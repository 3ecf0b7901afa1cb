"""Reference SQL (DuckDB dialect) for orders priced with what was charged, and for one month's takeover."""

from __future__ import annotations

from loomworks.plans.reference_sql import BUILD_CUSTOMER_REPORT_SQL, RECORDS_CTE, WAREHOUSE_CTES
from loomworks.sources.layouts import LAYOUTS

_BODIES = RECORDS_CTE.split("(", 1)[1].rsplit(")", 1)[0].split("UNION")

SOURCE_ORDER_CTES = (
    """
tagged AS ("""
    + " UNION ".join(body.replace("SELECT", f"SELECT '{layout}' AS layout,", 1) for layout, body in zip(LAYOUTS, _BODIES))
    + """),
amounts AS (
    SELECT DISTINCT 'wide' AS layout, order_id, quantity, unit_price FROM wide_amounts
    UNION SELECT 'catalogue', order_id, quantity, unit_price FROM catalogue_amounts
    UNION SELECT 'normalised', order_id, quantity, unit_price FROM norm_amounts
    UNION SELECT 'external', order_id, quantity, unit_price FROM ext_amounts
)"""
)

LOAD_PRICED_ORDERS_SQL = (
    WAREHOUSE_CTES
    + ","
    + SOURCE_ORDER_CTES
    + """,
named AS (
    SELECT CAST(row_number() OVER (ORDER BY product_name, product_description) AS BIGINT) AS product_id, *
    FROM (SELECT DISTINCT product_name, product_description FROM records
          WHERE product_name IS NOT NULL AND product_description IS NOT NULL)
),
links AS (
    SELECT r.layout, r.order_id AS source_id, p.product_id, k.craftsman_id, u.customer_id,
           r.order_created_date, r.order_completion_date, r.order_status
    FROM tagged r
    JOIN named p ON r.product_name = p.product_name AND r.product_description = p.product_description
    JOIN d_craftsman k ON r.craftsman_name = k.craftsman_name AND r.craftsman_email = k.craftsman_email
    JOIN d_customer u ON r.customer_name = u.customer_name AND r.customer_email = u.customer_email
    WHERE r.order_created_date IS NOT NULL
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY product_id, craftsman_id, customer_id, order_created_date) AS fact_id,
           row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date
                              ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM links
),
owned AS (
    SELECT o.fact_id, a.quantity, a.quantity * a.unit_price AS paid
    FROM (SELECT layout, source_id, min(fact_id) AS fact_id FROM numbered GROUP BY ALL) o
    LEFT JOIN amounts a ON a.layout = o.layout AND a.order_id = o.source_id
),
money AS (
    SELECT fact_id, count(*) AS n, count(*) FILTER (paid IS NULL) AS unpriced,
           sum(quantity) FILTER (paid IS NOT NULL) AS quantity, sum(paid) AS amount
    FROM owned GROUP BY fact_id
)
SELECT fact_id AS order_id, product_id, craftsman_id, customer_id, order_created_date, order_completion_date,
       order_status, coalesce(n, 0) AS source_orders, coalesce(unpriced, 0) AS unpriced_orders, m.quantity, m.amount,
       TIMESTAMP '2024-01-03 10:00:00' AS load_dttm
FROM numbered LEFT JOIN money m USING (fact_id) WHERE rn = 1"""
)

RESTATE_REPORT_MONEY_SQL = (
    WAREHOUSE_CTES
    + ","
    + SOURCE_ORDER_CTES
    + """,
owned AS (
    SELECT r.layout, r.order_id AS source_id, min(f.order_id) AS fact_id
    FROM tagged r
    JOIN d_product p ON r.product_name = p.product_name
        AND r.product_description = p.product_description AND r.product_price = p.product_price
    JOIN d_craftsman k ON r.craftsman_name = k.craftsman_name AND r.craftsman_email = k.craftsman_email
    JOIN d_customer u ON r.customer_name = u.customer_name AND r.customer_email = u.customer_email
    JOIN f_order f ON f.product_id = p.product_id AND f.craftsman_id = k.craftsman_id
        AND f.customer_id = u.customer_id AND f.order_created_date = r.order_created_date
    GROUP BY ALL
),
paid AS (
    SELECT f.customer_id, f.report_period, sum(coalesce(a.quantity * a.unit_price, f.product_price)) AS money
    FROM owned o JOIN priced f ON f.order_id = o.fact_id
    LEFT JOIN amounts a ON a.layout = o.layout AND a.order_id = o.source_id
    GROUP BY ALL
),
report AS (SELECT * FROM ("""
    + BUILD_CUSTOMER_REPORT_SQL
    + """))
SELECT r.* REPLACE (
    coalesce(p.money, r.customer_money) AS customer_money,
    CASE WHEN p.money IS NULL THEN r.platform_money ELSE CAST(round(p.money * 0.1, 0) AS BIGINT) END AS platform_money,
    CASE WHEN p.money IS NULL THEN r.avg_price_order
         ELSE CAST((CAST(p.money * 200 AS HUGEINT) + r.count_order) // (2 * r.count_order) AS DECIMAL(38, 0)) / 100
         END AS avg_price_order)
FROM report r LEFT JOIN paid p USING (customer_id, report_period)"""
)
