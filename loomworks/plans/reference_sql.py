"""Reference SQL (DuckDB dialect) stating what the load and report jobs return.

Each constant is a complete query over the eight source exports, registered as views under their
table names. They are the tests' second opinion: written independently of the DataFrame code,
with window functions and plain joins where the jobs use scalable aggregates and range-partitioned
numbering. Every query starts from the same chain of CTEs for the first load.
"""

from __future__ import annotations

RECORDS_CTE = """
records AS (
    SELECT order_id, order_created_date, order_completion_date, order_status,
           craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
           product_id, product_name, product_description, product_type, product_price,
           customer_id, customer_name, customer_address, customer_birthday, customer_email
    FROM wide_orders
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
           c.product_id, c.product_name, c.product_description, c.product_type, c.product_price,
           o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM catalogue_orders o
    JOIN catalogue c ON o.product_id = c.product_id AND o.craftsman_id = c.craftsman_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           k.craftsman_id, k.craftsman_name, k.craftsman_address, k.craftsman_birthday, k.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    FROM norm_orders o
    JOIN norm_craftsmen k ON o.craftsman_id = k.craftsman_id
    JOIN norm_customers u ON o.customer_id = u.customer_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    FROM ext_orders o
    JOIN ext_customers u ON o.customer_id = u.customer_id
)"""

WAREHOUSE_CTES = (
    "WITH"
    + RECORDS_CTE
    + """,
craftsman_versions AS (
    SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday,
           row_number() OVER (PARTITION BY craftsman_name, craftsman_email
                              ORDER BY craftsman_address DESC NULLS LAST,
                                       craftsman_birthday DESC NULLS LAST) AS rn
    FROM records WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
),
d_craftsman AS (
    SELECT CAST(row_number() OVER (ORDER BY craftsman_name, craftsman_email) AS BIGINT) AS craftsman_id,
           craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
           TIMESTAMP '2024-01-03 10:00:00' AS load_dttm
    FROM craftsman_versions WHERE rn = 1
),
product_versions AS (
    SELECT product_name, product_description, product_price, product_type,
           row_number() OVER (PARTITION BY product_name, product_description, product_price
                              ORDER BY product_type DESC NULLS LAST) AS rn
    FROM records
    WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
),
d_product AS (
    SELECT CAST(row_number() OVER (ORDER BY product_name, product_description, product_price) AS BIGINT)
               AS product_id,
           product_name, product_description, product_type, product_price,
           TIMESTAMP '2024-01-03 10:00:00' AS load_dttm
    FROM product_versions WHERE rn = 1
),
customer_versions AS (
    SELECT customer_name, customer_email, customer_address, customer_birthday,
           row_number() OVER (PARTITION BY customer_name, customer_email
                              ORDER BY customer_address DESC NULLS LAST,
                                       customer_birthday DESC NULLS LAST) AS rn
    FROM records WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
),
d_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_name, customer_email) AS BIGINT) AS customer_id,
           customer_name, customer_address, customer_birthday, customer_email,
           TIMESTAMP '2024-01-03 10:00:00' AS load_dttm
    FROM customer_versions WHERE rn = 1
),
fact_versions AS (
    SELECT p.product_id, k.craftsman_id, u.customer_id, r.order_created_date,
           r.order_completion_date, r.order_status,
           row_number() OVER (PARTITION BY p.product_id, k.craftsman_id, u.customer_id, r.order_created_date
                              ORDER BY r.order_completion_date DESC NULLS LAST,
                                       r.order_status DESC NULLS LAST) AS rn
    FROM records r
    JOIN d_product p ON r.product_name = p.product_name
        AND r.product_description = p.product_description AND r.product_price = p.product_price
    JOIN d_craftsman k ON r.craftsman_name = k.craftsman_name AND r.craftsman_email = k.craftsman_email
    JOIN d_customer u ON r.customer_name = u.customer_name AND r.customer_email = u.customer_email
    WHERE r.order_created_date IS NOT NULL
),
f_order AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id, craftsman_id, customer_id, order_created_date)
                AS BIGINT) AS order_id,
           product_id, craftsman_id, customer_id, order_created_date, order_completion_date,
           order_status, TIMESTAMP '2024-01-03 10:00:00' AS load_dttm
    FROM fact_versions WHERE rn = 1
),
priced AS (
    SELECT f.*, p.product_price, p.product_type,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f JOIN d_product p USING (product_id)
)"""
)

UNION_SOURCES_SQL = "WITH" + RECORDS_CTE + "\nSELECT * FROM records"

LOAD_WAREHOUSE_SQL = WAREHOUSE_CTES + "\nSELECT * FROM f_order"
LOAD_DIM_CRAFTSMAN_SQL = WAREHOUSE_CTES + "\nSELECT * FROM d_craftsman"
LOAD_DIM_PRODUCT_SQL = WAREHOUSE_CTES + "\nSELECT * FROM d_product"
LOAD_DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "\nSELECT * FROM d_customer"

LOAD_REJECTS_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT r.*,
       list_filter([CASE WHEN craftsman_name IS NULL THEN 'craftsman_name' END,
                    CASE WHEN craftsman_email IS NULL THEN 'craftsman_email' END,
                    CASE WHEN product_name IS NULL THEN 'product_name' END,
                    CASE WHEN product_description IS NULL THEN 'product_description' END,
                    CASE WHEN product_price IS NULL THEN 'product_price' END,
                    CASE WHEN customer_name IS NULL THEN 'customer_name' END,
                    CASE WHEN customer_email IS NULL THEN 'customer_email' END,
                    CASE WHEN order_created_date IS NULL THEN 'order_created_date' END],
                   lambda x: x IS NOT NULL) AS missing
FROM records r
WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL
   OR product_description IS NULL OR product_price IS NULL OR customer_name IS NULL
   OR customer_email IS NULL OR order_created_date IS NULL"""
)

# Report rows of the full build before the constraint split: cents arithmetic keeps the average
# exact, and favourites are ranked by count, then value ascending with NULL last.
_REPORT_ROWS = """,
metrics AS (
    SELECT customer_id, report_period,
           sum(product_price) AS money,
           count(*) AS n,
           quantile_cont(days, 0.5) AS median_days,
           count(*) FILTER (WHERE order_status = 'created') AS c_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS c_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS c_done,
           count(*) FILTER (WHERE order_status <> 'done') AS c_not_done
    FROM priced GROUP BY customer_id, report_period
),
category_counts AS (
    SELECT customer_id, product_type, count(*) AS n,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM priced GROUP BY customer_id, product_type
),
craftsman_counts AS (
    SELECT customer_id, craftsman_id, count(*) AS n,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM priced GROUP BY customer_id, craftsman_id
),
rows AS (
    SELECT m.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email,
           m.money AS customer_money,
           CAST(round(m.money * 0.1) AS BIGINT) AS platform_money,
           CAST(m.n AS BIGINT) AS count_order,
           CAST((2 * CAST(m.money * 100 AS HUGEINT) + m.n) // (2 * m.n) AS DECIMAL(38, 0)) / 100
               AS avg_price_order,
           CAST(m.median_days AS DECIMAL(10, 1)) AS median_time_order_completed,
           cc.product_type AS top_product_category,
           CAST(kc.craftsman_id AS VARCHAR) AS top_craftsman,
           CAST(m.c_created AS BIGINT) AS count_order_created,
           CAST(m.c_progress AS BIGINT) AS count_order_in_progress,
           CAST(m.c_delivery AS BIGINT) AS count_order_delivery,
           CAST(m.c_done AS BIGINT) AS count_order_done,
           CAST(m.c_not_done AS BIGINT) AS count_order_not_done,
           m.report_period
    FROM metrics m
    JOIN category_counts cc ON cc.customer_id = m.customer_id AND cc.rn = 1
    JOIN craftsman_counts kc ON kc.customer_id = m.customer_id AND kc.rn = 1
    JOIN d_customer u ON u.customer_id = m.customer_id
),
checked AS (
    SELECT *,
           list_filter([CASE WHEN customer_address IS NULL THEN 'customer_address' END,
                        CASE WHEN customer_birthday IS NULL THEN 'customer_birthday' END,
                        CASE WHEN customer_money >= 1e13 THEN 'customer_money' END,
                        CASE WHEN avg_price_order >= 1e8 THEN 'avg_price_order' END,
                        CASE WHEN top_product_category IS NULL THEN 'top_product_category' END],
                       lambda x: x IS NOT NULL) AS violations
    FROM rows
)"""

BUILD_CUSTOMER_REPORT_SQL = (
    WAREHOUSE_CTES
    + _REPORT_ROWS
    + """
SELECT CAST(row_number() OVER (ORDER BY report_period, customer_id) AS BIGINT) AS id,
       customer_id, customer_name, customer_address, customer_birthday, customer_email,
       CAST(customer_money AS DECIMAL(15, 2)) AS customer_money, platform_money, count_order,
       CAST(avg_price_order AS DECIMAL(10, 2)) AS avg_price_order, median_time_order_completed,
       top_product_category, top_craftsman, count_order_created, count_order_in_progress,
       count_order_delivery, count_order_done, count_order_not_done, report_period
FROM checked WHERE len(violations) = 0"""
)

REPORT_QUARANTINE_SQL = (
    WAREHOUSE_CTES
    + _REPORT_ROWS
    + """
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
       TRY_CAST(customer_money AS DECIMAL(15, 2)) AS customer_money, platform_money, count_order,
       TRY_CAST(avg_price_order AS DECIMAL(10, 2)) AS avg_price_order, median_time_order_completed,
       top_product_category, top_craftsman, count_order_created, count_order_in_progress,
       count_order_delivery, count_order_done, count_order_not_done, report_period, violations
FROM checked WHERE len(violations) > 0"""
)

# ---------------------------------------------------------------------------------------------
# Analytics and audits over the first load's warehouse
# ---------------------------------------------------------------------------------------------

FACT_ORDER_ENRICHED_SQL = (
    WAREHOUSE_CTES
    + """
SELECT f.order_id, f.order_created_date, f.order_completion_date, f.order_status,
       p.product_name, p.product_type, p.product_price, k.craftsman_name, k.craftsman_email,
       u.customer_name, u.customer_email,
       CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
       strftime(f.order_created_date, '%Y-%m') AS report_period
FROM f_order f
JOIN d_product p USING (product_id)
JOIN d_craftsman k USING (craftsman_id)
JOIN d_customer u USING (customer_id)"""
)

CUSTOMER_LIFETIME_TOTALS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT p.customer_id, u.customer_name, u.customer_email,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
       count(*) AS orders, CAST(sum(product_price) AS DECIMAL(18, 2)) AS money,
       CAST(round(sum(product_price) * 0.1) AS BIGINT) AS platform_money,
       count(DISTINCT report_period) AS months_active,
       count(*) FILTER (WHERE order_status = 'done') AS done_orders
FROM priced p JOIN d_customer u USING (customer_id)
GROUP BY p.customer_id, u.customer_name, u.customer_email"""
)

CATEGORY_MONTHLY_SALES_SQL = (
    WAREHOUSE_CTES
    + """
SELECT product_type, report_period, count(*) AS orders,
       CAST(sum(product_price) AS DECIMAL(18, 2)) AS money,
       count(DISTINCT customer_id) AS customers, count(DISTINCT craftsman_id) AS craftsmen,
       CAST(CAST((2 * CAST(sum(product_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*))
                 AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2)) AS avg_price
FROM priced GROUP BY product_type, report_period"""
)

ORDER_STATUS_FUNNEL_SQL = (
    WAREHOUSE_CTES
    + """
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
       count(*) FILTER (WHERE order_status = 'created') AS created,
       count(*) FILTER (WHERE order_status = 'in progress') AS in_progress,
       count(*) FILTER (WHERE order_status = 'delivery') AS delivery,
       count(*) FILTER (WHERE order_status = 'done') AS done,
       count(*) FILTER (WHERE order_status IS NOT NULL
                        AND order_status NOT IN ('created', 'in progress', 'delivery', 'done')) AS other,
       count(*) FILTER (WHERE order_status IS NULL) AS missing,
       count(*) AS total,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS DOUBLE) / count(*) AS done_share
FROM f_order GROUP BY 1"""
)

CUSTOMER_RFM_SQL = (
    WAREHOUSE_CTES
    + """
SELECT p.customer_id, u.customer_name, u.customer_email,
       CAST(DATE '2024-01-02' - max(order_created_date) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(product_price) AS DECIMAL(18, 2)) AS monetary,
       count(DISTINCT report_period) AS distinct_months
FROM priced p JOIN d_customer u USING (customer_id)
GROUP BY p.customer_id, u.customer_name, u.customer_email"""
)

DAILY_ORDERS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT order_created_date AS order_date, count(*) AS orders,
       CAST(sum(product_price) AS DECIMAL(18, 2)) AS money,
       count(DISTINCT customer_id) AS customers, count(order_completion_date) AS completed
FROM priced GROUP BY order_created_date"""
)

TOP_CUSTOMERS_BY_MONTH_SQL = (
    WAREHOUSE_CTES
    + """,
monthly AS (
    SELECT p.report_period, p.customer_id, u.customer_name, u.customer_email,
           CAST(sum(product_price) AS DECIMAL(15, 2)) AS money
    FROM priced p JOIN d_customer u USING (customer_id)
    GROUP BY p.report_period, p.customer_id, u.customer_name, u.customer_email
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY report_period
                                      ORDER BY money DESC, customer_name, customer_email) AS INTEGER)
              AS rank
    FROM monthly
)
SELECT report_period, rank, customer_id, customer_name, customer_email, money
FROM ranked WHERE rank <= 10"""
)

TOP_CRAFTSMEN_BY_REVENUE_SQL = (
    WAREHOUSE_CTES
    + """,
totals AS (
    SELECT p.craftsman_id, k.craftsman_name, k.craftsman_email,
           CAST(sum(product_price) AS DECIMAL(18, 2)) AS money, count(*) AS orders,
           count(DISTINCT customer_id) AS customers
    FROM priced p JOIN d_craftsman k USING (craftsman_id)
    GROUP BY p.craftsman_id, k.craftsman_name, k.craftsman_email
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY money DESC, craftsman_name, craftsman_email) AS INTEGER)
              AS rank
    FROM totals
)
SELECT rank, craftsman_id, craftsman_name, craftsman_email, money, orders, customers
FROM ranked WHERE rank <= 20"""
)

CRAFTSMAN_COMPLETION_TIMES_SQL = (
    WAREHOUSE_CTES
    + """
SELECT p.craftsman_id, k.craftsman_name, k.craftsman_email, count(*) AS completed,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       avg(days) AS mean_days
FROM priced p JOIN d_craftsman k USING (craftsman_id)
WHERE days IS NOT NULL
GROUP BY p.craftsman_id, k.craftsman_name, k.craftsman_email"""
)

CATEGORY_PAIRS_COPURCHASE_SQL = (
    WAREHOUSE_CTES
    + """,
sets AS (
    SELECT DISTINCT customer_id, report_period, product_type FROM priced WHERE product_type IS NOT NULL
)
SELECT a.product_type AS type_a, b.product_type AS type_b, count(*) AS customer_months,
       count(DISTINCT a.customer_id) AS customers
FROM sets a JOIN sets b
  ON a.customer_id = b.customer_id AND a.report_period = b.report_period
 AND a.product_type < b.product_type
GROUP BY 1, 2"""
)

REPEAT_PURCHASE_INTERVALS_SQL = (
    WAREHOUSE_CTES
    + """,
days AS (SELECT DISTINCT customer_id, order_created_date FROM f_order),
gaps AS (
    SELECT customer_id,
           CAST(order_created_date - lag(order_created_date)
                OVER (PARTITION BY customer_id ORDER BY order_created_date) AS INTEGER) AS gap
    FROM days
)
SELECT g.customer_id, u.customer_name, u.customer_email, count(*) AS order_days,
       quantile_cont(gap, 0.5) AS median_gap, max(gap) AS max_gap
FROM gaps g JOIN d_customer u USING (customer_id)
GROUP BY g.customer_id, u.customer_name, u.customer_email
HAVING count(*) >= 2"""
)

CUSTOMER_FIRST_ORDERS_SQL = (
    WAREHOUSE_CTES
    + """,
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_created_date, order_id) AS rn
    FROM f_order
)
SELECT f.customer_id, u.customer_name, u.customer_email, f.order_id AS first_order_id,
       f.order_created_date AS first_order_date, p.product_name, p.product_type, f.craftsman_id
FROM firsts f JOIN d_product p USING (product_id) JOIN d_customer u USING (customer_id)
WHERE rn = 1"""
)

MONTHLY_NEW_VS_RETURNING_SQL = (
    WAREHOUSE_CTES
    + """,
monthly AS (SELECT customer_id, report_period, sum(product_price) AS money FROM priced GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(report_period) AS first_period FROM monthly GROUP BY 1)
SELECT report_period,
       count(*) FILTER (WHERE report_period = first_period) AS new_customers,
       count(*) FILTER (WHERE report_period <> first_period) AS returning_customers,
       CAST(coalesce(sum(money) FILTER (WHERE report_period = first_period), 0) AS DECIMAL(18, 2))
           AS new_money,
       CAST(coalesce(sum(money) FILTER (WHERE report_period <> first_period), 0) AS DECIMAL(18, 2))
           AS returning_money
FROM monthly JOIN firsts USING (customer_id)
GROUP BY report_period"""
)

CRAFTSMAN_CUSTOMER_CONCENTRATION_SQL = (
    WAREHOUSE_CTES
    + """,
counts AS (SELECT craftsman_id, customer_id, count(*) AS c FROM f_order GROUP BY 1, 2)
SELECT c.craftsman_id, k.craftsman_name, k.craftsman_email, count(*) AS customers,
       CAST(max(c) AS DOUBLE) / sum(c) AS top_share,
       CAST(sum(c * c) AS DOUBLE) / (CAST(sum(c) AS DOUBLE) * sum(c)) AS hhi
FROM counts c JOIN d_craftsman k USING (craftsman_id)
GROUP BY c.craftsman_id, k.craftsman_name, k.craftsman_email"""
)

TOP_PRODUCTS_BY_CATEGORY_SQL = (
    WAREHOUSE_CTES
    + """,
counts AS (
    SELECT product_type, product_id, count(*) AS orders,
           CAST(sum(product_price) AS DECIMAL(18, 2)) AS money
    FROM priced GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_type ORDER BY orders DESC, product_id)
                   AS INTEGER) AS rank
    FROM counts
)
SELECT r.product_type, r.rank, r.product_id, p.product_name, r.orders, r.money
FROM ranked r JOIN d_product p USING (product_id)
WHERE r.rank <= 5"""
)

CATEGORY_AFFINITY_SQL = (
    WAREHOUSE_CTES
    + """,
counts AS (SELECT customer_id, product_type, count(*) AS orders FROM priced GROUP BY 1, 2)
SELECT c.customer_id, u.customer_name, u.customer_email, c.product_type, c.orders,
       CAST(c.orders AS DOUBLE) / sum(c.orders) OVER (PARTITION BY c.customer_id) AS share,
       CAST(row_number() OVER (PARTITION BY c.customer_id
                               ORDER BY c.orders DESC, c.product_type ASC NULLS LAST) AS INTEGER) AS rank
FROM counts c JOIN d_customer u USING (customer_id)"""
)

CUSTOMER_COHORT_RETENTION_SQL = (
    WAREHOUSE_CTES
    + """,
active AS (SELECT DISTINCT customer_id, report_period FROM priced),
cohorts AS (SELECT customer_id, min(report_period) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort,
       CAST(date_diff('month', CAST(c.cohort || '-01' AS DATE), CAST(a.report_period || '-01' AS DATE))
            AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort)
GROUP BY 1, 2, 3"""
)

PLATFORM_REVENUE_MONTHLY_SQL = (
    WAREHOUSE_CTES
    + """,
per_customer AS (
    SELECT customer_id, report_period, count(*) AS n, sum(product_price) AS money
    FROM priced GROUP BY 1, 2
)
SELECT report_period, CAST(sum(n) AS BIGINT) AS orders, CAST(sum(money) AS DECIMAL(18, 2)) AS gross,
       CAST(sum(money) * 0.1 AS DECIMAL(19, 3)) AS fee_exact,
       CAST(sum(CAST(round(money * 0.1) AS BIGINT)) AS BIGINT) AS fee_reported
FROM per_customer GROUP BY report_period"""
)

CRAFTSMAN_MONTHLY_REPORT_SQL = (
    WAREHOUSE_CTES
    + """,
favourite AS (
    SELECT craftsman_id, product_type,
           row_number() OVER (PARTITION BY craftsman_id
                              ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM priced GROUP BY craftsman_id, product_type
)
SELECT p.craftsman_id, k.craftsman_name, k.craftsman_email, p.report_period,
       CAST(sum(product_price) AS DECIMAL(15, 2)) AS craftsman_money,
       CAST(round(sum(product_price) * 0.1) AS BIGINT) AS platform_money,
       count(*) AS count_order, count(DISTINCT customer_id) AS count_customers,
       CAST(CAST((2 * CAST(sum(product_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*))
                 AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2)) AS avg_price_order,
       CAST(quantile_cont(days, 0.5) AS DECIMAL(10, 1)) AS median_time_order_completed,
       count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
       fav.product_type AS top_product_category
FROM priced p
JOIN d_craftsman k USING (craftsman_id)
JOIN favourite fav ON fav.craftsman_id = p.craftsman_id AND fav.rn = 1
GROUP BY p.craftsman_id, k.craftsman_name, k.craftsman_email, p.report_period, fav.product_type"""
)

REPORT_MONTHLY_FAVOURITES_SQL = (
    WAREHOUSE_CTES
    + """,
cats AS (
    SELECT customer_id, report_period, product_type,
           row_number() OVER (PARTITION BY customer_id, report_period
                              ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM priced GROUP BY 1, 2, 3
),
makers AS (
    SELECT customer_id, report_period, craftsman_id,
           row_number() OVER (PARTITION BY customer_id, report_period
                              ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM priced GROUP BY 1, 2, 3
)
SELECT c.customer_id, u.customer_name, u.customer_email, c.report_period,
       c.product_type AS top_product_category, CAST(m.craftsman_id AS VARCHAR) AS top_craftsman
FROM cats c
JOIN makers m ON m.customer_id = c.customer_id AND m.report_period = c.report_period AND m.rn = 1
JOIN d_customer u ON u.customer_id = c.customer_id
WHERE c.rn = 1"""
)

COMPLETION_ANOMALIES_SQL = (
    WAREHOUSE_CTES
    + """,
flags AS (
    SELECT order_id, order_created_date, order_completion_date, order_status,
           CAST(order_completion_date - order_created_date AS INTEGER) AS days,
           [CASE WHEN order_completion_date < order_created_date THEN 'negative_duration' END,
            CASE WHEN order_completion_date > DATE '2024-01-02' THEN 'after_export' END,
            CASE WHEN order_status = 'done' AND order_completion_date IS NULL THEN 'done_without_date' END,
            CASE WHEN order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done'
                 THEN 'date_without_done' END] AS a
    FROM f_order
)
SELECT order_id, anomaly, order_created_date, order_completion_date, order_status, days
FROM (SELECT *, unnest(a) AS anomaly FROM flags)
WHERE anomaly IS NOT NULL"""
)

STATUS_PROFILE_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT order_status, count(*) AS records,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS known
FROM records GROUP BY order_status"""
)

REPRICED_PRODUCTS_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT product_name, product_description,
       list_sort(list_distinct(list(product_price) FILTER (WHERE product_price IS NOT NULL))) AS prices,
       CAST(count(DISTINCT product_price) AS BIGINT) AS n_prices
FROM records
WHERE product_name IS NOT NULL AND product_description IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT product_price) > 1"""
)

ORPHAN_ORDERS_SQL = """
SELECT 'catalogue_orders' AS source_table, o.order_id, 'catalogue' AS missing_partner
FROM catalogue_orders o
WHERE NOT EXISTS (SELECT 1 FROM catalogue c
                  WHERE c.product_id = o.product_id AND c.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'norm_orders', o.order_id, 'craftsman' FROM norm_orders o
WHERE NOT EXISTS (SELECT 1 FROM norm_craftsmen k WHERE k.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'norm_orders', o.order_id, 'customer' FROM norm_orders o
WHERE NOT EXISTS (SELECT 1 FROM norm_customers u WHERE u.customer_id = o.customer_id)
UNION ALL
SELECT 'ext_orders', o.order_id, 'customer' FROM ext_orders o
WHERE NOT EXISTS (SELECT 1 FROM ext_customers u WHERE u.customer_id = o.customer_id)"""

SOURCE_CONFLICTS_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT 'craftsman' AS dimension, craftsman_name AS name, craftsman_email AS email,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS DECIMAL(15, 2)) AS price,
       count(*) AS variants
FROM (SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM records
      WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL)
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'customer', customer_name, customer_email, NULL, NULL, count(*)
FROM (SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM records
      WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL)
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'product', product_name, NULL, product_description, product_price, count(*)
FROM (SELECT DISTINCT product_name, product_description, product_price, product_type FROM records
      WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL)
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1"""
)
