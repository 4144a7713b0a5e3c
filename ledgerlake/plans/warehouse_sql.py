"""The warehouse and its reports restated as DuckDB SQL over the raw exports.

An independent, single-statement description of what each job returns,
used by the tests to check the Spark jobs.  The raw exports are expected as
views named ``src_customers``, ``src_stores``, ``src_products``,
``src_orders`` and ``src_order_items``; file order is the scan order of
each export.  Money is summed as ``DECIMAL(38,2)`` as in the Spark jobs.
"""

from __future__ import annotations

# Common table expressions building silver and gold from the raw exports.
WAREHOUSE_CTES = """
WITH
raw_customers AS (SELECT *, row_number() OVER () - 1 AS pos FROM src_customers),
raw_orders AS (SELECT *, row_number() OVER () - 1 AS pos FROM src_orders),
raw_items AS (SELECT *, row_number() OVER () - 1 AS pos FROM src_order_items),
silver_customers AS (
    SELECT CAST(trim(customer_ref) AS BIGINT) AS customer_id,
           trim(full_name) AS name,
           coalesce(nullif(trim(city), ''), 'Unknown') AS city,
           CASE
               WHEN registration_date LIKE '____-__-__'
                   THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE)
               WHEN registration_date LIKE '__.__.____' OR registration_date LIKE '__.__.____ '
                   THEN CAST(strptime(substr(registration_date, 1, 10), '%d.%m.%Y') AS DATE)
           END AS registration_date,
           coalesce(nullif(trim(customer_type), ''), 'Unknown') AS type
    FROM raw_customers
    WHERE trim(customer_ref) <> ''
),
silver_stores AS (
    SELECT DISTINCT CAST(trim(store_ref) AS BIGINT) AS store_id,
           lower(trim(title)) AS title,
           trim(city) AS city,
           coalesce(nullif(trim(region), ''), 'Unknown') AS region
    FROM src_stores
    WHERE trim(store_ref) <> ''
),
silver_products AS (
    SELECT CAST(trim(product_ref) AS BIGINT) AS product_id,
           trim(title) AS title,
           lower(trim(category)) AS category,
           CAST(TRY_CAST(trim(cost) AS DECIMAL(24,10)) AS DOUBLE) AS cost
    FROM src_products
    WHERE trim(product_ref) <> ''
),
first_orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY pos) AS occurrence
        FROM raw_orders WHERE trim(order_ref) <> ''
    ) WHERE occurrence = 1
),
typed_orders AS (
    SELECT CAST(trim(order_ref) AS BIGINT) AS order_id,
           customer_name,
           trim(split_part(customer_name, ' ', 2) || ' ' || split_part(customer_name, ' ', 1)) AS swapped,
           trim(customer_name) AS written,
           CASE WHEN regexp_matches(trim(split_part(store_ref, '.', 1)), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(split_part(store_ref, '.', 1)) AS BIGINT) END AS store_id,
           CASE
               WHEN order_date LIKE '__/__/____' THEN CAST(strptime(order_date, '%d/%m/%Y') AS DATE)
               WHEN order_date LIKE '____-__-__' THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
           END AS order_date,
           nullif(lower(trim(status)), '') AS status,
           pos
    FROM first_orders
),
resolved_orders AS (
    SELECT o.order_id,
           coalesce(c1.customer_id, c2.customer_id) AS customer_id,
           o.store_id, o.order_date, o.status,
           o.customer_name AS raw_name,
           CASE WHEN c1.customer_id IS NOT NULL THEN 'swapped'
                WHEN c2.customer_id IS NOT NULL THEN 'as_written' END AS matched_by,
           o.pos
    FROM typed_orders o
    LEFT JOIN silver_customers c1 ON c1.name = o.swapped
    LEFT JOIN silver_customers c2 ON c2.name = o.written
),
silver_orders AS (
    SELECT order_id, customer_id, store_id, order_date, status FROM resolved_orders
),
first_items AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY item_ref ORDER BY pos) AS occurrence
        FROM raw_items WHERE trim(item_ref) <> ''
    ) WHERE occurrence = 1
),
resolved_items AS (
    SELECT CAST(trim(i.item_ref) AS BIGINT) AS item_id,
           CAST(trim(i.order_ref) AS BIGINT) AS order_id,
           p.product_id,
           coalesce(TRY_CAST(round(TRY_CAST(trim(i.qty) AS DECIMAL(24,10)), 0) AS INTEGER), 1) AS quantity,
           TRY_CAST(trim(i.price) AS DECIMAL(24,10)) AS price_exact,
           i.product AS raw_product
    FROM first_items i
    LEFT JOIN silver_products p ON p.title = trim(i.product)
),
silver_order_items AS (
    SELECT item_id, order_id, product_id, quantity, CAST(price_exact AS DOUBLE) AS price FROM resolved_items
),
fact AS (
    SELECT i.item_id, i.order_id, o.customer_id, i.product_id, o.store_id, o.order_date AS date,
           i.quantity, CAST(i.price_exact AS DOUBLE) AS price,
           CAST(round(CAST(i.quantity AS DECIMAL(11,0)) * i.price_exact, 2) AS DECIMAL(38,2)) AS money
    FROM resolved_items i
    JOIN silver_orders o ON o.order_id = i.order_id
),
fact_sales AS (
    SELECT item_id, order_id, customer_id, product_id, store_id, date, quantity, price,
           CAST(money AS DOUBLE) AS revenue
    FROM fact
)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


SILVER_CUSTOMERS_SQL = _q("SELECT * FROM silver_customers")
SILVER_STORES_SQL = _q("SELECT * FROM silver_stores")
SILVER_PRODUCTS_SQL = _q("SELECT * FROM silver_products")
SILVER_ORDERS_SQL = _q("SELECT * FROM silver_orders")
SILVER_ORDER_ITEMS_SQL = _q("SELECT * FROM silver_order_items")
GOLD_FACT_SALES_SQL = _q("SELECT * FROM fact_sales")
GOLD_DIM_DATE_SQL = _q("""
SELECT DISTINCT date, CAST(month(date) AS BIGINT) AS month, CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(year(date) AS BIGINT) AS year
FROM fact_sales WHERE date IS NOT NULL
""")

TOP_PRODUCTS_BY_REGION_SQL = _q("""
, newest AS (SELECT max(year(date) * 4 + quarter(date)) AS q FROM fact WHERE date IS NOT NULL)
, totals AS (
    SELECT s.region, p.title AS product, sum(f.money) AS total
    FROM fact f
    JOIN silver_products p ON p.product_id = f.product_id
    JOIN silver_stores s ON s.store_id = f.store_id
    WHERE f.store_id IS NOT NULL AND year(f.date) * 4 + quarter(f.date) = (SELECT q FROM newest)
    GROUP BY s.region, p.title
)
SELECT region, product, CAST(round(total, 2) AS DOUBLE) AS total_revenue, rank_in_region
FROM (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY total DESC NULLS LAST) AS BIGINT) AS rank_in_region
      FROM totals)
WHERE rank_in_region <= 5
""")

CUSTOMER_SEGMENTS_SQL = _q("""
, bound AS (SELECT max(date) - INTERVAL 12 MONTH AS lo FROM fact)
, totals AS (
    SELECT c.customer_id, c.name, c.type, sum(f.money) AS total
    FROM fact f JOIN silver_customers c ON c.customer_id = f.customer_id
    WHERE f.date >= (SELECT lo FROM bound)
    GROUP BY c.customer_id, c.name, c.type
)
SELECT customer_id, name, type, CAST(round(total, 2) AS DOUBLE) AS total_revenue,
       CASE ntile(3) OVER (ORDER BY total DESC NULLS LAST, customer_id, name, type)
           WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' WHEN 3 THEN 'Low Value' END AS segment
FROM totals
""")

PRODUCT_PAIRS_SQL = _q("""
, pairs AS (
    SELECT p1.title AS product_1, p2.title AS product_2, count(*) AS co_occurrences
    FROM fact a
    JOIN fact b ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN silver_products p1 ON p1.product_id = a.product_id
    JOIN silver_products p2 ON p2.product_id = b.product_id
    GROUP BY p1.title, p2.title
)
SELECT product_1, product_2, CAST(co_occurrences AS BIGINT) AS co_occurrences
FROM pairs ORDER BY co_occurrences DESC, product_1, product_2 LIMIT 10
""")

MULTI_QUARTER_CUSTOMERS_SQL = _q("""
, per AS (
    SELECT customer_id, count(DISTINCT year(date) * 4 + quarter(date)) AS quarters
    FROM fact WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id
)
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE quarters > 1) AS BIGINT) AS multi_quarter_customers,
       -- percent to two places, half up, in integer arithmetic
       CASE WHEN count(*) > 0 THEN CAST(
           ((2 * CAST(count(*) FILTER (WHERE quarters > 1) AS HUGEINT) * 10000 + count(*)) // (2 * count(*))) / 100.0
           AS DOUBLE) END AS pct_multi_quarter
FROM per
""")

MONTHLY_REVENUE_SQL = _q("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(money) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact WHERE date IS NOT NULL GROUP BY 1
""")

REVENUE_BY_PRODUCT_SQL = _q("""
SELECT p.title AS product, CAST(sum(f.money) AS DOUBLE) AS revenue
FROM fact f JOIN silver_products p ON p.product_id = f.product_id GROUP BY p.title
""")

QUARTERLY_REGION_REVENUE_SQL = _q("""
SELECT CAST(year(f.date) AS VARCHAR) || ' Q' || CAST(quarter(f.date) AS VARCHAR) AS period, s.region,
       CAST(sum(f.money) AS DOUBLE) AS revenue
FROM fact f JOIN silver_stores s ON s.store_id = f.store_id
WHERE f.date IS NOT NULL AND f.store_id IS NOT NULL
GROUP BY 1, 2
""")

ORDER_STATUS_BREAKDOWN_SQL = _q("""
SELECT o.status, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact f JOIN silver_orders o ON o.order_id = f.order_id
WHERE o.status IS NOT NULL GROUP BY o.status
""")

UNRESOLVED_CUSTOMER_AUDIT_SQL = _q("""
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS unresolved_orders
FROM silver_orders
""")

RESOLVE_ORDER_CUSTOMERS_SQL = _q("SELECT order_id, raw_name, customer_id, matched_by FROM resolved_orders")
RESOLVE_LINE_PRODUCTS_SQL = _q("SELECT item_id, raw_product, product_id FROM resolved_items")

CUSTOMER_LIFETIME_VALUE_SQL = _q("""
SELECT c.customer_id, c.name, c.type, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(sum(f.money) AS DOUBLE) AS revenue, min(f.date) AS first_date, max(f.date) AS last_date
FROM (SELECT *, row_number() OVER () AS dim_row FROM silver_customers) c
LEFT JOIN fact f ON f.customer_id = c.customer_id
GROUP BY c.dim_row, c.customer_id, c.name, c.type
""")

DAILY_REVENUE_SQL = _q("""
SELECT date, CAST(sum(money) AS DOUBLE) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines
FROM fact WHERE date IS NOT NULL GROUP BY date
""")

CATEGORY_REVENUE_SQL = _q("""
SELECT p.category, CAST(sum(f.money) AS DOUBLE) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines
FROM fact f JOIN silver_products p ON p.product_id = f.product_id GROUP BY p.category
""")

BASKET_PRODUCT_ID_PAIRS_SQL = _q("""
SELECT a.product_id AS product_id_1, b.product_id AS product_id_2, CAST(count(*) AS BIGINT) AS line_pairs,
       CAST(count(DISTINCT a.order_id) AS BIGINT) AS orders
FROM fact a JOIN fact b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
""")

CUSTOMER_RFM_SCORES_SQL = _q("""
, anchor AS (SELECT max(date) AS d FROM fact)
SELECT customer_id, max(date) AS last_purchase,
       CAST(datediff('day', max(date), (SELECT d FROM anchor)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
       CAST(round(sum(money), 2) AS DOUBLE) AS monetary
FROM fact WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id
""")

BLANK_KEY_REJECTS_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(trim(customer_ref), '') = '') AS BIGINT) AS rejected FROM src_customers
UNION ALL SELECT 'stores', count(*), count(*) FILTER (WHERE coalesce(trim(store_ref), '') = '') FROM src_stores
UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE coalesce(trim(product_ref), '') = '') FROM src_products
UNION ALL SELECT 'orders', count(*), count(*) FILTER (WHERE coalesce(trim(order_ref), '') = '') FROM src_orders
UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE coalesce(trim(item_ref), '') = '') FROM src_order_items
"""

CITY_REVENUE_SQL = _q("""
SELECT c.city, CAST(sum(f.money) AS DOUBLE) AS revenue, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact f JOIN silver_customers c ON c.customer_id = f.customer_id GROUP BY c.city
""")

CUSTOMER_TYPE_REVENUE_SQL = _q("""
SELECT c.type, CAST(year(f.date) AS VARCHAR) || ' Q' || CAST(quarter(f.date) AS VARCHAR) AS period,
       CAST(sum(f.money) AS DOUBLE) AS revenue, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact f JOIN silver_customers c ON c.customer_id = f.customer_id
WHERE f.date IS NOT NULL GROUP BY 1, 2
""")

REGISTRATION_COHORT_REVENUE_SQL = _q("""
SELECT CAST(year(c.registration_date) AS BIGINT) AS cohort_year, CAST(year(f.date) AS BIGINT) AS sale_year,
       CAST(sum(f.money) AS DOUBLE) AS revenue, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact f JOIN silver_customers c ON c.customer_id = f.customer_id
WHERE f.date IS NOT NULL GROUP BY 1, 2
""")

STORE_REVENUE_RANK_BY_REGION_SQL = _q("""
, totals AS (
    SELECT s.region, s.store_id, sum(f.money) AS revenue
    FROM fact f JOIN silver_stores s ON s.store_id = f.store_id GROUP BY s.region, s.store_id
)
SELECT region, store_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS rank_in_region
FROM totals
""")

TOP_CUSTOMERS_BY_STORE_SQL = _q("""
, totals AS (
    SELECT store_id, customer_id, sum(money) AS revenue FROM fact
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY store_id, customer_id
)
SELECT * FROM (
    SELECT store_id, customer_id, CAST(revenue AS DOUBLE) AS revenue,
           CAST(rank() OVER (PARTITION BY store_id ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS rank_in_store
    FROM totals
) WHERE rank_in_store <= 3
""")

REGION_STATUS_BREAKDOWN_SQL = _q("""
SELECT s.region, o.status, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact f JOIN silver_orders o ON o.order_id = f.order_id JOIN silver_stores s ON s.store_id = f.store_id
WHERE o.status IS NOT NULL GROUP BY 1, 2
""")

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = _q("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(money) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       -- decimal division in DuckDB yields a double; divide whole cents exactly, half away from zero
       CAST(sign(sum(money)) * ((2 * abs(CAST(sum(money) * 100 AS HUGEINT)) + count(DISTINCT order_id))
                                // (2 * count(DISTINCT order_id))) / 100.0 AS DOUBLE) AS avg_order_value
FROM fact WHERE date IS NOT NULL GROUP BY 1
""")

BASKET_SIZE_DISTRIBUTION_SQL = _q("""
, per AS (SELECT order_id, count(*) AS lines, sum(quantity) AS units FROM fact GROUP BY order_id)
SELECT CAST(lines AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units
FROM per GROUP BY lines
""")

STORE_MONTHLY_REVENUE_SQL = _q("""
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(money) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact WHERE date IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_MARGIN_SQL = _q("""
SELECT p.product_id, p.title, CAST(sum(f.money) AS DOUBLE) AS revenue,
       CAST(sum(f.quantity * CAST(p.cost AS DECIMAL(24,10))) AS DOUBLE) AS cost_of_goods,
       CAST(sum(f.money) - sum(f.quantity * CAST(p.cost AS DECIMAL(24,10))) AS DOUBLE) AS margin
FROM fact f JOIN silver_products p ON p.product_id = f.product_id GROUP BY p.product_id, p.title
""")

CUSTOMER_QUARTER_ACTIVITY_SQL = _q("""
SELECT customer_id, CAST(count(DISTINCT year(date) * 4 + quarter(date)) AS BIGINT) AS quarters,
       min(date) AS first_date, max(date) AS last_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id
""")

NEW_VS_RETURNING_CUSTOMERS_BY_MONTH_SQL = _q("""
, active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month
    FROM fact WHERE customer_id IS NOT NULL AND date IS NOT NULL
)
, firsts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT a.month, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE a.month = f.first_month) AS BIGINT) AS new_buyers,
       CAST(count(*) FILTER (WHERE a.month <> f.first_month) AS BIGINT) AS returning_buyers
FROM active a JOIN firsts f USING (customer_id) GROUP BY a.month
""")

REGION_QUARTER_SHARE_SQL = _q("""
, totals AS (
    SELECT CAST(year(f.date) AS VARCHAR) || ' Q' || CAST(quarter(f.date) AS VARCHAR) AS period, s.region,
           sum(f.money) AS revenue
    FROM fact f JOIN silver_stores s ON s.store_id = f.store_id
    WHERE f.date IS NOT NULL AND f.store_id IS NOT NULL GROUP BY 1, 2
)
SELECT period, region, CAST(revenue AS DOUBLE) AS revenue,
       -- percent to two places from whole cents, half away from zero
       CASE WHEN period_total <> 0 THEN CAST(
           sign(revenue) * sign(period_total)
           * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(period_total * 100 AS HUGEINT)))
              // (2 * abs(CAST(period_total * 100 AS HUGEINT)))) / 100.0 AS DOUBLE) END AS share_pct
FROM (SELECT *, sum(revenue) OVER (PARTITION BY period) AS period_total FROM totals)
""")

LATEST_SALE_DATE_SQL = _q("""
SELECT max(date) AS max_date, CAST(year(max(date)) * 4 + quarter(max(date)) AS BIGINT) AS max_quarter_index FROM fact
""")

LATEST_QUARTER_SALES_SQL = _q("""
SELECT * FROM fact_sales
WHERE year(date) * 4 + quarter(date) = (SELECT max(year(date) * 4 + quarter(date)) FROM fact_sales)
""")

TRAILING_YEAR_SALES_SQL = _q("""
SELECT * FROM fact_sales WHERE date >= (SELECT max(date) - INTERVAL 12 MONTH FROM fact_sales)
""")

ENRICHED_SALES_SQL = _q("""
SELECT f.item_id, f.order_id, f.date, c.name AS customer_name, c.type AS customer_type, p.title AS product,
       p.category, s.region, f.quantity, f.revenue
FROM fact_sales f
JOIN silver_customers c ON c.customer_id = f.customer_id
JOIN silver_products p ON p.product_id = f.product_id
JOIN silver_stores s ON s.store_id = f.store_id
""")

ORPHAN_ORDER_LINES_SQL = _q("""
SELECT * FROM silver_order_items i WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
""")

ORDERS_WITHOUT_LINES_SQL = _q("""
SELECT * FROM silver_orders o WHERE NOT EXISTS (SELECT 1 FROM silver_order_items i WHERE i.order_id = o.order_id)
""")

DUPLICATE_ORDER_REJECTS_SQL = _q("""
, ranked_orders AS (
    SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY pos) AS occurrence,
           first_value(customer_name) OVER w AS k1, first_value(store_ref) OVER w AS k2,
           first_value(order_date) OVER w AS k3, first_value(status) OVER w AS k4
    FROM raw_orders WHERE trim(order_ref) <> ''
    WINDOW w AS (PARTITION BY order_ref ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
, ranked_items AS (
    SELECT *, row_number() OVER (PARTITION BY item_ref ORDER BY pos) AS occurrence,
           first_value(order_ref) OVER w AS k1, first_value(product) OVER w AS k2,
           first_value(qty) OVER w AS k3, first_value(price) OVER w AS k4
    FROM raw_items WHERE trim(item_ref) <> ''
    WINDOW w AS (PARTITION BY item_ref ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT 'orders' AS source, order_ref AS raw_key, CAST(pos AS BIGINT) AS file_position,
       (customer_name IS NOT DISTINCT FROM k1 AND store_ref IS NOT DISTINCT FROM k2
        AND order_date IS NOT DISTINCT FROM k3 AND status IS NOT DISTINCT FROM k4) AS exact_copy
FROM ranked_orders WHERE occurrence > 1
UNION ALL
SELECT 'order_items', item_ref, CAST(pos AS BIGINT),
       (order_ref IS NOT DISTINCT FROM k1 AND product IS NOT DISTINCT FROM k2
        AND qty IS NOT DISTINCT FROM k3 AND price IS NOT DISTINCT FROM k4)
FROM ranked_items WHERE occurrence > 1
""")

PARSE_ORDER_DATES_SQL = _q("""
SELECT CAST(pos AS BIGINT) AS file_position, order_date AS raw_date,
       CASE WHEN order_date LIKE '__/__/____' THEN CAST(strptime(order_date, '%d/%m/%Y') AS DATE)
            WHEN order_date LIKE '____-__-__' THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date
FROM raw_orders
""")

COERCE_LINE_QUANTITIES_SQL = _q("""
SELECT CAST(pos AS BIGINT) AS file_position, qty AS raw_qty,
       coalesce(TRY_CAST(round(TRY_CAST(trim(qty) AS DECIMAL(24,10)), 0) AS INTEGER), 1) AS quantity
FROM raw_items
""")

LINE_REVENUE_SQL = _q("""
, typed AS (
    SELECT pos, coalesce(TRY_CAST(round(TRY_CAST(trim(qty) AS DECIMAL(24,10)), 0) AS INTEGER), 1) AS quantity,
           TRY_CAST(trim(price) AS DECIMAL(24,10)) AS price
    FROM raw_items
)
SELECT CAST(pos AS BIGINT) AS file_position, quantity, CAST(price AS DOUBLE) AS price,
       CAST(round(CAST(quantity AS DECIMAL(11,0)) * price, 2) AS DOUBLE) AS revenue
FROM typed
""")

REPAIR_STORE_REFS_SQL = _q("""
SELECT CAST(pos AS BIGINT) AS file_position, store_ref AS raw_store,
       CASE WHEN regexp_matches(trim(split_part(store_ref, '.', 1)), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(split_part(store_ref, '.', 1)) AS BIGINT) END AS store_id
FROM raw_orders
""")

SWAP_CUSTOMER_NAMES_SQL = _q("""
SELECT CAST(pos AS BIGINT) AS file_position, customer_name AS raw_name,
       trim(split_part(customer_name, ' ', 2) || ' ' || split_part(customer_name, ' ', 1)) AS swapped_name
FROM raw_orders
""")

PARSE_REGISTRATION_DATES_SQL = _q("""
SELECT CAST(pos AS BIGINT) AS file_position, registration_date AS raw_date,
       CASE WHEN registration_date LIKE '____-__-__'
                THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE)
            WHEN registration_date LIKE '__.__.____' OR registration_date LIKE '__.__.____ '
                THEN CAST(strptime(substr(registration_date, 1, 10), '%d.%m.%Y') AS DATE) END AS registration_date
FROM raw_customers
""")

PRODUCT_TITLE_COLLISIONS_SQL = _q("""
SELECT title, CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(product_id))) AS product_ids
FROM silver_products WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
""")

CUSTOMER_NAME_COLLISIONS_SQL = _q("""
SELECT name, CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(customer_id))) AS customer_ids
FROM silver_customers WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
""")

STORE_KEY_CONFLICTS_SQL = _q("""
SELECT store_id, CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(region))) AS regions
FROM silver_stores GROUP BY store_id HAVING count(*) >= 2
""")

STATUS_LABELS_SQL = """
WITH per AS (SELECT status AS raw_status, count(*) AS rows FROM src_orders GROUP BY status),
folded AS (SELECT raw_status, nullif(lower(trim(raw_status)), '') AS status, rows FROM per)
SELECT raw_status, status,
       array_to_string(list_transform(string_split(status, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')
           AS label,
       CAST(rows AS BIGINT) AS rows
FROM folded
"""

STAGE_BRONZE_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM src_customers
UNION ALL SELECT 'stores', count(*) FROM src_stores
UNION ALL SELECT 'products', count(*) FROM src_products
UNION ALL SELECT 'orders', count(*) FROM src_orders
UNION ALL SELECT 'order_items', count(*) FROM src_order_items
"""

WAREHOUSE_ROW_AUDIT_SQL = _q("""
SELECT 'bronze' AS layer, 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM src_customers
UNION ALL SELECT 'bronze', 'stores', count(*) FROM src_stores
UNION ALL SELECT 'bronze', 'products', count(*) FROM src_products
UNION ALL SELECT 'bronze', 'orders', count(*) FROM src_orders
UNION ALL SELECT 'bronze', 'order_items', count(*) FROM src_order_items
UNION ALL SELECT 'silver', 'customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'stores', count(*) FROM silver_stores
UNION ALL SELECT 'silver', 'products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver', 'order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM silver_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM silver_products
UNION ALL SELECT 'gold', 'dim_stores', count(*) FROM silver_stores
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'dim_date', count(DISTINCT date) FROM fact_sales
""")

LATE_ORDER_COUNTS_SQL = _q("""
, dated AS (
    SELECT order_date,
           max(order_date) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM resolved_orders WHERE order_date IS NOT NULL
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_date < prior_max) AS BIGINT) AS late_orders
FROM dated GROUP BY 1
""")

PRODUCT_ASSOCIATION_RULES_SQL = _q("""
, baskets AS (
    SELECT DISTINCT f.order_id, p.title FROM fact f JOIN silver_products p ON p.product_id = f.product_id
)
, n AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
, holding AS (SELECT title, count(*) AS holding FROM baskets GROUP BY title)
, together AS (
    SELECT a.title AS antecedent, b.title AS consequent, count(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.title <> b.title
    GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT t.antecedent, t.consequent, CAST(t.orders_both AS BIGINT) AS orders_both,
       t.orders_both / n.n AS support,
       t.orders_both / ha.holding AS confidence,
       (t.orders_both / ha.holding) / (hc.holding / n.n) AS lift
FROM together t, n
JOIN holding ha ON ha.title = t.antecedent
JOIN holding hc ON hc.title = t.consequent
""")

CANCELLED_REVENUE_SHARE_SQL = _q("""
, flags AS (SELECT order_id, coalesce(bool_or(status = 'cancelled'), false) AS c FROM silver_orders GROUP BY order_id)
, per AS (
    SELECT CAST(date_trunc('month', f.date) AS DATE) AS month, sum(f.money) AS revenue,
           coalesce(sum(f.money) FILTER (WHERE fl.c), 0) AS cancelled
    FROM fact f LEFT JOIN flags fl ON fl.order_id = f.order_id
    WHERE f.date IS NOT NULL GROUP BY 1
)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(cancelled AS DOUBLE) AS cancelled_revenue,
       -- percent to two places from whole cents, half away from zero
       CASE WHEN revenue <> 0 THEN CAST(
           sign(cancelled) * sign(revenue)
           * ((2 * abs(CAST(cancelled * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) / 100.0 AS DOUBLE) END AS cancelled_pct
FROM per
""")

PRODUCT_PRICE_DRIFT_SQL = _q("""
SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices, min(price) AS min_price, max(price) AS max_price
FROM fact WHERE date IS NOT NULL AND price IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
""")

CUSTOMER_ORDER_GAPS_SQL = _q("""
, days AS (
    SELECT DISTINCT customer_id, order_date FROM silver_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
, gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days, CAST(count(gap) AS BIGINT) AS gaps,
       CAST(median(gap) AS DOUBLE) AS median_gap_days, CAST(max(gap) AS BIGINT) AS longest_gap_days
FROM gaps GROUP BY customer_id HAVING count(gap) > 0
""")

CROSS_CITY_REVENUE_SQL = _q("""
SELECT c.city AS customer_city, s.city AS store_city, CAST(sum(f.money) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact f JOIN silver_customers c ON c.customer_id = f.customer_id JOIN silver_stores s ON s.store_id = f.store_id
WHERE c.city <> s.city GROUP BY 1, 2
""")

WEEKDAY_REVENUE_SQL = _q("""
, per_day AS (SELECT date, sum(money) AS revenue, count(*) AS lines FROM fact WHERE date IS NOT NULL GROUP BY date)
, by_weekday AS (
    SELECT CAST(isodow(date) AS INTEGER) AS weekday, sum(revenue) AS revenue, sum(lines) AS lines, count(*) AS days
    FROM per_day GROUP BY 1
)
, orders AS (
    SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(DISTINCT order_id) AS orders
    FROM fact WHERE date IS NOT NULL GROUP BY 1
)
SELECT w.weekday, CAST(w.revenue AS DOUBLE) AS revenue, CAST(o.orders AS BIGINT) AS orders,
       CAST(w.lines AS BIGINT) AS lines, CAST(w.days AS BIGINT) AS trading_days,
       -- revenue per day to whole cents, half away from zero, in integer arithmetic
       CAST(sign(w.revenue) * ((2 * abs(CAST(w.revenue * 100 AS HUGEINT)) + w.days) // (2 * w.days)) / 100.0
            AS DOUBLE) AS revenue_per_day
FROM by_weekday w JOIN orders o ON o.weekday = w.weekday
""")

PRODUCT_REPEAT_RATE_SQL = _q("""
, per AS (
    SELECT product_id, customer_id, count(DISTINCT order_id) AS orders
    FROM fact WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE orders > 1) AS BIGINT) AS repeat_buyers,
       -- percent to two places, half up, in integer arithmetic
       CAST(((2 * CAST(count(*) FILTER (WHERE orders > 1) AS HUGEINT) * 10000 + count(*)) // (2 * count(*))) / 100.0
            AS DOUBLE) AS repeat_pct
FROM per GROUP BY product_id
""")

ORACLE_SQL = {
    "product_repeat_rate": PRODUCT_REPEAT_RATE_SQL,
    "weekday_revenue": WEEKDAY_REVENUE_SQL,
    "customer_order_gaps": CUSTOMER_ORDER_GAPS_SQL,
    "cross_city_revenue": CROSS_CITY_REVENUE_SQL,
    "cancelled_revenue_share": CANCELLED_REVENUE_SHARE_SQL,
    "product_price_drift": PRODUCT_PRICE_DRIFT_SQL,
    "product_association_rules": PRODUCT_ASSOCIATION_RULES_SQL,
    "status_labels": STATUS_LABELS_SQL,
    "stage_bronze": STAGE_BRONZE_SQL,
    "warehouse_row_audit": WAREHOUSE_ROW_AUDIT_SQL,
    "build_warehouse": WAREHOUSE_ROW_AUDIT_SQL,
    "late_order_counts": LATE_ORDER_COUNTS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_stores": SILVER_STORES_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "gold_dim_customers": SILVER_CUSTOMERS_SQL,
    "gold_dim_products": SILVER_PRODUCTS_SQL,
    "gold_dim_stores": SILVER_STORES_SQL,
    "gold_fact_sales": GOLD_FACT_SALES_SQL,
    "gold_dim_date": GOLD_DIM_DATE_SQL,
    "top_products_by_region": TOP_PRODUCTS_BY_REGION_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "multi_quarter_customers": MULTI_QUARTER_CUSTOMERS_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "revenue_by_product": REVENUE_BY_PRODUCT_SQL,
    "quarterly_region_revenue": QUARTERLY_REGION_REVENUE_SQL,
    "order_status_breakdown": ORDER_STATUS_BREAKDOWN_SQL,
    "unresolved_customer_audit": UNRESOLVED_CUSTOMER_AUDIT_SQL,
    "resolve_order_customers": RESOLVE_ORDER_CUSTOMERS_SQL,
    "resolve_line_products": RESOLVE_LINE_PRODUCTS_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "basket_product_id_pairs": BASKET_PRODUCT_ID_PAIRS_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "blank_key_rejects": BLANK_KEY_REJECTS_SQL,
    "city_revenue": CITY_REVENUE_SQL,
    "customer_type_revenue": CUSTOMER_TYPE_REVENUE_SQL,
    "registration_cohort_revenue": REGISTRATION_COHORT_REVENUE_SQL,
    "store_revenue_rank_by_region": STORE_REVENUE_RANK_BY_REGION_SQL,
    "top_customers_by_store": TOP_CUSTOMERS_BY_STORE_SQL,
    "region_status_breakdown": REGION_STATUS_BREAKDOWN_SQL,
    "average_order_value_by_month": AVERAGE_ORDER_VALUE_BY_MONTH_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "store_monthly_revenue": STORE_MONTHLY_REVENUE_SQL,
    "product_margin": PRODUCT_MARGIN_SQL,
    "customer_quarter_activity": CUSTOMER_QUARTER_ACTIVITY_SQL,
    "new_vs_returning_customers_by_month": NEW_VS_RETURNING_CUSTOMERS_BY_MONTH_SQL,
    "region_quarter_share": REGION_QUARTER_SHARE_SQL,
    "latest_sale_date": LATEST_SALE_DATE_SQL,
    "latest_quarter_sales": LATEST_QUARTER_SALES_SQL,
    "trailing_year_sales": TRAILING_YEAR_SALES_SQL,
    "enriched_sales": ENRICHED_SALES_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
    "duplicate_order_rejects": DUPLICATE_ORDER_REJECTS_SQL,
    "parse_order_dates": PARSE_ORDER_DATES_SQL,
    "parse_registration_dates": PARSE_REGISTRATION_DATES_SQL,
    "coerce_line_quantities": COERCE_LINE_QUANTITIES_SQL,
    "line_revenue": LINE_REVENUE_SQL,
    "repair_store_refs": REPAIR_STORE_REFS_SQL,
    "swap_customer_names": SWAP_CUSTOMER_NAMES_SQL,
    "product_title_collisions": PRODUCT_TITLE_COLLISIONS_SQL,
    "customer_name_collisions": CUSTOMER_NAME_COLLISIONS_SQL,
    "store_key_conflicts": STORE_KEY_CONFLICTS_SQL,
}
