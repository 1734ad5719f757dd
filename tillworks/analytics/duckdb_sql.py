"""Reference DuckDB SQL for each analysis, run against the tables in a data folder.

The queries favour clarity over scalability. Tests validate the Spark jobs against their results.
"""


def rounded_average(total: str, count: str) -> str:
    """Build SQL for an average rounded to two decimals, half away from zero.

    Uses integer cents because DuckDB division is exact only on integers.
    """
    cents = f"CAST(abs({total}) * 100 AS HUGEINT)"
    return f"coalesce(sign({total}) * ((2 * {cents} + {count}) // nullif(2 * {count}, 0)) / 100, 0)"


def product_report(products: str, lines: str, reviews: str) -> str:
    """Build the product report query from the given product, order line and review relations."""
    return f"""
SELECT product_id, product_name, category,
       coalesce(units, 0)::BIGINT AS total_units_sold,
       coalesce(revenue, 0)::DOUBLE AS total_revenue,
       {rounded_average("stars", "rated")} AS average_rating,
       coalesce(written, 0) AS review_count
FROM {products}
LEFT JOIN (SELECT product_id, sum(quantity) AS units, sum(subtotal) AS revenue
           FROM {lines} GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, sum(rating) AS stars, count(rating) AS rated, count(*) AS written
           FROM {reviews} GROUP BY ALL) USING (product_id)
ORDER BY total_revenue DESC, product_name, product_id
"""


_SALES = "shop_order_items JOIN shop_orders USING (order_id)"
_MONTH = "date_trunc('month', order_date)::DATE"
_LATEST = "(SELECT max(order_date) FROM shop_orders)"
_ORDER_VALUES = f"""(
    SELECT order_id, customer_id, order_date, sum(subtotal) AS amount FROM {_SALES} GROUP BY ALL)"""
_BUYERS = f"""(
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(subtotal) AS spent,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT product_id) AS products
    FROM {_SALES} GROUP BY ALL)"""
_REVIEWS_GIVEN = """(
    SELECT customer_id, count(*) AS written, count(rating) AS rated, sum(rating) AS stars
    FROM shop_reviews GROUP BY ALL)"""

TOP_CUSTOMERS_BY_REVENUE = f"""
SELECT customer_id, first_name || ' ' || last_name AS customer_name, email, total_orders,
       spent::DOUBLE AS total_revenue
FROM {_BUYERS} JOIN shop_customers USING (customer_id)
ORDER BY spent DESC, customer_id LIMIT 20
"""

PRODUCT_PERFORMANCE_WITH_REVIEWS = product_report(
    "shop_products", "shop_order_items", "shop_reviews"
)

COMPLETE_ORDER_DETAILS = f"""
SELECT order_id, order_date, first_name || ' ' || last_name AS customer_name, product_name,
       quantity, subtotal::DOUBLE AS subtotal, status
FROM {_SALES} JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
WHERE order_date >= {_LATEST} - 30
ORDER BY order_date DESC, order_id DESC, order_item_id LIMIT 100
"""

CATEGORY_SALES_SUMMARY = f"""
SELECT category, total_orders, total_units_sold, revenue::DOUBLE AS total_revenue,
       {rounded_average("revenue", "total_orders")} AS average_order_value
FROM (SELECT category, count(DISTINCT order_id) AS total_orders,
             sum(quantity)::BIGINT AS total_units_sold, sum(subtotal) AS revenue
      FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY ALL)
ORDER BY revenue DESC, category
"""

CUSTOMER_ENGAGEMENT_METRICS = f"""
SELECT customer_id, first_name || ' ' || last_name AS customer_name, total_orders,
       spent::DOUBLE AS total_spent,
       {rounded_average("spent", "total_orders")} AS average_order_value,
       coalesce(written, 0) AS total_reviews,
       {rounded_average("stars", "rated")} AS average_rating_given
FROM {_BUYERS} JOIN shop_customers USING (customer_id)
LEFT JOIN {_REVIEWS_GIVEN} USING (customer_id)
WHERE total_orders >= 2 ORDER BY spent DESC, customer_id LIMIT 50
"""

RECENT_ORDERS = f"""
SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM shop_orders
WHERE order_date >= {_LATEST} - 30
"""

REPEAT_BUYERS = f"""
SELECT customer_id, total_orders, spent::DOUBLE AS total_spent, first_order_date, last_order_date
FROM {_BUYERS} WHERE total_orders >= 2
"""

DAILY_REVENUE_TREND = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
           AS order_date
    FROM shop_orders),
daily AS (
    SELECT order_date, count(order_id) AS total_orders, coalesce(sum(amount), 0) AS amount
    FROM calendar LEFT JOIN {_ORDER_VALUES} USING (order_date) GROUP BY ALL)
SELECT order_date, total_orders, amount::DOUBLE AS revenue,
       avg(amount) OVER (ORDER BY order_date ROWS 6 PRECEDING)::DOUBLE AS revenue_7d_avg,
       sum(amount) OVER (ORDER BY order_date)::DOUBLE AS running_revenue
FROM daily
"""

CATEGORY_MONTHLY_GROWTH = f"""
WITH monthly AS (
    SELECT category, {_MONTH} AS order_month, sum(subtotal) AS amount
    FROM {_SALES} JOIN shop_products USING (product_id) GROUP BY ALL)
SELECT m.category, m.order_month, m.amount::DOUBLE AS revenue,
       m.amount::DOUBLE / nullif(sum(m.amount) OVER (PARTITION BY m.order_month), 0)
           AS revenue_share,
       CASE WHEN p.amount > 0 THEN (m.amount - p.amount)::DOUBLE / p.amount END AS month_growth,
       CASE WHEN y.amount > 0 THEN (m.amount - y.amount)::DOUBLE / y.amount END AS year_growth
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category = m.category AND y.order_month = m.order_month - INTERVAL 1 YEAR
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, order_month,
       row_number() OVER (PARTITION BY category, order_month ORDER BY amount DESC, product_id)::INT
           AS sales_rank,
       product_id, product_name, units, amount::DOUBLE AS revenue
FROM (SELECT category, {_MONTH} AS order_month, product_id, product_name,
             sum(quantity)::BIGINT AS units, sum(subtotal) AS amount
      FROM {_SALES} JOIN shop_products USING (product_id) GROUP BY ALL)
QUALIFY sales_rank <= 10
"""

SALES_GEOGRAPHY_ROLLUP = f"""
SELECT CASE grouping(country, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS geo_level,
       country, state, city, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT order_id) AS total_orders, sum(subtotal)::DOUBLE AS revenue
FROM {_SALES} JOIN shop_customers USING (customer_id)
GROUP BY ROLLUP (country, state, city) HAVING count(*) > 0
"""

STATUS_BY_PAYMENT_MATRIX = f"""
SELECT {_MONTH} AS order_month, payment_method,
       count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'Processing') AS processing,
       count(*) FILTER (status = 'Shipped') AS shipped,
       count(*) FILTER (status = 'Delivered') AS delivered,
       count(*) FILTER (status = 'Cancelled') AS cancelled,
       count(*) - pending - processing - shipped - delivered - cancelled AS other_status,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       coalesce(sum(amount) FILTER (status = 'Cancelled'), 0)::DOUBLE AS cancelled_revenue
FROM shop_orders LEFT JOIN {_ORDER_VALUES} USING (order_id, customer_id, order_date)
GROUP BY 1, 2
"""

ORDER_VALUE_PERCENTILES = f"""
SELECT order_month, n AS total_orders, sorted[1] AS min_value,
       sorted[(50 * n + 99) // 100] AS p50, sorted[(90 * n + 99) // 100] AS p90,
       sorted[(99 * n + 99) // 100] AS p99, sorted[n] AS max_value
FROM (SELECT {_MONTH} AS order_month, count(*) AS n, list(amount::DOUBLE ORDER BY amount) AS sorted
      FROM {_ORDER_VALUES} GROUP BY ALL)
"""

PRODUCT_ABC_CLASSES = """
WITH revenues AS (
    SELECT product_id, coalesce(sum(subtotal), 0) AS amount, greatest(amount, 0) AS earned
    FROM shop_products LEFT JOIN shop_order_items USING (product_id) GROUP BY product_id),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(earned) OVER best AS cumulative,
           sum(earned) OVER () AS total
    FROM revenues WINDOW best AS (ORDER BY amount DESC, product_id))
SELECT product_id, amount::DOUBLE AS revenue, revenue_rank,
       cumulative::DOUBLE / nullif(total, 0) AS cumulative_share,
       CASE WHEN (cumulative - earned) * 100 < total * 80 THEN 'A'
            WHEN (cumulative - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

STOCK_COVER = f"""
SELECT product_id, stock_quantity, coalesce(units, 0)::BIGINT AS recent_units,
       CASE WHEN stock_quantity IS NULL THEN 'unknown' WHEN stock_quantity <= 0 THEN 'out'
            WHEN recent_units <= 0 THEN 'idle' WHEN stock_quantity < recent_units THEN 'low'
            ELSE 'ok' END AS stock_state,
       CASE WHEN stock_state IN ('low', 'ok') THEN 31::DOUBLE * stock_quantity / recent_units END
           AS days_of_cover
FROM shop_products
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM {_SALES}
           WHERE order_date >= {_LATEST} - 30 GROUP BY ALL) USING (product_id)
"""

SUPPLIER_SCORECARD = f"""
WITH ranges AS (
    SELECT supplier, count(*) AS product_count,
           count(*) FILTER (product_id NOT IN (SELECT product_id FROM shop_order_items)) AS unsold,
           sum(price::DECIMAL(28, 2) * stock_quantity) AS stock
    FROM shop_products GROUP BY supplier),
sold AS (
    SELECT supplier, count(DISTINCT order_id) AS orders, sum(subtotal) AS amount
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY ALL),
reviewed AS (
    SELECT supplier, count(*) AS written, count(rating) AS rated, sum(rating) AS stars
    FROM shop_reviews JOIN shop_products USING (product_id) GROUP BY ALL)
SELECT ranges.supplier, product_count, unsold AS unsold_products,
       coalesce(stock, 0)::DOUBLE AS stock_value, coalesce(orders, 0) AS total_orders,
       coalesce(amount, 0)::DOUBLE AS revenue, coalesce(written, 0) AS review_count,
       {rounded_average("stars", "rated")} AS average_rating
FROM ranges
LEFT JOIN sold ON sold.supplier IS NOT DISTINCT FROM ranges.supplier
LEFT JOIN reviewed ON reviewed.supplier IS NOT DISTINCT FROM ranges.supplier
"""

LINE_CATALOG_PRICING = """
SELECT order_item_id, product_id, quantity, subtotal::DOUBLE AS subtotal,
       price::DOUBLE AS catalog_price, (quantity * price::DECIMAL(28, 2))::DOUBLE AS list_subtotal,
       (quantity * price::DECIMAL(28, 2) - subtotal)::DOUBLE AS discount_amount
FROM shop_order_items LEFT JOIN shop_products USING (product_id)
"""

SALES_BY_DISCOUNT_DEPTH = """
SELECT category,
       coalesce(list_max([band FOR band IN [1, 10, 20, 30, 50]
                          IF (listed - subtotal) * 100 >= listed * band]), 0)
           AS discount_from_percent,
       count(*) AS line_count, avg(quantity) AS units_per_line, sum(subtotal)::DOUBLE AS revenue,
       sum(listed - subtotal)::DOUBLE AS revenue_forgone
FROM (SELECT *, quantity * price::DECIMAL(28, 2) AS listed
      FROM shop_order_items JOIN shop_products USING (product_id))
WHERE quantity > 0 AND price > 0 GROUP BY 1, 2
"""

PRODUCT_RETURN_RATES = """
WITH sold AS (
    SELECT product_id, sum(greatest(quantity, 0))::BIGINT AS units_sold,
           sum(greatest(-quantity, 0))::BIGINT AS units_returned,
           sum(if(quantity < 0, -subtotal, 0))::DOUBLE AS refunds, category
    FROM shop_order_items JOIN shop_products USING (product_id)
    GROUP BY ALL HAVING units_sold + units_returned > 0)
SELECT *, sum(units_returned) OVER peers / nullif(sum(units_sold) OVER peers, 0) AS category_rate,
       (units_returned + category_rate * 50) / (units_sold + 50) AS damped_rate
FROM sold WINDOW peers AS (PARTITION BY category)
"""

UNUSUAL_SALES_DAYS = f"""
WITH daily AS (
    SELECT category, order_date, sum(subtotal) AS revenue
    FROM {_SALES} JOIN shop_products USING (product_id) GROUP BY ALL),
filled AS (
    SELECT category, order_date, coalesce(revenue, 0) AS revenue
    FROM (SELECT category, first_day + unnest(range({_LATEST} - first_day + 1))::INT AS order_date
          FROM (SELECT category, min(order_date) AS first_day FROM daily GROUP BY ALL))
    LEFT JOIN daily USING (category, order_date)),
compared AS (
    SELECT d.category, d.order_date, d.revenue, quantile_disc(e.revenue, 0.5) AS usual
    FROM filled d, range(1, 8) AS back(weeks), filled e
    WHERE e.category = d.category AND e.order_date = d.order_date - 7 * weeks::INT
    GROUP BY ALL HAVING count(*) = 7)
SELECT category, order_date, revenue::DOUBLE AS revenue, usual::DOUBLE AS usual_revenue,
       if(revenue > usual, 'spike', 'slump') AS kind
FROM compared WHERE usual > 0 AND (revenue > 2 * usual OR 2 * revenue < usual)
"""

CUSTOMER_PROFILES = f"""
WITH favourites AS (
    SELECT customer_id, category AS top_category
    FROM {_SALES} JOIN shop_products USING (product_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(subtotal) DESC, category) = 1)
SELECT customer_id, coalesce(total_orders, 0) AS total_orders,
       coalesce(spent, 0)::DOUBLE AS total_spent, first_order_date, last_order_date,
       coalesce(products, 0) AS distinct_products, top_category,
       coalesce(written, 0) AS total_reviews
FROM shop_customers LEFT JOIN {_BUYERS} USING (customer_id)
LEFT JOIN favourites USING (customer_id) LEFT JOIN {_REVIEWS_GIVEN} USING (customer_id)
"""

CUSTOMER_RFM_SCORES = f"""
SELECT customer_id, ({_LATEST} - last_order_date)::INT AS recency_days, total_orders,
       spent::DOUBLE AS total_spent,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM {_BUYERS}
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers WHERE registration_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(subtotal)::DOUBLE AS revenue
FROM {_SALES} JOIN members USING (customer_id)
WHERE order_date >= cohort_month GROUP BY 1, 2, 3
"""

CUSTOMER_ORDER_SEQUENCE = f"""
SELECT order_id, customer_id, order_date, row_number() OVER own AS order_no,
       amount::DOUBLE AS order_value,
       (order_date - lag(order_date) OVER own)::INT AS days_since_previous,
       sum(amount) OVER own::DOUBLE AS running_spent
FROM {_ORDER_VALUES} WINDOW own AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

NEW_VS_RETURNING_REVENUE = f"""
SELECT {_MONTH} AS order_month,
       count(*) FILTER (n = 1) AS first_orders, count(*) FILTER (n > 1) AS repeat_orders,
       count(DISTINCT customer_id) FILTER (n > 1) AS returning_customers,
       coalesce(sum(amount) FILTER (n = 1), 0)::DOUBLE AS first_revenue,
       coalesce(sum(amount) FILTER (n > 1), 0)::DOUBLE AS repeat_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n
      FROM {_ORDER_VALUES})
GROUP BY 1
"""

REVIEW_PURCHASE_MATCH = f"""
SELECT review_id,
       CASE WHEN purchases = 0 THEN 'no_purchase' WHEN review_date IS NULL THEN 'undated'
            WHEN best IS NULL THEN 'before_purchase' ELSE 'verified' END AS verdict,
       best.id AS order_id, (review_date - best.day)::INT AS days_after
FROM (SELECT review_id, review_date, count(order_id) AS purchases,
             max({{'day': order_date, 'id': order_id}}) FILTER (order_date <= review_date) AS best
      FROM shop_reviews LEFT JOIN (FROM {_SALES}) USING (customer_id, product_id) GROUP BY 1, 2)
"""

UNREVIEWED_PURCHASES = f"""
SELECT customer_id, product_id, sum(quantity)::BIGINT AS units, max(order_date) AS last_order_date
FROM {_SALES} ANTI JOIN shop_reviews USING (customer_id, product_id)
WHERE status = 'Delivered' GROUP BY ALL HAVING units > 0
"""

REPEATED_REVIEWS = """
SELECT review_id, customer_id, product_id, first_value(review_id) OVER newest AS current_review_id,
       (rating IS NOT DISTINCT FROM first_value(rating) OVER newest)
       AND (review_text IS NOT DISTINCT FROM first_value(review_text) OVER newest) AS same_content
FROM shop_reviews
WINDOW newest AS (PARTITION BY customer_id, product_id
                  ORDER BY review_date DESC NULLS LAST, review_id DESC)
QUALIFY review_id <> current_review_id
"""

PRODUCT_RATING_DISTRIBUTION = """
WITH rated AS (FROM shop_reviews WHERE rating BETWEEN 1 AND 5)
SELECT product_id, count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5, count(rating) AS rating_count,
       (coalesce(sum(rating), 0) + 5 * (SELECT avg(rating) FROM rated)) / (count(rating) + 5)
           AS damped_rating
FROM shop_products LEFT JOIN rated USING (product_id) GROUP BY product_id
"""

RATING_AT_PURCHASE = f"""
SELECT order_item_id, s.product_id, order_date, count(rating) AS ratings_seen,
       avg(rating) AS rating_seen
FROM (FROM {_SALES}) s
LEFT JOIN shop_reviews r ON r.product_id = s.product_id AND review_date < order_date
GROUP BY ALL
"""

REVIEW_TERMS_BY_CATEGORY = r"""
SELECT category, term, count(*) AS review_count, count(*) FILTER (rating <= 2) AS low_reviews,
       avg(rating) AS mean_rating
FROM (SELECT DISTINCT review_id, category, rating,
             lower(unnest(regexp_extract_all(review_text, '\p{L}+'))) AS term
      FROM shop_reviews JOIN shop_products USING (product_id) WHERE rating IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 5
"""

ORDER_STATUS_HISTORY = """
WITH states AS (
    SELECT DISTINCT order_id, changed_at, change_id, op = 'delete' AS deleted,
           CASE WHEN op <> 'delete' THEN status END AS status
    FROM order_changes),
starts AS (
    SELECT * FROM states WINDOW own AS (PARTITION BY order_id ORDER BY changed_at, change_id)
    QUALIFY (deleted IS DISTINCT FROM lag(deleted) OVER own)
         OR (status IS DISTINCT FROM lag(status) OVER own))
SELECT order_id, row_number() OVER periods::INT AS period_no, status, deleted,
       changed_at AS valid_from, lead(changed_at) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY order_id ORDER BY changed_at, change_id)
"""

ORDER_BACKLOG_DAILY = """
WITH days AS (
    SELECT unnest(generate_series(
        min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE
           AS as_of
    FROM order_changes),
versions AS (
    SELECT order_id, changed_at, change_id, op, status, total_amount FROM order_changes
    UNION ALL SELECT order_id, '-infinity', 0, 'stored', status, total_amount FROM shop_orders),
states AS (
    SELECT * FROM days JOIN versions ON changed_at::DATE <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id
                               ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT as_of, status, count(order_id) AS open_orders,
       coalesce(sum(total_amount), 0)::DOUBLE AS open_amount
FROM (SELECT as_of, unnest(['Pending', 'Processing', 'Shipped']) AS status FROM days)
LEFT JOIN (FROM states WHERE op <> 'delete') USING (as_of, status) GROUP BY ALL
"""

ORDER_FULFILMENT_TIMES = """
WITH upserts AS (
    SELECT *, min(changed_at) FILTER (status = 'Pending') OVER (PARTITION BY order_id) AS began
    FROM order_changes WHERE op <> 'delete'),
journeys AS (
    SELECT began, bool_or(status = 'Shipped') AS was_shipped,
           bool_or(status = 'Cancelled') AS was_cancelled,
           date_diff('microsecond', began, min(changed_at) FILTER (status = 'Delivered')) / 3.6e9
               AS took
    FROM upserts WHERE changed_at >= began GROUP BY order_id, began)
SELECT date_trunc('week', began)::DATE AS start_week, count(*) AS started,
       count(*) FILTER (was_shipped) AS shipped, count(took) AS delivered,
       count(*) FILTER (was_cancelled) AS cancelled, avg(took) AS mean_delivery_hours,
       max(took) AS max_delivery_hours
FROM journeys GROUP BY 1
"""

APPROX_BEST_SELLERS = """
SELECT product_id, count(*) AS approx_lines, (SELECT count(*) FROM shop_order_items) AS total_lines
FROM shop_order_items GROUP BY product_id
HAVING 500 * count(*) >= (SELECT count(*) FROM shop_order_items)
"""

ORDERS_SINCE_2024 = """
SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM shop_orders
WHERE order_date >= DATE '2024-01-01'
"""

PRICE_LIST = """
SELECT product_id, product_name AS item, category AS department, price::DOUBLE AS list_price
FROM shop_products
"""

CATALOG_BY_PRICE = f"{PRICE_LIST} ORDER BY department, list_price DESC, product_id"

MAILING_LIST = """
SELECT customer_id, first_name || ' ' || last_name AS customer_name, email FROM shop_customers
"""

STOCK_ON_HAND = (
    "SELECT product_id, coalesce(stock_quantity, 0) AS units_on_hand FROM shop_products"
)

RETURN_DEADLINES = (
    "SELECT order_id, order_date, order_date + 30 AS return_by FROM shop_orders"
)

LINE_KINDS = """
SELECT order_item_id, quantity, ['return', 'void', 'sale'][sign(quantity) + 2] AS line_kind
FROM shop_order_items
"""

LINE_AMOUNTS = """
SELECT order_item_id, (quantity * unit_price::DECIMAL(28, 2))::DOUBLE AS amount_due,
       subtotal::DOUBLE AS subtotal
FROM shop_order_items
"""

LINE_CENTS = """
SELECT order_item_id, (unit_price::DECIMAL(28, 2) * 100)::BIGINT AS unit_price_cents,
       (subtotal::DECIMAL(28, 2) * 100)::BIGINT AS subtotal_cents
FROM shop_order_items
"""

LINES_WITH_PRODUCTS = """
SELECT order_item_id, product_id, quantity, subtotal::DOUBLE AS subtotal, product_name, category
FROM shop_order_items JOIN shop_products USING (product_id)
"""

LINES_WITH_LIST_PRICES = """
SELECT order_item_id, product_id, unit_price::DOUBLE AS unit_price, price::DOUBLE AS list_price
FROM shop_order_items JOIN shop_products USING (product_id)
"""

ORDERS_BY_STATUS = (
    "SELECT status, count(*) AS order_count FROM shop_orders GROUP BY ALL"
)

SIGNUPS_BY_COUNTRY_AND_MONTH = """
SELECT country, date_trunc('month', registration_date)::DATE AS signup_month, count(*) AS signups
FROM shop_customers GROUP BY ALL
"""

ORDER_TOTALS = """
SELECT order_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(subtotal)::DOUBLE AS revenue
FROM shop_order_items GROUP BY ALL
"""

LATEST_ORDER_DATE = "SELECT max(order_date) AS latest_order_date FROM shop_orders"

REVIEWS_PER_CUSTOMER = f"""
SELECT customer_id, written AS review_count, rated AS rating_count FROM {_REVIEWS_GIVEN}
"""

ORDERS_PER_PRODUCT = """
SELECT product_id, count(DISTINCT order_id) AS total_orders FROM shop_order_items GROUP BY ALL
"""

MEAN_PRODUCT_RATINGS = """
SELECT product_id, avg(rating) AS mean_rating FROM shop_reviews GROUP BY ALL
"""

AVERAGE_ORDER_VALUES = f"""
SELECT customer_id, {rounded_average("spent", "total_orders")} AS average_order_value
FROM {_BUYERS}
"""

REALISED_UNIT_PRICES = """
SELECT product_id, sum(subtotal)::DOUBLE / nullif(sum(quantity), 0) AS revenue_per_unit
FROM shop_order_items GROUP BY ALL
"""

REVENUE_BY_COUNTRY_AND_CATEGORY = f"""
SELECT country, category, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(subtotal)::DOUBLE AS revenue
FROM {_SALES} JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
GROUP BY ALL
"""

STOCK_AND_SALES = """
SELECT product_id, stock_quantity, coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM shop_products LEFT JOIN shop_order_items USING (product_id) GROUP BY ALL
"""

BUYER_REVIEW_ACTIVITY = f"""
SELECT customer_id, email, total_orders, coalesce(written, 0) AS total_reviews
FROM shop_customers JOIN {_BUYERS} USING (customer_id)
LEFT JOIN {_REVIEWS_GIVEN} USING (customer_id)
"""

REVIEW_RATES = """
SELECT product_id, line_count, review_count, review_count / line_count AS reviews_per_line
FROM (SELECT product_id, count(*) AS line_count FROM shop_order_items GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS review_count FROM shop_reviews GROUP BY ALL) USING (product_id)
"""

BUYERS_BY_SPEND = f"""
SELECT customer_id, spent::DOUBLE AS total_spent FROM {_BUYERS} ORDER BY spent DESC, customer_id
"""

LARGEST_ORDERS = f"""
SELECT order_id, customer_id, order_date, amount::DOUBLE AS revenue FROM {_ORDER_VALUES}
ORDER BY amount DESC, order_id LIMIT 100
"""

OPEN_ORDER_ALLOCATION = """
WITH queue AS (
    SELECT order_item_id, order_id, product_id, quantity,
           coalesce(stock_quantity, 0)::BIGINT + quantity - sum(quantity) OVER (
               PARTITION BY product_id ORDER BY order_date, order_id, order_item_id) AS stock_left
    FROM shop_order_items JOIN shop_orders USING (order_id)
    LEFT JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND status IN ('Pending', 'Processing'))
SELECT * EXCLUDE (stock_left), least(quantity, greatest(stock_left, 0))::INT AS allocated_units,
       quantity - allocated_units AS short_units,
       bool_and(stock_left >= quantity) OVER (PARTITION BY order_id) AS order_complete
FROM queue
"""
