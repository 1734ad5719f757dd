"""DuckDB SQL reference implementations of the mining jobs, over a data folder's tables.

The queries are brute force, written for clarity. The tests compare the Spark results against them.
"""

_BASKET_CTES = """
baskets AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
links AS (
    SELECT a.product_id AS a, b.product_id AS b, count(*) AS weight
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL)"""

BASKET_PRODUCT_PAIRS = f"""
WITH {_BASKET_CTES}, singles AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL)
SELECT a AS product_a, b AS product_b, weight AS pair_orders, x.n AS orders_a, y.n AS orders_b,
       weight / x.n AS confidence_a_b, weight / y.n AS confidence_b_a,
       weight * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n * y.n) AS lift
FROM links JOIN singles x ON x.product_id = a JOIN singles y ON y.product_id = b
WHERE a < b AND weight >= 3
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKET_CTES},
singles AS (
    SELECT product_id, list(order_id) AS holders FROM baskets GROUP BY ALL HAVING count(*) >= 10),
found(items, holders) AS (
    SELECT [product_id], holders FROM singles
    UNION ALL
    SELECT list_append(items, b), list_intersect(found.holders, singles.holders)
    FROM found JOIN links ON a = items[-1] AND a < b AND weight >= 10 JOIN singles ON product_id = b
    WHERE len(list_intersect(found.holders, singles.holders)) >= 10)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
       len(holders) AS order_count
FROM found
"""

SIMILAR_PRODUCTS = """
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT product_id, customer_id
          FROM shop_order_items JOIN shop_orders USING (order_id))
    QUALIFY n >= 5)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.n, b.n HAVING similarity >= 0.25
"""

PRODUCT_PAGERANK = f"""
WITH RECURSIVE {_BASKET_CTES},
nodes AS (
    SELECT a, count(*) AS neighbours, sum(weight) AS strength, count(*) OVER () AS n
    FROM links GROUP BY a),
scores(a, score, iteration) AS (
    SELECT a, 1 / n, 0 FROM nodes
    UNION ALL
    SELECT b, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength), iteration + 1
    FROM scores JOIN links USING (a) JOIN nodes USING (a)
    WHERE iteration < 20 GROUP BY b, n, iteration)
SELECT a AS product_id, neighbours, score FROM scores JOIN nodes USING (a) WHERE iteration = 20
"""

DUPLICATE_CUSTOMER_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM shop_customers WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM shop_customers
    WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))),
reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT r.customer_id, y.customer_id
    FROM reachable r JOIN contacts x ON x.customer_id = r.other JOIN contacts y USING (contact))
SELECT customer_id, min(other) AS person_id, count(*) AS account_count FROM reachable GROUP BY ALL
"""
