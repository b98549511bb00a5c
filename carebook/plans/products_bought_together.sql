-- Pairs of products in the same sold order, with the orders of each and the lift.
WITH ledger AS ({shop_ledger}
), b AS (
    SELECT DISTINCT order_id, product_id FROM ledger WHERE type_report = 'Cares Actual' AND product_id IS NOT NULL
), n AS (
    SELECT product_id, count(*) AS orders FROM b GROUP BY product_id
), pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, p.orders, na.orders AS orders_a, nb.orders AS orders_b,
       p.orders * (SELECT count(DISTINCT order_id) FROM b) / (na.orders * nb.orders) AS lift
FROM pairs p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
