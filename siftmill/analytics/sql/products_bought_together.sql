-- uses: clean_order_lines
WITH members AS (
    SELECT pedido_id, producto_id, count(*) OVER (PARTITION BY producto_id) AS baskets
    FROM clean_order_lines
    GROUP BY pedido_id, producto_id
)
SELECT a.producto_id AS product_a, b.producto_id AS product_b, count(*) AS both_orders,
    a.baskets AS a_orders, b.baskets AS b_orders,
    count(*) * (SELECT count(DISTINCT pedido_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.pedido_id = b.pedido_id AND a.producto_id < b.producto_id
GROUP BY a.producto_id, b.producto_id, a.baskets, b.baskets
HAVING count(*) >= 3
