WITH items AS (
  SELECT DISTINCT dw_gc_header AS order_id, child_product_code AS product
  FROM receipt_lines WHERE modification_product_code = 'N/A' AND dw_gc_header IS NOT NULL
),
holders AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
  GROUP BY a.product, b.product
)
SELECT product_a, product_b, n_both, a.n AS n_a, b.n AS n_b,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN holders a ON a.product = product_a JOIN holders b ON b.product = product_b
