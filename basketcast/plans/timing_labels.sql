WITH pl AS (
  SELECT token_primary_account_identifier AS customer_id, dw_gc_header AS order_id,
         CAST(business_date AS DATE) AS day, CAST(q AS DOUBLE) AS quantity, actprodprice AS price,
         CASE WHEN CAST(business_date AS DATE) <= DATE '2022-09-30' THEN 'history' ELSE 'future' END AS side
  FROM (SELECT *, regexp_replace(actqtysold, '^\s+|\s+$', '', 'g') AS q FROM receipt_lines) r
  WHERE token_primary_account_identifier IS NOT NULL AND regexp_matches(q, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
dd AS (
  SELECT customer_id, day, side, count(*) AS n_lines, sum(price * quantity) AS revenue
  FROM pl GROUP BY customer_id, day, side
),
b AS (
  SELECT customer_id, max(CASE WHEN side = 'history' THEN day END) AS last_purchase,
         min(CASE WHEN side = 'future' THEN day END) AS first_next
  FROM dd GROUP BY customer_id HAVING max(CASE WHEN side = 'history' THEN day END) IS NOT NULL
),
g AS (SELECT customer_id, CAST(coalesce(first_next - last_purchase, 999) AS INTEGER) AS next_purchase_day FROM b),
lb AS (SELECT customer_id, next_purchase_day, CASE WHEN next_purchase_day <= 20 THEN 2 WHEN next_purchase_day <= 50 THEN 1 ELSE 0 END AS label FROM g)
SELECT customer_id, next_purchase_day, label FROM lb
