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
)
SELECT customer_id, CAST(sum(n_lines) AS BIGINT) AS frequency FROM dd WHERE side = 'history' GROUP BY customer_id
