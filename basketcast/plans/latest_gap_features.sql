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
lg AS (
  SELECT customer_id, day,
         CAST(day - lag(day, 1) OVER w AS INTEGER) AS day_diff,
         CAST(day - lag(day, 2) OVER w AS INTEGER) AS day_diff2,
         CAST(day - lag(day, 3) OVER w AS INTEGER) AS day_diff3
  FROM dd WHERE side = 'history'
  WINDOW w AS (PARTITION BY customer_id ORDER BY day)
),
gs AS (SELECT customer_id, avg(day_diff) AS gap_mean, stddev_samp(day_diff) AS gap_std FROM lg GROUP BY customer_id),
lt AS (
  SELECT l.customer_id, l.day_diff, l.day_diff2, l.day_diff3, gs.gap_mean, gs.gap_std
  FROM (SELECT * FROM lg QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day DESC) = 1) l
  JOIN gs USING (customer_id)
  WHERE l.day_diff IS NOT NULL AND l.day_diff2 IS NOT NULL AND l.day_diff3 IS NOT NULL
)
SELECT customer_id, day_diff, day_diff2, day_diff3, gap_mean, gap_std FROM lt
