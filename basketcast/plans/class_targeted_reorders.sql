WITH sl AS (
  SELECT token_primary_account_identifier AS customer_id, dw_gc_header AS order_id,
         lineitem_sequence AS line_seq, child_product_code AS product_code,
         CAST(business_date AS DATE) AS day, daypart_name AS daypart, actgrosssales AS gross_sales,
         CASE WHEN CAST(business_date AS DATE) <= DATE '2022-09-30' THEN 'history' ELSE 'future' END AS side,
         (DATE '2022-09-30' - CAST(business_date AS DATE)) / 30.436875 AS months
  FROM (SELECT DISTINCT * FROM receipt_lines) d
  WHERE modification_product_code = 'N/A' AND token_primary_account_identifier IS NOT NULL
    AND child_product_code IN (SELECT child_product_code FROM product_traits)
),
slw AS (SELECT *, pow(1 + 0.0, -months) AS weight FROM sl),
h AS (SELECT * FROM slw WHERE side = 'history'),
rev AS (SELECT product_code, coalesce(sum(gross_sales), 0) AS gross_sales FROM h GROUP BY product_code),
uni AS (
  SELECT CAST(row_number() OVER (ORDER BY round(gross_sales, 2) DESC, product_code) AS INTEGER) AS rank,
         product_code, gross_sales
  FROM rev QUALIFY rank <= 125
),
ow AS (SELECT customer_id, order_id, max(weight) AS w FROM h GROUP BY customer_id, order_id),
nord AS (SELECT customer_id, sum(w) AS n_orders FROM ow GROUP BY customer_id),
it AS (SELECT DISTINCT customer_id, order_id, product_code FROM h),
inc AS (
  SELECT it.customer_id, it.product_code, sum(ow.w) AS n_inclusions
  FROM it JOIN ow USING (customer_id, order_id) GROUP BY it.customer_id, it.product_code
),
rt AS (
  SELECT inc.customer_id, inc.product_code, nord.n_orders, inc.n_inclusions,
         inc.n_inclusions / nord.n_orders AS rate
  FROM inc JOIN nord USING (customer_id)
  WHERE inc.product_code IN (SELECT product_code FROM uni)
),
rr AS (
  SELECT customer_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(rate, 9) DESC, product_code) AS INTEGER) AS rank,
         product_code, rate
  FROM rt QUALIFY rank <= 10
),
ful AS (
  SELECT customer_id, order_id, product_code, min(day) AS day FROM slw
  WHERE side = 'future' AND product_code IN (SELECT product_code FROM uni)
  GROUP BY customer_id, order_id, product_code
),
nx AS (
  SELECT customer_id, order_id, day FROM (
    SELECT customer_id, order_id, min(day) AS day FROM ful GROUP BY customer_id, order_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day, order_id) = 1
),
ob AS (
  SELECT customer_id, order_id, list_sort(list(DISTINCT product_code)) AS items,
         CAST(count(DISTINCT product_code) AS INTEGER) AS n_items
  FROM ful GROUP BY customer_id, order_id
),
tc AS (
  SELECT DISTINCT token_primary_account_identifier AS customer_id, CAST(v AS INTEGER) AS predicted_class
  FROM (SELECT token_primary_account_identifier,
               TRY_CAST(CASE WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN t END AS DOUBLE) AS v
        FROM (SELECT *, regexp_replace(predicted_cluster, '^\s+|\s+$', '', 'g') AS t FROM timing_classes) x) y
  WHERE token_primary_account_identifier IS NOT NULL AND v IN (0, 1, 2)
)
SELECT customer_id, rank, product_code, rate FROM rr
WHERE customer_id IN (SELECT customer_id FROM tc WHERE predicted_class = 2)
