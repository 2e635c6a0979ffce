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
rb AS (SELECT customer_id, list(product_code ORDER BY rank) AS basket FROM rr WHERE rank <= 10 GROUP BY customer_id),
ev AS (
  SELECT nx.customer_id, nx.order_id, ob.items AS ordered, rb.basket AS recommended
  FROM nx JOIN ob USING (customer_id, order_id) JOIN rb USING (customer_id)
),
hi AS (
  SELECT customer_id,
         [CASE WHEN list_contains(ordered, recommended[i]) THEN 1 ELSE 0 END FOR i IN range(1, 11)] AS hits
  FROM ev
),
su AS (
  SELECT customer_id,
         list_max(hits[1:1]) AS success_1,
         list_max(hits[1:2]) AS success_2,
         list_max(hits[1:3]) AS success_3,
         list_max(hits[1:4]) AS success_4,
         list_max(hits[1:5]) AS success_5,
         list_max(hits[1:6]) AS success_6,
         list_max(hits[1:7]) AS success_7,
         list_max(hits[1:8]) AS success_8,
         list_max(hits[1:9]) AS success_9,
         list_max(hits[1:10]) AS success_10
  FROM hi
),
tot AS (SELECT count(*) AS customers, sum(success_1) AS b1, sum(success_2) AS b2, sum(success_3) AS b3, sum(success_4) AS b4, sum(success_5) AS b5, sum(success_6) AS b6, sum(success_7) AS b7, sum(success_8) AS b8, sum(success_9) AS b9, sum(success_10) AS b10 FROM su),
summary AS (
  SELECT 0 AS pos, 'customers' AS metric, CAST(customers AS BIGINT) AS value, CAST(customers AS DOUBLE) / NULLIF(customers, 0) AS accuracy FROM tot
  UNION ALL SELECT 1, 'basket_size_1', CAST(coalesce(b1, 0) AS BIGINT), CAST(coalesce(b1, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 2, 'basket_size_2', CAST(coalesce(b2, 0) AS BIGINT), CAST(coalesce(b2, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 3, 'basket_size_3', CAST(coalesce(b3, 0) AS BIGINT), CAST(coalesce(b3, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 4, 'basket_size_4', CAST(coalesce(b4, 0) AS BIGINT), CAST(coalesce(b4, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 5, 'basket_size_5', CAST(coalesce(b5, 0) AS BIGINT), CAST(coalesce(b5, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 6, 'basket_size_6', CAST(coalesce(b6, 0) AS BIGINT), CAST(coalesce(b6, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 7, 'basket_size_7', CAST(coalesce(b7, 0) AS BIGINT), CAST(coalesce(b7, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 8, 'basket_size_8', CAST(coalesce(b8, 0) AS BIGINT), CAST(coalesce(b8, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 9, 'basket_size_9', CAST(coalesce(b9, 0) AS BIGINT), CAST(coalesce(b9, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
  UNION ALL SELECT 10, 'basket_size_10', CAST(coalesce(b10, 0) AS BIGINT), CAST(coalesce(b10, 0) AS DOUBLE) / NULLIF(customers, 0) FROM tot
)
SELECT * FROM su
