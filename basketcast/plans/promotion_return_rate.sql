WITH orders AS (
  SELECT token_primary_account_identifier AS c, dw_gc_header AS o, min(CAST(business_date AS DATE)) AS day,
         CASE WHEN coalesce(bool_or(actpromosales > 0), false) THEN 1 ELSE 0 END AS promoted
  FROM receipt_lines WHERE token_primary_account_identifier IS NOT NULL GROUP BY c, o
),
judged AS (
  SELECT a.c, a.promoted, EXISTS (SELECT 1 FROM orders b WHERE b.c = a.c AND b.day > a.day AND b.day <= a.day + 20) AS followed
  FROM orders a WHERE a.day <= (SELECT max(CAST(business_date AS DATE)) FROM receipt_lines) - 20
),
customers AS (
  SELECT c, promoted, count(*) AS n, count(*) FILTER (followed) AS f FROM judged GROUP BY c, promoted
  QUALIFY count(*) OVER (PARTITION BY c) = 2
)
SELECT k.promoted, count(c) AS n_customers, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_orders, CAST(coalesce(sum(f), 0) AS BIGINT) AS n_followed,
       avg(f / n) AS return_rate
FROM (VALUES (1), (0)) k(promoted) LEFT JOIN customers USING (promoted) GROUP BY k.promoted
