WITH l AS (
  SELECT DISTINCT dw_gc_header, lineitem_sequence, child_product_code, actprodprice AS price
  FROM receipt_lines WHERE modification_product_code = 'N/A' AND actprodprice IS NOT NULL
),
banded AS (
  SELECT child_product_code, CASE WHEN price < 2 THEN 1 WHEN price < 4 THEN 2 WHEN price < 6 THEN 3 WHEN price < 8 THEN 4 WHEN price < 10 THEN 5 ELSE 6 END AS band,
         count(*) AS n
  FROM l GROUP BY ALL
),
flags AS (SELECT child_product_code, [price_lt_2, price_2_4, price_4_6, price_6_8, price_8_10, price_ge_10] AS flagged FROM product_traits),
names AS (SELECT ['price_lt_2', 'price_2_4', 'price_4_6', 'price_6_8', 'price_8_10', 'price_ge_10'] AS name)
SELECT f.child_product_code AS product_code, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_prices,
       CAST(coalesce(sum(n) FILTER (flagged[band] = 1), 0) AS BIGINT) AS n_in_band,
       coalesce(sum(n) FILTER (flagged[band] = 1), 0) / nullif(sum(n), 0) AS share_in_band,
       any_value(name)[arg_max(band, n * 10 - band)] AS usual_band
FROM flags f CROSS JOIN names LEFT JOIN banded b USING (child_product_code)
GROUP BY f.child_product_code
