WITH tc AS (
  SELECT DISTINCT token_primary_account_identifier AS customer_id, CAST(v AS INTEGER) AS predicted_class
  FROM (SELECT token_primary_account_identifier,
               TRY_CAST(CASE WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN t END AS DOUBLE) AS v
        FROM (SELECT *, regexp_replace(predicted_cluster, '^\s+|\s+$', '', 'g') AS t FROM timing_classes) x) y
  WHERE token_primary_account_identifier IS NOT NULL AND v IN (0, 1, 2)
)
SELECT customer_id, predicted_class,
       CASE predicted_class WHEN 2 THEN 'Less than 20 days' WHEN 1 THEN '20 to 50 days' ELSE 'More than 50 days' END AS next_purchase
FROM tc
