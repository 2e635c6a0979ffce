SELECT * FROM (
SELECT token_primary_account_identifier AS customer_id, dw_gc_header AS order_id, lineitem_sequence AS line_seq,
       CAST(business_date AS DATE) AS day, daypart_name AS daypart, child_product_code AS product_code,
       modification_product_code AS modification_code,
       CASE WHEN regexp_matches(q, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(q AS DOUBLE) END AS quantity,
       actprodprice AS price, actgrosssales AS gross_sales
FROM (SELECT *, regexp_replace(actqtysold, '^\s+|\s+$', '', 'g') AS q FROM receipt_lines) r
) t WHERE customer_id IS NOT NULL AND quantity IS NOT NULL
