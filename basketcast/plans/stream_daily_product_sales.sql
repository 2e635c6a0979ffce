WITH l AS (SELECT DISTINCT * FROM receipt_lines WHERE modification_product_code = 'N/A')
SELECT CAST(business_date AS DATE) AS day, child_product_code AS product_code,
       coalesce(sum(actgrosssales), 0) AS gross_sales, count(*) AS n_lines, count(DISTINCT dw_gc_header) AS n_orders
FROM l GROUP BY 1, 2
