SELECT child_product_code AS product_code, count(*) AS n_lines, count(DISTINCT dw_gc_header) AS n_orders,
       coalesce(sum(actgrosssales), 0) AS gross_sales
FROM (SELECT DISTINCT * FROM receipt_lines) d
WHERE modification_product_code = 'N/A'
  AND child_product_code NOT IN (SELECT child_product_code FROM product_traits WHERE child_product_code IS NOT NULL)
GROUP BY child_product_code
