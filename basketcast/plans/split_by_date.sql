SELECT dw_gc_header AS order_id, lineitem_sequence AS line_seq, CAST(business_date AS DATE) AS day,
       CASE WHEN CAST(business_date AS DATE) <= DATE '2022-09-30' THEN 'history' ELSE 'future' END AS side
FROM receipt_lines
