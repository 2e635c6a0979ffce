SELECT dw_gc_header AS order_id, lineitem_sequence AS line_seq, child_product_code AS product_code,
       token_primary_account_identifier AS customer_id
FROM receipt_lines WHERE modification_product_code = 'N/A'
