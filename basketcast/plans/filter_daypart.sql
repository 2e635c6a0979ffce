SELECT dw_gc_header AS order_id, lineitem_sequence AS line_seq, daypart_name AS daypart
FROM receipt_lines WHERE daypart_name = 'Lunch'
