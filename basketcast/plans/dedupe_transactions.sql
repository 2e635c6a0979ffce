SELECT DISTINCT * FROM receipt_lines
