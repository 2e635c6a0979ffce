WITH l AS (
  SELECT DISTINCT dw_gc_header AS o, lineitem_sequence AS s, lineitem_seq_parent AS parent, child_product_code AS product_code,
         modification_product_code AS code, modification_description AS text
  FROM receipt_lines
),
texts AS (SELECT code, text, count(*) AS n FROM l WHERE code <> 'N/A' AND text IS NOT NULL GROUP BY code, text),
usual AS (SELECT code, text FROM texts QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, text) = 1),
totals AS (SELECT product_code, count(*) AS n_lines FROM l WHERE code = 'N/A' GROUP BY product_code),
changed AS (
  SELECT a.product_code, m.code, count(DISTINCT (a.o, a.s)) AS n
  FROM l a JOIN l m ON m.o = a.o AND m.parent = a.s
  WHERE a.code = 'N/A' AND m.code <> 'N/A' GROUP BY a.product_code, m.code
)
SELECT c.product_code, c.code AS modification_code, u.text AS description, c.n AS n_changed, t.n_lines, c.n / t.n_lines AS share
FROM changed c JOIN totals t USING (product_code) LEFT JOIN usual u ON u.code = c.code
