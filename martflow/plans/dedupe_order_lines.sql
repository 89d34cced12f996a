-- Distinct order lines over all 16 columns.
SELECT DISTINCT * FROM order_lines
