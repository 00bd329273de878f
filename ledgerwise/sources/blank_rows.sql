WITH r AS (
  SELECT DISTINCT upload_id, sheet, source_row, len(list_filter(cells, lambda x: x IS NOT NULL)) = 0 AS blank FROM sheet_rows
),
e AS (SELECT upload_id, sheet, max(source_row) FILTER (WHERE NOT blank) AS last_row FROM r GROUP BY upload_id, sheet)
SELECT r.upload_id, r.sheet, r.source_row,
       CASE WHEN e.last_row IS NULL OR r.source_row > e.last_row THEN 'trailing' ELSE 'interior' END AS placement
FROM r JOIN e ON e.upload_id = r.upload_id AND e.sheet = r.sheet
WHERE r.blank
