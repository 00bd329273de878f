WITH rws AS (
  SELECT DISTINCT ON (upload_id, sheet, source_row) upload_id, sheet, source_row, cells, kinds
  FROM sheet_rows
),
c AS (
  SELECT upload_id, sheet, source_row, unnest(generate_series(1, greatest(len(cells), len(kinds)))) AS position,
         cells, kinds
  FROM rws
),
v AS (SELECT upload_id, sheet, source_row, CAST(position AS INTEGER) AS position, cells[position] AS value,
             kinds[position] AS kind FROM c)
SELECT upload_id, sheet, source_row, position,
       CASE WHEN kind = 'e' THEN 'error_cell' ELSE 'null_like_text' END AS cause, value
FROM v
WHERE value IS NOT NULL AND (coalesce(kind = 'e', false) OR coalesce(kind = 's' AND value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false))
