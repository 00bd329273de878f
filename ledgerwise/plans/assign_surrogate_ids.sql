WITH hdr AS (
  SELECT upload_id, sheet, position, coalesce(regexp_replace(header, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '') AS h
  FROM sheet_headers WHERE sheet = 'RESUMO'
),
lay AS (
  SELECT upload_id, sheet,
    count(DISTINCT position) FILTER (WHERE h = 'Nome do cliente') AS n_client_name,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'Nome do cliente') = 1 THEN min(position) FILTER (WHERE h = 'Nome do cliente') END AS p_client_name,
    count(DISTINCT position) FILTER (WHERE h = 'VALOR DIVIDA') AS n_debt_amount,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'VALOR DIVIDA') = 1 THEN min(position) FILTER (WHERE h = 'VALOR DIVIDA') END AS p_debt_amount,
    count(DISTINCT position) FILTER (WHERE h = 'VALOR PAGO') AS n_paid_amount,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'VALOR PAGO') = 1 THEN min(position) FILTER (WHERE h = 'VALOR PAGO') END AS p_paid_amount,
    count(DISTINCT position) FILTER (WHERE h = 'VALOR RESTANTE') AS n_remaining_amount,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'VALOR RESTANTE') = 1 THEN min(position) FILTER (WHERE h = 'VALOR RESTANTE') END AS p_remaining_amount,
    count(DISTINCT position) FILTER (WHERE h = 'TERMINO DA DIVIDA') AS n_term,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'TERMINO DA DIVIDA') = 1 THEN min(position) FILTER (WHERE h = 'TERMINO DA DIVIDA') END AS p_term,
    count(DISTINCT position) FILTER (WHERE h = 'QUITADO') AS n_status,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'QUITADO') = 1 THEN min(position) FILTER (WHERE h = 'QUITADO') END AS p_status
  FROM hdr GROUP BY upload_id, sheet
),
up AS (
  SELECT u.upload_id, u.batch_id, u.file_name, coalesce(list_contains(u.sheet_names, 'RESUMO'), false) AS has_sheet,
         coalesce(lay.n_client_name, 0) AS n_client_name, lay.p_client_name, coalesce(lay.n_debt_amount, 0) AS n_debt_amount, lay.p_debt_amount, coalesce(lay.n_paid_amount, 0) AS n_paid_amount, lay.p_paid_amount, coalesce(lay.n_remaining_amount, 0) AS n_remaining_amount, lay.p_remaining_amount, coalesce(lay.n_term, 0) AS n_term, lay.p_term, coalesce(lay.n_status, 0) AS n_status, lay.p_status
  FROM uploads u LEFT JOIN lay ON lay.upload_id = u.upload_id AND lay.sheet = 'RESUMO'
),
hd AS (
  SELECT *, has_sheet AND n_client_name = 1 AND n_debt_amount = 1 AND n_paid_amount = 1 AND n_remaining_amount = 1 AND n_term = 1 AND n_status = 1 AS headers_ok,
         has_sheet AND (n_client_name >= 2 OR n_debt_amount >= 2 OR n_paid_amount >= 2 OR n_remaining_amount >= 2 OR n_term >= 2 OR n_status >= 2) AS duplicated,
         CASE WHEN has_sheet THEN list_filter([CASE WHEN n_client_name = 0 THEN 'Nome do cliente' END, CASE WHEN n_debt_amount = 0 THEN 'VALOR DIVIDA' END, CASE WHEN n_paid_amount = 0 THEN 'VALOR PAGO' END, CASE WHEN n_remaining_amount = 0 THEN 'VALOR RESTANTE' END, CASE WHEN n_term = 0 THEN 'TERMINO DA DIVIDA' END, CASE WHEN n_status = 0 THEN 'QUITADO' END], lambda x: x IS NOT NULL) END AS missing
  FROM up
),
rws AS (
  SELECT DISTINCT ON (upload_id, source_row) upload_id, source_row, cells, kinds
  FROM sheet_rows WHERE sheet = 'RESUMO'
),
f AS (
  SELECT rws.upload_id, rws.source_row, len(list_filter(cells, lambda x: x IS NOT NULL)) = 0 AS blank,
    cells[p_client_name] AS c_client_name, kinds[p_client_name] AS k_client_name,
    cells[p_debt_amount] AS c_debt_amount, kinds[p_debt_amount] AS k_debt_amount,
    cells[p_paid_amount] AS c_paid_amount, kinds[p_paid_amount] AS k_paid_amount,
    cells[p_remaining_amount] AS c_remaining_amount, kinds[p_remaining_amount] AS k_remaining_amount,
    cells[p_term] AS c_term, kinds[p_term] AS k_term,
    cells[p_status] AS c_status, kinds[p_status] AS k_status
  FROM rws JOIN hd ON hd.upload_id = rws.upload_id
  WHERE hd.headers_ok
),
e AS (SELECT upload_id, max(source_row) FILTER (WHERE NOT blank) AS last_row FROM f GROUP BY upload_id),
k AS (
  SELECT f.*,
         (c_client_name IS NULL OR coalesce(k_client_name = 'e', false) OR coalesce(k_client_name = 's' AND c_client_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AS r_missing_name,
         coalesce((CASE WHEN (c_status IS NULL OR coalesce(k_status = 'e', false) OR coalesce(k_status = 's' AND c_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) THEN NULL WHEN upper(regexp_replace(c_status, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) = 'NÃO' THEN 'NAO' ELSE upper(regexp_replace(c_status, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) END) NOT IN ('SIM', 'NAO'), true) AS r_bad_status,
         ((NOT (c_debt_amount IS NULL OR coalesce(k_debt_amount = 'e', false) OR coalesce(k_debt_amount = 's' AND c_debt_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND (regexp_full_match(lower(regexp_replace(c_debt_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')), '[+-]?(inf|infinity)') OR ((NOT (c_debt_amount IS NULL OR coalesce(k_debt_amount = 'e', false) OR coalesce(k_debt_amount = 's' AND c_debt_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND regexp_full_match(regexp_replace(c_debt_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND coalesce(abs(TRY_CAST(regexp_replace(c_debt_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS DOUBLE)) >= 1e12, true)))) OR (NOT (c_paid_amount IS NULL OR coalesce(k_paid_amount = 'e', false) OR coalesce(k_paid_amount = 's' AND c_paid_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND (regexp_full_match(lower(regexp_replace(c_paid_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')), '[+-]?(inf|infinity)') OR ((NOT (c_paid_amount IS NULL OR coalesce(k_paid_amount = 'e', false) OR coalesce(k_paid_amount = 's' AND c_paid_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND regexp_full_match(regexp_replace(c_paid_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND coalesce(abs(TRY_CAST(regexp_replace(c_paid_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS DOUBLE)) >= 1e12, true)))) OR (NOT (c_remaining_amount IS NULL OR coalesce(k_remaining_amount = 'e', false) OR coalesce(k_remaining_amount = 's' AND c_remaining_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND (regexp_full_match(lower(regexp_replace(c_remaining_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')), '[+-]?(inf|infinity)') OR ((NOT (c_remaining_amount IS NULL OR coalesce(k_remaining_amount = 'e', false) OR coalesce(k_remaining_amount = 's' AND c_remaining_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND regexp_full_match(regexp_replace(c_remaining_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND coalesce(abs(TRY_CAST(regexp_replace(c_remaining_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS DOUBLE)) >= 1e12, true))))) AS r_amount_out_of_range
  FROM f JOIN e ON e.upload_id = f.upload_id
  WHERE f.source_row <= e.last_row
),
b AS (
  SELECT upload_id,
         count(*) FILTER (WHERE r_missing_name OR r_bad_status OR r_amount_out_of_range) AS bad_rows,
         bool_or(r_missing_name) AS any_missing_name, bool_or(r_bad_status) AS any_bad_status,
         bool_or(r_amount_out_of_range) AS any_amount_out_of_range
  FROM k GROUP BY upload_id
),
v AS (
  SELECT hd.upload_id, hd.batch_id, hd.file_name, hd.missing, hd.headers_ok,
         list_sort(list_filter([
           CASE WHEN NOT hd.has_sheet THEN 'no_sheet' END,
           CASE WHEN hd.has_sheet AND len(hd.missing) > 0 THEN 'missing_columns' END,
           CASE WHEN hd.duplicated THEN 'duplicate_header' END,
           CASE WHEN hd.headers_ok AND coalesce(b.any_missing_name, false) THEN 'missing_name' END,
           CASE WHEN hd.headers_ok AND coalesce(b.any_bad_status, false) THEN 'bad_status' END,
           CASE WHEN hd.headers_ok AND coalesce(b.any_amount_out_of_range, false) THEN 'amount_out_of_range' END
         ], lambda x: x IS NOT NULL)) AS reasons,
         CASE WHEN hd.headers_ok THEN coalesce(b.bad_rows, 0) END AS bad_rows
  FROM hd LEFT JOIN b ON b.upload_id = hd.upload_id
)
SELECT k.upload_id, k.source_row,
       (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY k.upload_id, k.source_row) AS id
FROM k JOIN v ON v.upload_id = k.upload_id
WHERE len(v.reasons) = 0
