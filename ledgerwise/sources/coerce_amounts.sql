WITH hdr AS (
  SELECT upload_id, sheet, position, coalesce(regexp_replace(header, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '') AS h
  FROM sheet_headers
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
rws AS (
  SELECT DISTINCT ON (upload_id, sheet, source_row) upload_id, sheet, source_row, cells, kinds
  FROM sheet_rows
),
f AS (
  SELECT rws.upload_id, rws.sheet, rws.source_row,
    cells[p_client_name] AS c_client_name, kinds[p_client_name] AS k_client_name,
    cells[p_debt_amount] AS c_debt_amount, kinds[p_debt_amount] AS k_debt_amount,
    cells[p_paid_amount] AS c_paid_amount, kinds[p_paid_amount] AS k_paid_amount,
    cells[p_remaining_amount] AS c_remaining_amount, kinds[p_remaining_amount] AS k_remaining_amount,
    cells[p_term] AS c_term, kinds[p_term] AS k_term,
    cells[p_status] AS c_status, kinds[p_status] AS k_status
  FROM rws JOIN lay ON lay.upload_id = rws.upload_id AND lay.sheet = rws.sheet
  WHERE n_debt_amount > 0 AND n_paid_amount > 0 AND n_remaining_amount > 0
)
SELECT upload_id, sheet, source_row, CAST(CASE WHEN (NOT (c_debt_amount IS NULL OR coalesce(k_debt_amount = 'e', false) OR coalesce(k_debt_amount = 's' AND c_debt_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND regexp_full_match(regexp_replace(c_debt_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(c_debt_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,20)), 6) AS DECIMAL(18,6)), 0) ELSE 0 END AS DECIMAL(18,6)) AS debt_amount, CAST(CASE WHEN (NOT (c_paid_amount IS NULL OR coalesce(k_paid_amount = 'e', false) OR coalesce(k_paid_amount = 's' AND c_paid_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND regexp_full_match(regexp_replace(c_paid_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(c_paid_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,20)), 6) AS DECIMAL(18,6)), 0) ELSE 0 END AS DECIMAL(18,6)) AS paid_amount, CAST(CASE WHEN (NOT (c_remaining_amount IS NULL OR coalesce(k_remaining_amount = 'e', false) OR coalesce(k_remaining_amount = 's' AND c_remaining_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)) AND regexp_full_match(regexp_replace(c_remaining_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN coalesce(TRY_CAST(round(TRY_CAST(regexp_replace(c_remaining_amount, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(38,20)), 6) AS DECIMAL(18,6)), 0) ELSE 0 END AS DECIMAL(18,6)) AS remaining_amount FROM f
