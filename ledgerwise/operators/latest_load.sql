SELECT load_id, loaded_at, source, row_count FROM loads ORDER BY load_id DESC LIMIT 1
