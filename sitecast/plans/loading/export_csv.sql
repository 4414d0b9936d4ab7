SELECT table_name, column_name, count(cell.table_name) AS row_count,
    count(cell.table_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN data_type = 'string' THEN coalesce(sum(length(value)), 0)::BIGINT END AS total_chars
FROM $core_columns
LEFT JOIN $core_cells cell USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
