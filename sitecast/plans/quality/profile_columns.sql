SELECT table_name, column_name, column_position, data_type, count(cell.table_name) AS row_count,
    count(cell.table_name) - count(value) AS null_count
FROM $core_columns
LEFT JOIN $core_cells cell USING (table_name, column_name)
GROUP BY ALL
