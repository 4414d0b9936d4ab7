SELECT table_name, column_name, ordinal_position::INT AS column_position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
        AS data_type
FROM information_schema.columns
WHERE table_name IN ('sites', 'parcels', 'delivery_attempts', 'occupancy')
