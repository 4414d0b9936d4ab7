-- Every value of the four core tables as text.
SELECT 'sites' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sites)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'parcels', * FROM (SELECT COLUMNS(*)::VARCHAR FROM parcels)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'delivery_attempts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM delivery_attempts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'occupancy', * FROM (SELECT COLUMNS(*)::VARCHAR FROM occupancy)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
