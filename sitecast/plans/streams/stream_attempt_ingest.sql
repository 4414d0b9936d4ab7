SELECT DISTINCT * EXCLUDE (created_at)
FROM delivery_attempts
