SELECT *
FROM $attempt_destinations
SEMI JOIN (SELECT * FROM delivery_attempts WHERE attempt_number = 3) USING (tracking_number, attempt_date)
