-- Every prediction with the settled fill rate of its site and day, if there is one.
SELECT p.*, fill_rate, predicted_fill_rate - fill_rate AS error
FROM predictions p
LEFT JOIN $settled_occupancy o ON o.site_id = p.site_id AND occupancy_date = prediction_date
