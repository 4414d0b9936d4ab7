SELECT site_id, count(neighbor_id) AS num_nearby_competing_sites,
    coalesce(sum(neighbor_capacity), 0)::BIGINT AS total_nearby_site_capacity
FROM sites
LEFT JOIN $neighbor_pairs USING (site_id)
GROUP BY site_id
