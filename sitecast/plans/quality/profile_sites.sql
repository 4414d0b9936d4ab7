SELECT site_type, count(*) AS site_count,
    (SELECT count(DISTINCT site_id) FROM sites) AS distinct_sites,
    (SELECT min(capacity) FROM sites) AS min_capacity,
    (SELECT max(capacity) FROM sites) AS max_capacity,
    (SELECT avg(capacity) FROM sites) AS avg_capacity
FROM sites
GROUP BY site_type
