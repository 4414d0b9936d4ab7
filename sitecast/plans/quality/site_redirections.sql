SELECT site_id, count(*) AS redirections, (sum(count(*)) OVER ())::BIGINT AS total_redirections,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM delivery_attempts
WHERE site_id IS NOT NULL
GROUP BY site_id
