SELECT country, real_day AS process_date, count(*) AS row_count,
    min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) FILTER (received_at::DATE - real_day > 1) AS late_rows,
    max(received_at::DATE - real_day)::INTEGER AS max_delay_days
FROM feed_lines
WHERE country IS NOT NULL AND real_day IS NOT NULL
GROUP BY country, real_day
