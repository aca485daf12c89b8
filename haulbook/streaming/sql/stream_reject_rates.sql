SELECT date_trunc('hour', received_at) AS window_start, country, count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS rejected_rows, rejected_rows / row_count AS reject_share,
    row_count >= 5 AND rejected_rows * 10 > row_count AS alert
FROM feed_lines
GROUP BY window_start, country
