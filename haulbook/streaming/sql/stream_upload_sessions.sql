WITH paused AS (
    SELECT *,
        received_at > lag(received_at) OVER (PARTITION BY transport_id ORDER BY received_at)
            + INTERVAL 30 MINUTES AS resumed
    FROM feed_lines
    WHERE transport_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (resumed) OVER (PARTITION BY transport_id ORDER BY received_at) AS number
    FROM paused
)
SELECT transport_id, min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) AS row_count, count(*) FILTER (is_bonus) AS bonus_rows
FROM numbered
GROUP BY transport_id, number
