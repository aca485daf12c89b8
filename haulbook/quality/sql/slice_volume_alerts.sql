WITH sizes AS (
    SELECT country, real_day, count(*) AS size
    FROM lines
    WHERE country IS NOT NULL AND real_day IS NOT NULL
    GROUP BY ALL
)
SELECT today.country, today.real_day AS process_date, today.size AS row_count,
    avg(earlier.size) AS baseline,
    CASE
        WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high'
    END AS alert
FROM sizes AS today
JOIN sizes AS earlier
    ON earlier.country = today.country AND today.real_day - earlier.real_day IN (7, 14, 21, 28)
GROUP BY today.country, today.real_day, today.size
HAVING count(*) >= 2 AND alert IS NOT NULL
