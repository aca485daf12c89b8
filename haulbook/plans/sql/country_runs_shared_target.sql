SELECT *
FROM totals
WHERE country IN ('GT', 'EC') AND process_date BETWEEN '2025-01-01' AND '2025-01-31'
