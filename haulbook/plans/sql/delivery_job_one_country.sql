SELECT * EXCLUDE (source, revision)
FROM all_totals
WHERE source = 'files' AND country = 'SV' AND process_date BETWEEN '2024-01-01' AND '2024-06-30'
