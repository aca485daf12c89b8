SELECT * EXCLUDE (source, revision)
FROM all_totals
WHERE source = 'history and feed' AND process_year = 2025
