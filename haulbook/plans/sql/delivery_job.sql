SELECT * EXCLUDE (source, revision) FROM all_totals WHERE source = 'files' AND process_year = 2025
