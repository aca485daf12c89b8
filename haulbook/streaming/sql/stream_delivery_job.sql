SELECT * EXCLUDE (source, revision) FROM all_totals WHERE source = 'feed' AND process_year = 2025
