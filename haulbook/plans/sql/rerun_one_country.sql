WITH rerun AS (
    SELECT * EXCLUDE (source, revision)
    FROM all_totals
    WHERE source = 'resend' AND revision = 1 AND country = 'SV'
)
SELECT *
FROM (FROM rerun UNION ALL SELECT totals.* FROM totals ANTI JOIN rerun USING (country, process_date))
WHERE process_date BETWEEN '2025-03-01' AND '2025-03-31'
