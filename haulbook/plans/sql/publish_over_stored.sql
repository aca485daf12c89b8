WITH february AS (
    SELECT * EXCLUDE (process_year, process_month, has_bonus)
    FROM totals
    WHERE process_date BETWEEN '2025-02-01' AND '2025-02-28'
)
SELECT * FROM february
UNION ALL
SELECT stored_totals.* FROM stored_totals ANTI JOIN february USING (country, process_date)
