WITH newest AS (
    SELECT country, real_day AS process_date, max(revision) AS newest
    FROM resent_lines
    GROUP BY ALL
),
sides AS (
    SELECT country, process_date, material_id,
        sum(if(source = 'history', routine, 0))::BIGINT AS old_routine,
        sum(if(source = 'resend', routine, 0))::BIGINT AS new_routine,
        sum(if(source = 'history', bonus, 0))::BIGINT AS old_bonus,
        sum(if(source = 'resend', bonus, 0))::BIGINT AS new_bonus
    FROM survivors JOIN newest USING (country, process_date)
    WHERE source = 'history' OR (source = 'resend' AND revision = newest)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN old_routine + old_bonus = 0 THEN 'added'
        WHEN new_routine + new_bonus = 0 THEN 'removed'
        ELSE 'changed'
    END AS change_kind
FROM sides
WHERE old_routine <> new_routine OR old_bonus <> new_bonus
