SELECT time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(hours_back) AS window_start, route_id,
    count(*) AS row_count,
    sum(if(is_routine, units, 0))::BIGINT AS routine_units,
    sum(if(is_bonus, units, 0))::BIGINT AS bonus_units
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM feed_lines)
WHERE route_id IS NOT NULL AND units > 0 AND (is_routine OR is_bonus)
GROUP BY window_start, route_id
