SELECT country, process_year, process_month, has_bonus, count(*) AS delivery_count,
    sum(total_units)::BIGINT AS total_units,
    count(*) / sum(count(*)) OVER same_month AS delivery_share,
    sum(total_units) / sum(sum(total_units)) OVER same_month AS unit_share
FROM totals
GROUP BY country, process_year, process_month, has_bonus
WINDOW same_month AS (PARTITION BY country, process_year, process_month)
