WITH monthly AS (
    SELECT country, route_id, process_year, process_month, sum(units)::BIGINT AS total_units,
        process_year * 12 + process_month AS number
    FROM counted
    GROUP BY ALL
)
SELECT this.* EXCLUDE (number),
    sum(this.total_units) OVER (
        PARTITION BY this.country, this.route_id, this.process_year ORDER BY this.process_month
    )::BIGINT AS year_to_date_units,
    this.total_units / month_ago.total_units AS month_ratio,
    this.total_units / year_ago.total_units AS year_ratio
FROM monthly AS this
LEFT JOIN monthly AS month_ago ON month_ago.country = this.country
    AND month_ago.route_id = this.route_id AND month_ago.number = this.number - 1
LEFT JOIN monthly AS year_ago ON year_ago.country = this.country
    AND year_ago.route_id = this.route_id AND year_ago.number = this.number - 12
