WITH RECURSIVE remaining (material_id, unit, quantity, frequency, cuts, all_rows) AS (
    SELECT material_id, unit, quantity, count(*)::HUGEINT, 0,
        sum(count(*)) OVER (PARTITION BY material_id, unit)
    FROM lines
    WHERE good_material AND good_unit AND quantity > 0
    GROUP BY material_id, unit, quantity
    UNION ALL
    SELECT material_id, unit, quantity, frequency, cuts + 1, all_rows
    FROM (
        SELECT *, (n * quantity - total) * (n * quantity - total)
            > 9 * (n * squares - total * total) AS outlier
        FROM (
            SELECT *, sum(frequency) OVER peers AS n, sum(frequency * quantity) OVER peers AS total,
                sum(frequency * quantity * quantity) OVER peers AS squares
            FROM remaining
            WINDOW peers AS (PARTITION BY material_id, unit)
        )
    )
    QUALIFY bool_or(outlier) OVER (PARTITION BY material_id, unit) AND NOT outlier
)
SELECT material_id, unit, sum(frequency)::BIGINT AS kept_rows,
    (all_rows - sum(frequency))::BIGINT AS removed_rows, cuts AS rounds,
    min(quantity) AS min_quantity, max(quantity) AS max_quantity,
    sum(frequency * quantity) / sum(frequency) AS mean_quantity
FROM remaining
GROUP BY material_id, unit, cuts, all_rows
QUALIFY cuts = max(cuts) OVER (PARTITION BY material_id, unit)
