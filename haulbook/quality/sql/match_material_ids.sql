WITH ids AS (
    SELECT material_id, good_material, count(*) AS row_count,
        -- DuckDB measures edits in bytes, so every other character becomes a one-byte mark.
        upper(regexp_replace(
            translate(trim(material_id, E' \t\r\n'), '０１２３４５６７８９', '0123456789'),
            '[^A-Za-z0-9]', '?', 'g'
        )) AS meant
    FROM lines
    WHERE material_id IS NOT NULL
    GROUP BY ALL
),
nearest AS (
    SELECT bad.material_id AS bad_id, known.material_id, known.row_count,
        levenshtein(bad.meant, known.material_id)::INTEGER AS distance
    FROM ids bad, ids known
    WHERE known.good_material AND NOT bad.good_material
        AND length(bad.meant) <= 10 AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY bad_id)
)
SELECT ids.material_id AS bad_id, ids.row_count, distance, count(distance) AS candidates,
    first(nearest.material_id ORDER BY nearest.row_count DESC, nearest.material_id) AS suggested_id
FROM ids LEFT JOIN nearest ON nearest.bad_id = ids.material_id
WHERE NOT good_material
GROUP BY 1, 2, 3
