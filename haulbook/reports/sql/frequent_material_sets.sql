WITH RECURSIVE items AS (FROM load_materials),
all_loads AS (SELECT count(DISTINCT load_key) AS number FROM items),
occurrences (load_key, members) AS (
    SELECT load_key, [material_id] FROM items
    UNION ALL
    SELECT items.load_key, list_append(members, material_id)
    FROM occurrences JOIN items
        ON items.load_key = occurrences.load_key AND material_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, material_id)
        >= (SELECT greatest(5, number / 1000) FROM all_loads)
)
SELECT array_to_string(members, ',') AS materials, len(members)::INTEGER AS set_size,
    count(*) AS loads, count(*) / (SELECT number FROM all_loads) AS support
FROM occurrences
WHERE len(members) >= 3
GROUP BY members
