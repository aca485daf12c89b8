WITH items AS (SELECT *, count(*) OVER (PARTITION BY material_id) AS loads FROM load_materials)
SELECT a.material_id AS material_a, b.material_id AS material_b, count(*) AS loads_together,
    a.loads AS loads_a, b.loads AS loads_b,
    count(*) * (SELECT count(DISTINCT load_key) FROM items) / (a.loads * b.loads) AS lift
FROM items AS a JOIN items AS b ON a.load_key = b.load_key AND a.material_id < b.material_id
GROUP BY a.material_id, b.material_id, a.loads, b.loads
HAVING count(*) >= 3
