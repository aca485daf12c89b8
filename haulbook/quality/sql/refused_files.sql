WITH faults AS (
    SELECT file_name,
        [
            name FOR name, place IN names
            IF len([other FOR other IN names[:place] IF other = name]) = 2
        ] AS repeated,
        [
            name FOR name IN [
                'country', 'process_date', 'transport_id', 'route_id', 'delivery_type',
                'material_id', 'unit_price', 'quantity', 'unit'
            ] IF list_contains(names, name) IS NOT TRUE
        ] AS missing
    FROM (SELECT DISTINCT file_name FROM delivery_csv) LEFT JOIN csv_headers USING (file_name)
)
SELECT file_name,
    concat_ws(
        '; ',
        if(len(repeated) > 0, 'repeated: ' || array_to_string(repeated, ', '), NULL),
        if(len(missing) > 0, 'missing: ' || array_to_string(missing, ', '), NULL)
    ) AS reason
FROM faults
WHERE reason <> ''
