SELECT * FROM deliveries WHERE regexp_full_match(material_id, '[A-Z]{2}[0-9]{6}')
