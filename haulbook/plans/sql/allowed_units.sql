SELECT * FROM deliveries WHERE unit IN ('CS', 'ST')
