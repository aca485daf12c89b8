SELECT * FROM deliveries WHERE delivery_type IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')
