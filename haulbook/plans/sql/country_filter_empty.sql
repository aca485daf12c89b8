SELECT * FROM deliveries
