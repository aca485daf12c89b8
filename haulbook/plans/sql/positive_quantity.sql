SELECT * FROM deliveries WHERE quantity > 0
