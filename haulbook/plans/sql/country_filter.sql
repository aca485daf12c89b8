SELECT * FROM deliveries WHERE country = 'GT'
