SELECT bonus.feed_id AS bonus_feed_id, sale.feed_id AS routine_feed_id, route_id, material_id,
    epoch_us(bonus.received_at) - epoch_us(sale.received_at) AS lag_micros
FROM feed_lines AS bonus
JOIN feed_lines AS sale USING (country, process_date, transport_id, route_id, material_id)
WHERE bonus.is_bonus AND sale.is_routine AND bonus.quantity > 0 AND sale.quantity > 0
    AND abs(lag_micros) <= 7200000000
