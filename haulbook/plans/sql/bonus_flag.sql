SELECT *, bonus_units > 0 AS has_bonus FROM stored_totals
