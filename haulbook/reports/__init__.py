"""Business reports on volumes, bonuses, prices, routes and loads."""
