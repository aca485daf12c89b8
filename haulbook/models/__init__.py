"""Statistical models trained on the delivery history."""
