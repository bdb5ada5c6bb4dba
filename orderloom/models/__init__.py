"""Models built on the cleaned tables. Each trains on data before a cutoff date and predicts on data after it."""
