"""Entity resolution for customer accounts and city names."""
