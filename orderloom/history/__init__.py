"""Historical data: run history, changes between uploads, and updates to individual orders."""
