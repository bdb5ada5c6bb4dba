"""Analytical reports on revenue, buyers, sellers, products and deliveries."""
