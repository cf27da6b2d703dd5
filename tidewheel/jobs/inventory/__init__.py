"""Inventory jobs: stock levels and demand per warehouse and product, and reorder recommendations."""
