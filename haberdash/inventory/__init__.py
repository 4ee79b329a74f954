"""Inventory management for size and colour variants."""
