"""Order pricing, placement, updates, returns and search."""
