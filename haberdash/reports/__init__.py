"""Sales and customer reports."""
