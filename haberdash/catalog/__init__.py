"""Product browsing, search and maintenance for the four stores."""
