"""Customer accounts, reviews and favorites."""
