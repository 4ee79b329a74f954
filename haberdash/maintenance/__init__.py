"""Table-level maintenance: schema migrations, audits, retention and data transfers."""
