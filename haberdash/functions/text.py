"""Column expressions for text search."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, translate


def wildcard_pattern(term: Column) -> Column:
    """Build a regex that searches for `term`, where % matches any text and _ any one character.

    Each %-separated segment is wrapped in an atomic group, so a term with many wildcards cannot
    cause catastrophic backtracking on long text.
    """
    escaped = regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))
