"""Text expressions: Unicode-aware trimming and empty-text handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex class. Spark's
# own trim strips only the ASCII space, so padding with tabs or no-break spaces
# would survive it.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
_TRIM_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def unicode_trim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def empty_to_null(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)
