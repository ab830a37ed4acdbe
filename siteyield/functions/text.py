"""Column expressions for normalizing domains and formatting preview cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

UNKNOWN_DOMAIN = "unknown"

# Display settings for nulls and truncated strings in table previews.
NULL_CELL = "NULL"
CELL_WIDTH = 20
ELLIPSIS = "..."


def domain_or_unknown(*candidates: Column | str) -> Column:
    """Return the first non-null candidate, or ``unknown``. Empty strings count as domains."""
    return F.coalesce(*candidates, F.lit(UNKNOWN_DOMAIN))


def fold_domain(domain: Column) -> Column:
    """Normalize a domain: apply NFC, lowercase, trim, and strip ``www.`` and the trailing dot."""
    # Spark has no built-in NFC normalization. Calling its bundled ICU keeps the work in the JVM.
    nfc_domain = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), domain, F.lit(False)
    )
    is_ascii = F.octet_length(domain) == F.length(domain)
    normalized = F.when(~is_ascii, nfc_domain).otherwise(domain)
    return F.regexp_replace(
        F.btrim(F.lower(normalized), F.lit(" \t\r\n")), r"\Awww\.|\.\z", ""
    )


def preview_cell(value: Column, data_type: DataType) -> Column:
    """Format a value for a table preview. Only string columns are truncated."""
    text = value.cast("string")
    if isinstance(data_type, StringType):
        truncated = F.concat(
            F.substring(text, 1, CELL_WIDTH - len(ELLIPSIS)), F.lit(ELLIPSIS)
        )
        text = F.when(F.length(text) > CELL_WIDTH, truncated).otherwise(text)
    return F.coalesce(text, F.lit(NULL_CELL))
