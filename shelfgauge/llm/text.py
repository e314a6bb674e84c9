"""Column expressions that normalise text inside the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# All non-alphanumeric ASCII characters; everything else is a word character. Listed individually,
# they compile to a bit set, which Java matches much faster than a series of ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of Unicode version and context."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalized_words(text: Column) -> Column:
    """Split text into lowercased words without punctuation. Null text gives an empty array."""
    lowered = ascii_lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(f"[^{SEPARATORS}]+"), 0)
