"""Parse feed strings into typed values.

Each parser validates the format with a regex before casting, because Spark's casts are more
lenient than the feed formats. For example, they accept a date with a trailing time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    when,
)

from shelfgauge.functions.evaluation import bind

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"

# Anchored at the end of the previous match. Group 1 consumes strings, punctuation and plain
# integers; group 2 captures the next number in any other form.
_NEXT_JSON_NUMBER_PATTERN = r"""(?sx)
    \G ( (?: " [^"\\]*+ (?: \\. [^"\\]*+ )*+ " [:,\x20]*+
           | [^"\d-]++
           | (?: 0 | -?[1-9]\d{0,17}+ ) (?![\d.eE]) )*+ )
    ( -? (?: 0 | [1-9]\d*+ ) (?: \.\d++ )?+ (?: [eE][+-]?\d++ )?+ ) (?= \s*+ [,}\]] )
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_price(text: Column) -> Column:
    """Parse a price in whole currency units, with optional thousands separators."""
    return parse_integer(replace(text, lit(",")), "int")


def parse_decimal(text: Column) -> Column:
    """Parse plain or scientific notation as ``decimal(10,2)``, rounding half away from zero."""
    # Treat tiny values as zero: rescaling a decimal like 1e-999999999 computes a huge power of ten.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    number = when(is_near_zero, "0").otherwise(text)
    return when(text.rlike(_NUMBER_PATTERN), number.try_cast("decimal(10,2)"))


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date. Zero padding of the month and day is optional."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a string map. Return null unless ``text`` is exactly one object.

    ``from_json`` stops after the first value, so the input is wrapped in an outer object to detect
    trailing content. Fractional numbers are quoted first to preserve their original digits and
    avoid conversion to double.
    """
    quoted = regexp_replace(text, _NEXT_JSON_NUMBER_PATTERN, '$1"$2"')
    wrapped = from_json(
        concat(lit('{"objects":['), quoted, lit('],"closed":true}')),
        "objects array<map<string,string>>, closed boolean, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(parsed: Column) -> Column:
        is_valid = parsed["closed"] & parsed["unreadable"].isNull()
        return when(
            is_valid & (array_size(parsed["objects"]) == 1), get(parsed["objects"], 0)
        )

    return bind(wrapped, extract_single_object)
