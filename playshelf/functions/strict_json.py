"""Strict JSON validation, which Spark's built-in parsers don't provide."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(json_col: str) -> Column:
    """Check whether a column holds exactly one complete, valid JSON value. Never returns null.

    Spark's parsers ignore anything after the first value. To detect that, the text is wrapped in an array
    and followed by a sentinel it cannot contain (its own hash), which must parse as the second element.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.get(elements, 1).eqNullSafe(sentinel)


def mask_escaped_quotes(json_col: str) -> Column:
    """Replace escaped double quotes and backslashes in valid JSON with underscores.

    When Spark reads a value as a string, an object and a string containing that serialized object look
    the same. After masking, no string can be mistaken for a non-empty object.
    """
    return F.regexp_replace(json_col, r'\\(["\\]|u0022)', "_")
