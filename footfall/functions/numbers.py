"""Column functions for parsing numbers from untyped string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """Parse a string such as ``' 12 '``, ``'+12'`` or ``'12.0'`` as an integer, or return null.

    Fractions and exponents return null instead of being rounded or truncated.
    """
    return F.regexp_extract(text, r"\A *([+-]?\d{1,18})(?:\.0*)? *\z", 1).try_cast(
        "long"
    )


def value_type(text: Column) -> Column:
    """Infer a string's type as ``null``, ``integer`` (fits in 64 bits), ``real`` or ``text``."""
    digits = F.regexp_extract(text, r"\A *([+-]?\d+) *\z", 1)
    return (
        F.when(text.isNull(), "null")
        .when(digits.try_cast("long").isNotNull(), "integer")
        .when(
            text.rlike(r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"), "real"
        )
        .otherwise("text")
    )
