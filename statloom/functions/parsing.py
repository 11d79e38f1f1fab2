"""Strict parsers for text fields. Malformed values become null instead of raising an error.

Each function takes and returns a SQL expression, so calls can be nested.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, DoubleType

# Possessive quantifiers avoid backtracking and stack overflows on very long fields.
_QUOTED_TEXT = r'"([^"]*+(?:""[^"]*+)*+)'
_FIELD = rf",((?:{_QUOTED_TEXT})?+[^,]*+)"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_MONTH_DAY_YEAR = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def split_fields(line: str) -> str:
    """Split a CSV ``line`` into an array of fields, preserving their quotes.

    Commas inside double quotes are literal, and an unclosed quote extends to the end of the line.
    ``from_csv`` is not used because it misparses lines truncated right after an opening quote.
    """
    return f"regexp_extract_all(',' || {line}, r'{_FIELD}', 1)"


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = f"""replace(regexp_extract({field}, r'{_QUOTED_TEXT}', 1), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def parse_number(text: str) -> str:
    """Parse a finite decimal number with optional sign and exponent; 'NaN' and '1,000' give null."""
    number = f"try_cast(if(regexp_like({text}, r'{_DECIMAL_NUMBER}'), {text}, NULL) AS double)"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def parse_date(text: str) -> str:
    """Parse a valid month/day/year date, with or without zero padding."""
    year_first = f"regexp_replace({text}, r'{_MONTH_DAY_YEAR}', '$3-$1-$2')"
    return f"if(regexp_like({text}, r'{_MONTH_DAY_YEAR}'), try_cast({year_first} AS date), NULL)"


def parse_as(text: str, data_type: DataType) -> str:
    """Parse ``text`` as a value of ``data_type``."""
    if data_type == DoubleType():
        return parse_number(text)
    if data_type == DateType():
        return parse_date(text)
    return f"try_cast({text} AS {data_type.simpleString()})"
