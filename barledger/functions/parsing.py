"""Parse the CSV fields, dates and numbers in provider records.

Spark's casts accept values that providers must not send (``7d``, ``0x1p4``, a bare ``2024``), so each
cast is guarded by a regex. Malformed input becomes null and never raises, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from barledger.functions.text import SPACE

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"
# The sign of a NaN is left out of the capture group, because the cast does not accept it.
_NUMBER_PATTERN = rf"(?i)\A{SPACE}*+(?:[+-](?=nan))?([+-]?(?:{_DECIMAL_PATTERN}|inf(?:inity)?)|nan){SPACE}*+\z"
_CSV_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'


def date_sql(column: str) -> str:
    """Return SQL that parses a year-month-day string as a date, or yields null if it is invalid."""
    return f"if({column} RLIKE r'{_DATE_PATTERN}', try_cast({column} AS date), NULL)"


def parse_number(column: str, is_plain: str = "false") -> Column:
    """Parse a decimal, ``nan`` or infinity as a double. Any other value becomes null.

    The expensive regex is skipped for rows where ``is_plain`` is true.
    """
    validated = f"regexp_extract({column}, r'{_NUMBER_PATTERN}', 1)"
    return expr(f"try_cast(if({is_plain}, {column}, {validated}) AS double)")


def all_plain_numeric(*columns: str) -> Column:
    """Check that the columns contain only digits and dots, and so are safe to cast directly."""
    return expr(rf"concat({', '.join(columns)}) RLIKE r'\A[0-9.]*+\z'")


def fields_sql(line: str, num_fields: int) -> str:
    """Return SQL for an array whose first ``num_fields`` items are CSV fields, with quotes retained."""
    quoted_fields = f"regexp_extract_all(',' || {line}, r'{_CSV_FIELD_PATTERN}', 1)"
    return f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ',', {num_fields + 1}))"""


def unquoted_sql(field: str) -> str:
    """Return SQL that strips a CSV field's enclosing quotes and unescapes doubled quotes."""
    unescaped = f"""regexp_replace(substr({field}, 2), '"("?)', '$1')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def first_field_sql(line: str) -> str:
    """Return SQL that extracts and unquotes the first CSV field without splitting the whole line."""
    unquoted = unquoted_sql(
        f"regexp_extract(',' || {line}, r'{_CSV_FIELD_PATTERN}', 1)"
    )
    return (
        f"""if(startswith({line}, '"'), {unquoted}, substring_index({line}, ',', 1))"""
    )
