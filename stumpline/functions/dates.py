"""Parsing and validation of match dates, which are stored as strings and may be malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def _parse_date_sql(date_expr: str) -> str:
    return f"if({date_expr} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({date_expr} AS date), NULL)"


def valid_date_or_null(column: str) -> Column:
    """Return the string unchanged if it is a valid date in strict yyyy-MM-dd format, else null."""
    return when(expr(_parse_date_sql(column)).isNotNull(), col(column))


def year_sql(date_expr: str) -> str:
    """Build SQL that returns the year of a valid date in strict yyyy-MM-dd format, else null."""
    return f"year({_parse_date_sql(date_expr)})"


def year_of(column: str) -> Column:
    """Return the year of a valid date in strict yyyy-MM-dd format, else null."""
    return expr(year_sql(column))
