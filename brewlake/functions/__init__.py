"""Column expressions used by the loads and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from brewlake.functions.parsing import (
    EMAIL_PATTERN,
    first_failure,
    parse_integer,
    parse_money,
    parse_timestamp,
    text_too_long,
    valid_email,
)
from brewlake.functions.dates import (
    OPEN_END,
    date_id,
    date_parts,
    line_amount,
    month_start,
    to_day,
    validity_columns,
)
from brewlake.functions.predicates import all_present, in_range, row_changed

__all__ = [
    "EMAIL_PATTERN",
    "OPEN_END",
    "all_present",
    "date_id",
    "date_parts",
    "first_failure",
    "in_range",
    "line_amount",
    "month_start",
    "parse_integer",
    "parse_money",
    "parse_timestamp",
    "row_changed",
    "text_too_long",
    "to_day",
    "valid_email",
    "validity_columns",
]
