"""Lenient casts for payload strings: invalid values become null instead of raising an error.

The casts are built as SQL strings so that all 42 fields are passed to Spark as one expression.
Results are the same with ANSI mode on or off.
"""

_INTEGER_PART_PATTERN = r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z"
_BARE_FRACTION_PATTERN = r"^\s*[+-]?\.\d*\s*\z"
_FLOAT_PATTERN = (
    r"(?i)^\s*([+-]?(?:(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?)|nan)\s*\z"
)
_BOOLEAN_PATTERN = r"^\s*(\w+)\s*\z"

INTEGER_TYPES = ("int", "bigint")


def lenient_cast(expr: str, sql_type: str) -> str:
    """Return SQL that casts the string expression `expr` to `sql_type`.

    Surrounding whitespace is ignored. Integer casts truncate toward zero ('1.9' is 1, '-.5' is 0)
    without an intermediate float, which would lose precision on 64-bit IDs.
    """
    if sql_type == "string":
        return expr
    if sql_type not in INTEGER_TYPES:
        pattern = _BOOLEAN_PATTERN if sql_type == "boolean" else _FLOAT_PATTERN
        return f"try_cast(regexp_extract({expr}, r'{pattern}', 1) AS {sql_type})"
    return (
        f"coalesce(try_cast(regexp_extract({expr}, r'{_INTEGER_PART_PATTERN}', 1) AS {sql_type}),"
        f" CASE WHEN {expr} RLIKE r'{_BARE_FRACTION_PATTERN}' THEN 0 END)"
    )


def can_use_try_cast(json_expr: str) -> str:
    """Return SQL that checks whether the much faster `try_cast` is safe for a whole JSON string.

    `try_cast` differs from `lenient_cast` only on fractions, signed NaN and control characters,
    which `try_cast` trims. JSON requires all of those characters except DEL to be escaped.
    """
    markers = [*(f"chr({ord(char)})" for char in ".\\\x7f"), "'NaN'"]
    return " AND ".join(f"NOT contains({json_expr}, {marker})" for marker in markers)
