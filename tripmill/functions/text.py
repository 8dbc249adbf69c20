"""SQL expressions for normalizing base numbers and parsing CSV lines."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

# Field values that represent null in the source CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Valid numeric CSV fields. Stricter than casts, which accept padding, 'Infinity', '1d' and hex.
NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
DIGITS_PATTERN = r"^[+-]?\d++\z"

# Matches a quoted or unquoted field and its trailing comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\u007B", "}": r"\u007D"})


def literal(text: str) -> str:
    """Escape text as a SQL string literal that is also safe in statements with `{placeholders}`."""
    return f"'{text.translate(_SQL_ESCAPES)}'"


def normalize_base_number(base_number: str) -> str:
    """Trim a base number and uppercase its ASCII letters. Blank values become null."""
    trimmed = f"trim({base_number})"
    return f"""CASE
        WHEN {trimmed} = '' THEN NULL
        WHEN octet_length({base_number}) = length({base_number}) THEN upper({trimmed})
        ELSE translate({trimmed}, '{ascii_lowercase}', '{ascii_uppercase}')
    END"""


def is_blank(line: str) -> str:
    """Return true if a line is empty or contains only spaces."""
    return f"(ltrim({line}) = '')"


def split_csv_line(line: str) -> str:
    """Split a CSV line into an array of fields, unquoted but otherwise unchanged.

    Unlike `from_csv`, this needs no fixed column order and preserves the field count.
    """
    fields = f"regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}')"
    inner_text = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""transform({fields}, field -> IF(field LIKE '"%"', {inner_text}, field))"""
    )
    return f"""IF(contains({line}, '"'), {unquoted}, split({line}, ','))"""


def null_if_missing(field: str) -> str:
    """Replace a field with null if it is one of `MISSING_TOKENS`."""
    return f"IF({field} IN ({', '.join(map(literal, MISSING_TOKENS))}), NULL, {field})"


def parse_csv_values(line: str) -> str:
    """Split a CSV line into fields and replace missing-value tokens with null."""
    return f"transform({split_csv_line(line)}, field -> {null_if_missing('field')})"


def is_number(text: str) -> str:
    """Return true for decimal digits with an optional sign, decimal point and exponent."""
    return f"({text} RLIKE r'{NUMBER_PATTERN}')"


def is_digits(text: str) -> str:
    """Return true for decimal digits with an optional sign."""
    return f"({text} RLIKE r'{DIGITS_PATTERN}')"


def parse_integer(number: str) -> str:
    """Parse a string such as '41', '41.0' or '4.1e1' as a bigint; null if not representable.

    Works directly on the digits and exponent, since any numeric cast could round away a fraction.
    """
    mantissa = f"substring_index(lower({number}), 'e', 1)"
    digits = f"replace({mantissa}, '.')"
    significant = f"trim(TRAILING '0' FROM {digits})"
    exponent = f"coalesce(try_cast(split_part(lower({number}), 'e', 2) AS DOUBLE), 0)"
    scale = f"length(split_part({mantissa}, '.', 2))"
    trailing_zeros = (
        f"({exponent} - {scale} + length({digits}) - length({significant}))"
    )
    return f"""CASE
        WHEN {is_digits(number)} THEN try_cast({number} AS BIGINT)
        WHEN {significant} IN ('', '+', '-') THEN 0
        WHEN {trailing_zeros} BETWEEN 0 AND 18
            THEN try_cast({significant} || repeat('0', int({trailing_zeros})) AS BIGINT)
    END"""
