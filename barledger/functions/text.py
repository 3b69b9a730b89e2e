"""String expressions for series names, row hashes and number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    unhex,
    when,
)

from barledger.schemas import FIELD_TEXT_COLUMNS, SERIES_KEY

SPACE = r"\p{IsWhite_Space}"

# Download URL for a series, with placeholders for the provider and the request symbol.
URL_TEMPLATE = "https://{provider}.example/?s={symbol}&i=d"


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` does not remove tabs."""
    return regexp_replace(text, rf"\A{SPACE}+|{SPACE}+\z", "")


def request_symbol() -> Column:
    """Normalize the symbol to the form that providers expect in a request."""
    return lower(strip_space("provider_symbol"))


def series_file_name() -> Column:
    """Build a series' file name. Symbols that differ only in case or padding share a file."""
    return concat(translate(request_symbol(), ".", "_"), lit("_d.csv"))


def series_url(template: str = URL_TEMPLATE) -> Column:
    """Build a series' download URL. URL encoding is deferred until the request is made."""
    with_provider = replace(lit(template), lit("{provider}"), "provider")
    return replace(with_provider, lit("{symbol}"), request_symbol())


def row_hash() -> Column:
    """Return the SHA-256 of the series key and the six raw field strings, or null if any is missing.

    The raw text is hashed, so a formatting-only change (10.5 to 10.50) counts as a revision.
    """
    concatenated = " || '|' || ".join([*SERIES_KEY, *FIELD_TEXT_COLUMNS])
    return expr(f"sha2({concatenated}, 256)")


def format_two_decimals(number: str) -> Column:
    """Format a double with two decimals and no thousands separators, rounding half to even.

    Null and NaN become an empty string.
    """
    # format_number is exact only to 17 digits, so a large integer part is formatted separately.
    return expr(f"""CASE
            WHEN {number} IS NULL OR isnan({number}) THEN ''
            WHEN abs({number}) BETWEEN 1e14 AND 9e18
                THEN bigint({number}) || substr(format_number(abs({number}) % 1, 2), 2)
            WHEN abs({number}) > 9e18 AND abs({number}) < double('inf')
                THEN if({number} < 0, '-', '') || {_exact_digits_sql(f"abs({number})")} || '.00'
            ELSE replace(replace(format_number({number}, 2), ','), '∞', 'inf')
        END""")


def _exact_digits_sql(number: str) -> str:
    """Return SQL for the exact decimal digits of a double that overflows a bigint.

    The value is split into a bigint mantissa and a power of two, then multiplied out in nine-digit limbs.
    """
    base = 10**9
    exponent = f"int(log2({number})) - 60"
    mantissa = f"bigint({number} / pow(2, {exponent}))"
    limbs = f"array({mantissa} % {base}, {mantissa} DIV {base} % {base}, {mantissa} DIV {base**2})"
    product = f"""aggregate(
        sequence({exponent}, 1, -29),
        {limbs} || array_repeat(0L, 32),
        (parts, bits) -> transform(parts, (part, place) ->
            shiftleft(part, least(bits, 29)) % {base}
            + shiftleft(nvl(get(parts, place - 1), 0L), least(bits, 29)) DIV {base}))"""
    return f"""aggregate(
        {product},
        struct(0L AS carry, '' AS digits),
        (done, part) -> struct(
            (part + done.carry) DIV {base} AS carry,
            lpad(string((part + done.carry) % {base}), 9, '0') || done.digits AS digits),
        done -> trim(LEADING '0' FROM done.digits))"""


def packed_hash(column: str) -> Column:
    """Pack a hex hash into binary to halve its shuffle size. Distinct inputs stay distinct.

    Anything other than 64 lowercase hex digits is kept in full and padded to be longer than a
    packed hash, which prevents collisions.
    """
    text = col(column)
    packed = unhex(text)
    raw_bytes = text.cast("binary")
    is_hash = (octet_length(text) == 64) & packed.isNotNull() & (lower(text) == text)
    return when(is_hash, packed).otherwise(concat(lit(bytes(33)), raw_bytes))
