"""Column expressions: header lookup, payload parsing and time arithmetic.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser stops at the end of the first value and ignores what follows.
# So the payload is read as a field of an object that goes on with the
# payload's length: text after the payload breaks that object.  The last
# field receives the text of an object that is not valid for this schema.
_PAYLOAD = T.StructType([
    T.StructField("payload", T.StructType([T.StructField("requestExpiresAt", T.LongType())])),
    T.StructField("payload_length", T.LongType()),
    T.StructField("_corrupt", T.StringType()),
])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Characters JSON counts as white space.
_JSON_SPACE = " \t\n\r"


def utf8(binary: Column) -> Column:
    """Bytes as a UTF-8 string; null stays null."""
    return binary.cast("string")


def last_header(headers: Column, name: str) -> Column:
    """Value bytes of the last header whose name equals ``name`` exactly.

    Null when the header list is null, holds no such header, or the last
    such header has a null value.
    """
    matches = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def decimal_long(text: Column) -> Column:
    """A string holding a decimal 64-bit integer as a long, else null."""
    return F.when(text.rlike(r"\A-?[0-9]{1,19}\z"), text.try_cast("long"))


def deadline_from_payload(value: Column) -> tuple[Column, Column]:
    """Parse a request payload into ``(valid, expires_at_ms)``.

    A null payload and the JSON text ``null`` carry no deadline.  Otherwise
    the payload must be a JSON object whose field ``requestExpiresAt``
    (name matched exactly) is absent, null, or an integer within 64 bits.
    A quoted number, a fraction, truncated text or any other type makes the
    payload invalid.
    """
    text = utf8(value)
    bare = F.trim(text, F.lit(_JSON_SPACE))
    no_payload = value.isNull() | (bare == F.lit("null"))
    length = F.length(text)
    parsed = F.from_json(F.concat(F.lit('{"payload":'), text, F.lit(',"payload_length":'),
                                  length.cast("string"), F.lit("}")), _PAYLOAD, _JSON_OPTIONS)
    valid = no_payload | F.coalesce(
        parsed["_corrupt"].isNull() & parsed["payload"].isNotNull()
        & (parsed["payload_length"] == length), F.lit(False))
    expires = F.when(~no_payload, parsed["payload"]["requestExpiresAt"])
    return valid, expires


def epoch_millis(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds, rounded down."""
    micros = F.unix_micros(ts)
    return floor_div(micros, 1000)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    d = F.lit(int(divisor))
    return F.call_function("div", value - F.pmod(value, d), d)


def floor_to(value: Column, step: int) -> Column:
    """``value`` rounded down to a multiple of ``step``; the remainder is non-negative."""
    return value - F.pmod(value, F.lit(int(step)))
