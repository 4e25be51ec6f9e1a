"""Column conversions for loosely typed JSON slots.

Every function maps a Column to a Column and runs inside Spark's generated
code; none of them is a Python UDF. A value that cannot be converted becomes
null, and callers compare the input and output nullness to find bad casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.layouts import DECIMAL_TYPE

# Plain decimal text: optional sign, digits, optional fraction.
_PLAIN_NUMBER = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_text(value) -> Column:
    """Text of a variant slot: a string as is, any other JSON value as compact
    JSON text (numbers in their shortest decimal form), JSON null as null."""
    return F.try_variant_get(_col(value), "$", "string")


def slot_json_type(value) -> Column:
    """JSON type name of a variant slot: string, number, boolean, null, array
    or object."""
    t = F.schema_of_variant(_col(value))
    return (
        F.when(_col(value).isNull(), F.lit("null"))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def to_long(text) -> Column:
    """Integer part of a number or numeric text (`17.9` gives 17, `-0.5`
    gives 0); null when the text is not a number or does not fit BIGINT.

    Plain decimal text takes its integer digits directly, so no rounding can
    carry into them; other forms (exponents) go through an exact decimal.
    """
    t = _col(text)
    whole = F.regexp_extract(t, _PLAIN_NUMBER, 1)
    return F.when(t.rlike(_PLAIN_NUMBER), whole.try_cast("bigint")).otherwise(
        t.try_cast("decimal(38,18)").try_cast("bigint")
    )


def to_int(text) -> Column:
    """Integer part, as INT; null when not a number or out of range."""
    return to_long(text).try_cast("int")


def to_decimal(text, type_: str = DECIMAL_TYPE) -> Column:
    """Exact decimal from number text, further digits rounded half up."""
    return _col(text).try_cast(type_)


def to_flag(text) -> Column:
    """Boolean from a JSON boolean or its text; `"false"` gives false."""
    return _col(text).try_cast("boolean")


def to_text(value) -> Column:
    """Text, null kept as null. Identifiers are never trimmed or re-cast."""
    return _col(value).cast("string")


def is_number(text) -> Column:
    """Whether a text is a number, written plainly or with an exponent."""
    return _col(text).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def plain_number_text(text) -> Column:
    """Shortest plain decimal text of a number: trailing fractional zeros and a
    bare point removed (`50.250` gives `50.25`, `7.0` gives `7`)."""
    t = _col(text)
    no_zeros = F.regexp_replace(t, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


def float_text(text) -> Column:
    """The shortest plain text of a number as a double, with at least one
    fractional digit (`5259.00` gives `5259.0`)."""
    shortest = _col(text).try_cast("double").cast("string")
    plain = plain_number_text(shortest.try_cast("decimal(38,20)").cast("string"))
    plain = F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
    return F.when(shortest.contains("E"), F.coalesce(plain, shortest)).otherwise(shortest)


def resolve_choice(value, order=("string", "double", "int"), to: str = "string") -> Column:
    """First non-null branch of a choice struct (one field per JSON type), in
    the given branch order, converted to `to` by way of its text."""
    v = _col(value)
    text = F.coalesce(*[v.getField(b).cast("string") for b in order])
    if to == "string":
        return text
    if to in ("long", "bigint"):
        return to_long(text)
    if to == "int":
        return to_int(text)
    if to == "boolean":
        return to_flag(text)
    return text.try_cast(to)
