"""Field coercion over parsed JSON records (``VariantType`` columns).

API records are loose: a field may be a number or a string with thousands
commas, dates may carry a time suffix, and several aliases may hold the same
field. These helpers take the first alias that yields a usable value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent (after trimming and
# removing thousands commas).
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Numbers as most records have them: nothing to trim or remove, and never infinite.
_PLAIN_NUMBER = r"^-?[0-9]{1,18}(\.[0-9]{1,18})?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT_DATE = r"^[0-9]{8}$"
_EDGE_SPACE = r"^\s+|\s+$"


def field(record: Column, name: str, as_type: str = "variant") -> Column:
    """The value of top-level key ``name`` of a record, or NULL when absent."""
    return F.try_variant_get(record, f"$.{name}", as_type)


def kind(v: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object (checked by a top-level conversion, not a schema walk)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def as_map(v: Column, path: str = "$") -> Column:
    """The JSON object at ``path`` as ``map<string,variant>``, or NULL if it is not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def as_array(v: Column, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``, or NULL if it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def _text(record: Column, name: str) -> Column:
    return field(record, name, "string")


def parse_date_text(raw: Column) -> Column:
    """Date from the first 10 characters written yyyy-MM-dd, or a whole 8-digit yyyyMMdd."""
    head = F.substring(raw, 1, 10)
    return F.coalesce(
        F.when(head.rlike(_ISO_DATE), head.try_cast("date")),
        F.when(raw.rlike(_COMPACT_DATE), F.try_to_date(raw, "yyyyMMdd")),
    )


def coerce_date(record: Column, *aliases: str) -> Column:
    """First alias whose text parses as a date; time and zone suffixes are ignored."""
    return F.coalesce(*[parse_date_text(_text(record, a)) for a in aliases])


def parse_number_text(raw: Column) -> Column:
    """Double from text after trimming and removing commas; NULL for '', '.', words,
    NaN and infinities."""
    cleaned = F.replace(F.regexp_replace(raw, _EDGE_SPACE, ""), F.lit(","), F.lit(""))
    value = cleaned.try_cast("double")
    usual = F.when(raw.rlike(_PLAIN_NUMBER), raw.try_cast("double"))
    return F.coalesce(usual, F.when(cleaned.rlike(_NUMBER) & (F.abs(value) != F.lit(float("inf"))), value))


def coerce_float(record: Column, *aliases: str) -> Column:
    """First alias that parses as a finite number; 0 is a valid value."""
    return F.coalesce(*[parse_number_text(_text(record, a)) for a in aliases])


def _present_text(record: Column, name: str) -> Column:
    """Text of a field unless it is missing, null, '', JSON 0 or JSON false."""
    v = field(record, name)
    k = kind(v)
    text = F.when(k == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))
    numeric = k.startswith("DECIMAL") | k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    empty = (
        v.isNull()
        | (k == "VOID")
        | ((k == "STRING") & (text == ""))
        | ((k == "BOOLEAN") & (text == "false"))
        | (numeric & (F.try_variant_get(v, "$", "double") == 0))
    )
    return F.when(~empty, text)


def first_present_key(record: Column, *aliases: str) -> Column:
    """Upper-cased text of the first non-empty alias, else ''."""
    return F.upper(F.coalesce(*[_present_text(record, a) for a in aliases], F.lit("")))
