"""Serialize, parse and repair the JSON messages on the purchase topic."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.dates import iso_day

# Purchase message schema. Field names are case-sensitive.
MESSAGE_FIELDS = {
    "idcompra": "bigint",
    "idPuntoVenta": "bigint",
    "nitProv": "bigint",
    "razonSocialProv": "string",
    "numfact": "bigint",
    "fechaProv": "string",
    "totalFact": "double",
    "importeNeto": "double",
    "creditoFiscal": "double",
}

# Patterns for numeric strings. The groups capture the sign and the digits without leading zeros.
_NUMERIC_STRING_PATTERNS = {
    "bigint": r"\A()0*([0-9]+)\z",
    "double": r"\A(?:Bs )?(-?)0*([0-9]+(?:\.[0-9]+)?)\z",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that a payload cannot close or reopen the JSON wrapper it is parsed in.
_SENTINEL = f"m{uuid4().hex[:16]}"


def encode_purchase() -> Column:
    """Serialize a ``compra`` row to JSON, preserving the exact decimal digits of amounts."""
    fields = [F.col(name.lower()).alias(name) for name in MESSAGE_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_payload(payload: Column, fields: Iterable[str]) -> Column:
    """Parse the given fields from a payload. Use ``extract_purchase`` to unwrap the result.

    from_json ignores anything after the first value and returns the same nulls for "{}" as for
    malformed input. To detect both cases, the payload is wrapped in an array and followed by a
    sentinel, which is the second element only if the payload is exactly one valid value.
    """
    fields_ddl = ", ".join(f"{name}: {MESSAGE_FIELDS[name]}" for name in fields)
    text = F.try_validate_utf8(payload.cast("string"))
    return F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}": ['), text, F.lit(f', {{"{_SENTINEL}": true}}]}}')
        ),
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )


def extract_purchase(parsed: Column) -> Column:
    """Return the parsed fields as a struct, or null unless the payload was one UTF-8 JSON object.

    A missing field, or a numeric field with a value of the wrong type, is null and does not
    affect the other fields.
    """
    elements = parsed[_SENTINEL]
    return F.when(F.get(elements, 1)[_SENTINEL], F.get(elements, 0))


def payload_members(payload: Column) -> Column:
    """Return a valid payload's members as structs of ``name``, raw ``value`` and ``quoted``."""
    text = payload.cast("string")
    # Prefix every JSON string with a letter to distinguish strings from other value types.
    prefixed_text = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"q$1"')
    entries, prefixed_entries = (
        F.map_entries(F.from_json(t, "map<string,string>"))
        for t in (text, prefixed_text)
    )
    return F.zip_with(
        entries,
        prefixed_entries,
        lambda entry, prefixed_entry: F.struct(
            entry["key"].alias("name"),
            entry["value"].alias("value"),
            prefixed_entry["value"].startswith("q").alias("quoted"),
        ),
    )


def repair_payload(members: Column) -> Column:
    """Rebuild a payload from the known fields in ``payload_members``, fixing only formatting.

    A missing field falls back to an ASCII case-insensitive name match, if there is exactly one.
    Numeric strings, optionally prefixed with "Bs ", are converted to numbers, and valid
    dd/MM/yyyy dates to yyyy-MM-dd.
    """

    def repair_field(name: str) -> Column:
        exact_matches = F.filter(members, lambda m: m["name"] == name)
        caseless_matches = F.filter(
            members, lambda m: m["name"].rlike(rf"(?i)\A{name}\z")
        )
        matches = F.when(F.size(caseless_matches) == 1, caseless_matches).otherwise(
            exact_matches
        )
        value = F.try_element_at(
            F.transform(matches, lambda m: _repair_field_value(m, name)), F.lit(-1)
        )
        return F.concat(F.lit(f'"{name}": '), value)

    return F.concat(
        F.lit("{"), F.concat_ws(", ", *map(repair_field, MESSAGE_FIELDS)), F.lit("}")
    )


def _repair_field_value(member: Column, field_name: str) -> Column:
    """Serialize a member's value to JSON in the format expected for ``field_name``."""
    value = member["value"]
    if field_name == "fechaProv":
        iso_text = F.regexp_replace(
            value, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
        )
        value = F.when(iso_day(iso_text).isNotNull(), iso_text).otherwise(value)
    result = F.when(~member["quoted"] | value.isNull(), value)
    if pattern := _NUMERIC_STRING_PATTERNS.get(MESSAGE_FIELDS[field_name]):
        result = result.when(
            value.rlike(pattern), F.regexp_replace(value, pattern, "$1$2")
        )
    return result.otherwise(F.to_json(value.cast("variant")))
