"""Strict JSON parsing, canonical serialisation and schema validation, as column expressions.

Values are held as variants, whose objects keep their keys sorted at every depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.llm.corpus import bind_once


def parse_strict_json(text: Column) -> Column:
    """The one JSON value in the text. Null if it is malformed, repeats a key or has more after it.

    The parser would ignore what follows a value, so the text is put in an array before its own
    digest, which the parser reaches only if nothing lies in between.
    """
    mark = F.sha1(text)
    framed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    )
    return bind_once(
        framed,
        lambda frame: F.when(
            get_json_path(frame, "[1]", "string") == mark, get_json_path(frame, "[0]")
        ),
    )


def get_json_path(value: Column, path: str, kind: str = "variant") -> Column:
    """What lies at a path such as ``.name`` or ``[0]``, or null unless it can be of that kind."""
    return F.try_variant_get(value, f"${path}", kind)


def canonical(value: Column) -> Column:
    """JSON text with sorted keys, no white space, no needless escapes and no trailing zeros."""
    return F.to_json(value)


def schema_violations(value: Column, schema: Column) -> Column:
    """How the value breaks a JSON schema, as sorted texts such as ``wrong_type $.rows[1].id``.

    It knows ``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``, ``items``
    and ``additionalProperties: false``, at any depth. Other keywords are ignored.
    """

    def descend(state: Column, _: Column) -> Column:
        found = F.flatten(F.transform(state["nodes"], _node_violations))
        return _make_traversal_state(
            F.flatten(F.transform(state["nodes"], _child_nodes)), state["found"], found
        )

    depth = F.regexp_count(canonical(schema), F.lit('"(properties|items)"'))
    root = _make_traversal_state(
        F.array(_make_node(F.lit("$"), value, schema)), F.array().cast("array<string>")
    )
    return F.sort_array(
        F.aggregate(F.sequence(F.lit(0), depth), root, descend)["found"]
    )


def _make_traversal_state(nodes: Column, *found: Column) -> Column:
    return F.struct(nodes.alias("nodes"), F.concat(*found).alias("found"))


def _make_node(path: Column, value: Column, rules: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), rules.alias("rules"))


def _fields(value: Column) -> Column:
    return get_json_path(value, "", "map<string,variant>")


def _concat_arrays(*lists: Column) -> Column:
    return F.concat(*(F.coalesce(entries, F.array()) for entries in lists))


def _child_nodes(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    rules = node["rules"]

    def field(entry: Column) -> Column:
        own_rules = F.try_element_at(
            _fields(get_json_path(rules, ".properties")), entry["key"]
        )
        return _make_node(
            F.concat_ws(".", path, entry["key"]), entry["value"], own_rules
        )

    def item(own: Column, place: Column) -> Column:
        return _make_node(
            F.format_string("%s[%d]", path, place), own, get_json_path(rules, ".items")
        )

    fields = F.transform(F.map_entries(_fields(value)), field)
    items = F.transform(get_json_path(value, "", "array<variant>"), item)
    return F.filter(
        _concat_arrays(fields, items), lambda child: child["rules"].isNotNull()
    )


def _node_violations(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    rules = node["rules"]
    text = canonical(value)
    number = text.try_cast("double")
    types = (
        F.when(text.startswith("{"), F.lit(["object"]))
        .when(text.startswith("["), F.lit(["array"]))
        .when(text.startswith('"'), F.lit(["string"]))
        .when(text == "null", F.lit(["null"]))
        .when(number.isNull(), F.lit(["boolean"]))
        .when(number == F.rint(number), F.lit(["number", "integer"]))
        .otherwise(F.lit(["number"]))
    )
    allowed = F.coalesce(
        get_json_path(rules, ".type", "array<string>"),
        F.array(get_json_path(rules, ".type", "string")),
    )
    choices = F.transform(get_json_path(rules, ".enum", "array<variant>"), canonical)
    low = get_json_path(rules, ".minimum", "double")
    high = get_json_path(rules, ".maximum", "double")
    tests = {
        "wrong_type": ~F.arrays_overlap(types, allowed),
        "not_in_enum": ~F.array_contains(choices, text),
        "out_of_range": (number < low) | (number > high),
    }
    own = (
        F.when(broken, F.concat(F.lit(f"{name} "), path))
        for name, broken in tests.items()
    )

    def of_keys(name: str, keys: Column) -> Column:
        return F.transform(
            keys, lambda key: F.concat(F.lit(f"{name} "), path, F.lit("."), key)
        )

    given = F.map_keys(_fields(value))
    declared = _concat_arrays(F.map_keys(_fields(get_json_path(rules, ".properties"))))
    closed = canonical(get_json_path(rules, ".additionalProperties")) == "false"
    return _concat_arrays(
        F.array_compact(F.array(*own)),
        of_keys(
            "missing",
            F.array_except(get_json_path(rules, ".required", "array<string>"), given),
        ),
        of_keys("unexpected", F.when(closed, F.array_except(given, declared))),
    )
