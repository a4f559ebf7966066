"""Strict parsing, canonical serialization and schema validation of individual JSON values. Runs on executors."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import reduce
from operator import getitem
from typing import Any

# Deeper nesting is rejected to prevent stack overflows downstream.
MAX_DEPTH = 64

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Lower and upper bound keywords for each type's value or length.
_BOUND_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
    dict: ("minProperties", "maxProperties"),
}

# Supported JSON Schema keywords: those that contain subschemas, other validation keywords, and annotations.
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SUBSCHEMA_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf")
_SUBSCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_VALIDATION_KEYWORDS = "$ref type enum const exclusiveMinimum exclusiveMaximum multipleOf pattern uniqueItems required".split()
_ANNOTATION_KEYWORDS = "$schema $id $comment title description default examples deprecated readOnly writeOnly format".split()
_SUPPORTED_KEYWORDS = {
    *_SUBSCHEMA_KEYWORDS,
    *_SUBSCHEMA_LIST_KEYWORDS,
    *_SUBSCHEMA_MAP_KEYWORDS,
    *_VALIDATION_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}.union(*_BOUND_KEYWORDS.values())


def canonical(value: Any) -> str:
    """Serialize a value to canonical JSON: sorted keys, no extra whitespace, and only the required escapes."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_object(text: str) -> dict | None:
    """Parse a JSON object, normalizing whole numbers to integers.

    Return None if the text is not a JSON object, is nested too deeply, or has no canonical form (e.g. duplicate keys).
    """

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return obj

    try:
        value = json.loads(
            text, parse_float=parse_number, object_pairs_hook=reject_duplicate_keys
        )
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) and not _is_too_deep(value) else None


def prepare_schema(schema: Mapping | bool) -> Mapping | bool:
    """Normalize a schema's numbers to match parsed values. Raise ValueError for unsupported keywords or references."""
    root = parse_object(json.dumps({"schema": schema}))["schema"]
    stack = [root]
    while stack:
        if isinstance(subschema := stack.pop(), bool):
            continue
        if unsupported := (
            sorted(subschema.keys() - _SUPPORTED_KEYWORDS)
            if isinstance(subschema, dict)
            else [subschema]
        ):
            raise ValueError(f"Cannot check a schema with {unsupported}")
        if "$ref" in subschema:
            _resolve_ref(root, subschema["$ref"])
        stack += (
            subschema[keyword]
            for keyword in _SUBSCHEMA_KEYWORDS
            if keyword in subschema
        )
        stack += (
            child
            for keyword in _SUBSCHEMA_LIST_KEYWORDS
            for child in subschema.get(keyword, ())
        )
        stack += (
            child
            for keyword in _SUBSCHEMA_MAP_KEYWORDS
            for child in subschema.get(keyword, {}).values()
        )
    return root


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$", root: Mapping | None = None
) -> Iterator[str]:
    """Yield ``path:keyword`` for each violation of a JSON Schema returned by ``prepare_schema``.

    All bound violations are reported as ``range``.
    """
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}:unexpected"]
        return
    root = root or schema
    allowed_types = schema.get("type", list(_JSON_TYPES))
    if not any(
        type(value) in _JSON_TYPES[name]
        for name in (
            [allowed_types] if isinstance(allowed_types, str) else allowed_types
        )
    ):
        yield f"{path}:type"
        return
    yield from (
        f"{path}:{keyword}" for keyword in _iter_failed_keywords(value, schema, root)
    )
    for subschema in [
        *schema.get("allOf", ()),
        *([_resolve_ref(root, schema["$ref"])] if "$ref" in schema else []),
    ]:
        yield from iter_violations(value, subschema, path, root)
    if isinstance(value, list) and "items" in schema:
        for index, item in enumerate(value):
            yield from iter_violations(item, schema["items"], f"{path}[{index}]", root)
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}:required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[name], property_schema, f"{path}.{name}", root
            )


def _iter_failed_keywords(value: Any, schema: Mapping, root: Mapping) -> Iterator[str]:
    def count_matches(subschemas: list) -> int:
        return sum(
            not any(iter_violations(value, subschema, root=root))
            for subschema in subschemas
        )

    is_number = type(value) in _JSON_TYPES["number"]
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield "enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield "const"
    if type(value) in _BOUND_KEYWORDS:
        (min_keyword, max_keyword), size = _BOUND_KEYWORDS[type(value)], (
            value if is_number else len(value)
        )
        exclusive_min = schema.get("exclusiveMinimum", -math.inf)
        exclusive_max = schema.get("exclusiveMaximum", math.inf)
        is_in_range = (
            schema.get(min_keyword, -math.inf)
            <= size
            <= schema.get(max_keyword, math.inf)
        )
        if not is_in_range or (is_number and not exclusive_min < value < exclusive_max):
            yield "range"
    if (
        is_number
        and "multipleOf" in schema
        and Fraction(str(value)) % Fraction(str(schema["multipleOf"]))
    ):
        yield "multipleOf"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    if (
        isinstance(value, list)
        and schema.get("uniqueItems")
        and len(set(map(canonical, value))) < len(value)
    ):
        yield "uniqueItems"
    if "anyOf" in schema and not count_matches(schema["anyOf"]):
        yield "anyOf"
    if "oneOf" in schema and count_matches(schema["oneOf"]) != 1:
        yield "oneOf"
    if "not" in schema and count_matches([schema["not"]]):
        yield "not"


def _resolve_ref(root: Mapping, reference: str) -> Mapping | bool:
    segments = (
        segment.replace("~1", "/").replace("~0", "~")
        for segment in reference.split("/")
    )
    try:
        return reduce(getitem, segments, {"#": root})
    except (KeyError, TypeError):
        raise ValueError(f"Cannot check a schema that refers to {reference}") from None


def _is_too_deep(value: dict) -> bool:
    level = [value]
    for _ in range(MAX_DEPTH):
        children = (
            item
            for parent in level
            for item in (parent.values() if isinstance(parent, dict) else parent)
        )
        if not (level := [item for item in children if isinstance(item, dict | list)]):
            return False
    return True
