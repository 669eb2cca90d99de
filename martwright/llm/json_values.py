"""Strict parsing, canonical serialisation and schema validation of the JSON in tool calls."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

# Default nesting limit. Deeper values are treated as an attack on downstream parsers.
MAX_DEPTH = 100

# JSON Schema's type names, and its keywords that bound a number or a length.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not a finite number.")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _object_from_pairs(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("A key is repeated.")
    return members


def iter_nested_values(value: Any, max_depth: float = math.inf) -> Iterator[Any]:
    """Yield a value and all its nested values in breadth-first order."""
    level, depth = [value], 0
    while level:
        if depth > max_depth:
            raise ValueError("The value is nested too deeply.")
        yield from level
        containers = (node for node in level if isinstance(node, dict | list))
        level = [
            child
            for node in containers
            for child in (node.values() if isinstance(node, dict) else node)
        ]
        depth += 1


def parse_json_object(text: str, max_depth: int = MAX_DEPTH) -> dict[str, Any] | None:
    """Parse a JSON object, normalising whole floats such as 1.0 to integers.

    Return None for invalid JSON, non-objects, duplicate keys, non-finite numbers or nesting beyond `max_depth`.
    """
    try:
        value = json.loads(
            text,
            parse_float=_number,
            parse_constant=_number,
            object_pairs_hook=_object_from_pairs,
        )
        list(iter_nested_values(value, max_depth))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def to_canonical_json(value: Any) -> str:
    """Serialise a value as canonical JSON: sorted keys, compact separators and minimal escaping."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode(errors="backslashreplace").decode()


def referenced_call(value: Any) -> str | None:
    """Return the id from a `{"$result": id}` placeholder for another call's result, or None for any other value."""
    is_placeholder = (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )
    return value["$result"] if is_placeholder else None


def require_supported_schema(schema: Mapping[str, Any] | bool) -> None:
    """Raise ValueError if the schema uses a keyword that `violations` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _VALIDATED_KEYWORDS
        - _BOUNDS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"The schema keywords {sorted(unsupported)} are not supported."
        )
    direct_subschemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *direct_subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported_schema(subschema)


def _violated_keywords(value: Any, schema: Mapping[str, Any]) -> Iterator[str]:
    type_names = schema.get("type", _TYPES)
    if not any(
        type(value) in _TYPES[name]
        for name in ([type_names] if isinstance(type_names, str) else type_names)
    ):
        yield "type"
    for keyword, allowed in ("enum", schema.get("enum", [value])), (
        "const",
        [schema.get("const", value)],
    ):
        if not any(
            value == other and isinstance(value, bool) == isinstance(other, bool)
            for other in allowed
        ):
            yield keyword
    for keyword, (json_type, compare) in _BOUNDS.items():
        applies = keyword in schema and type(value) in _TYPES[json_type]
        if applies and not compare(
            value if json_type == "number" else len(value), schema[keyword]
        ):
            yield keyword
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    if "anyOf" in schema and all(
        any(violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield "anyOf"


def violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield a value's JSON Schema violations as `path:keyword`. Result placeholders skip keyword validation."""
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or referenced_call(value) is not None:
        return
    yield from (f"{path}:{keyword}" for keyword in _violated_keywords(value, schema))
    if isinstance(value, list):
        for index, element in enumerate(value):
            yield from violations(
                element, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}:required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from violations(value[name], subschema, f"{path}.{name}")
