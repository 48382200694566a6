"""Parse, validate and serialize the JSON arguments of tool calls."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

# An object with only this key is a reference to the result of the tool call with the given ID.
RESULT_REFERENCE_KEY = "$result"

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Keywords that bound a number, or the length of a string or array.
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
_KEYWORDS = {
    *_BOUNDS,
    *"type enum const pattern required properties additionalProperties items anyOf".split(),
}
_ANNOTATIONS = {
    *"$schema $id $comment title description default examples format deprecated".split()
}
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def parse_json(text: str) -> object:
    """Parse strict JSON, reading whole numbers as integers. Raise ``ValueError`` if invalid or nested too deeply."""

    def parse_number(literal: str) -> float | int:
        value = float(literal)
        if not math.isfinite(value):
            raise ValueError(f"{literal} is no finite number")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number, parse_constant=parse_number)
        # Check that the value can still be serialized once it is nested inside its message.
        to_canonical_json([[[[value]]]])
        return value
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def to_canonical_json(value: object) -> str:
    """Serialize ``value`` to canonical JSON: sorted keys, no whitespace and minimal escaping."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
    return _LONE_SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", text)


def find_result_references(arguments: object) -> set[str]:
    """Return the IDs of the tool calls whose results are referenced in ``arguments``."""
    call_ids, stack = set(), [arguments]
    while stack:
        value = stack.pop()
        if _is_reference(value):
            call_ids.add(value[RESULT_REFERENCE_KEY].encode(errors="replace").decode())
        elif isinstance(value, (dict, list)):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return call_ids


def require_supported_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` for any JSON Schema keyword or type that :func:`find_schema_violations` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys() - _KEYWORDS - _ANNOTATIONS
        | _type_names(schema) - _TYPES.keys()
    ):
        raise ValueError(f"unsupported in a tool's schema: {sorted(unknown)}")
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", ()),
    ]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        require_supported_schema(subschema)


def find_schema_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation in ``value``. Result references match any type."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    violations = {
        "type": not any(type(value) in _TYPES[name] for name in _type_names(schema)),
        "enum": "enum" in schema
        and not any(_json_equal(value, option) for option in schema["enum"]),
        "const": "const" in schema and not _json_equal(value, schema["const"]),
        "pattern": isinstance(value, str)
        and not re.search(schema.get("pattern", ""), value),
        "anyOf": all(
            any(find_schema_violations(value, option))
            for option in schema.get("anyOf", [True])
        ),
    }
    for keyword, (json_type, compare) in _BOUNDS.items():
        if keyword in schema and type(value) in _TYPES[json_type]:
            violations[keyword] = not compare(
                value if json_type == "number" else len(value), schema[keyword]
            )
    yield from (
        f"{path}: {keyword}"
        for keyword, is_violated in violations.items()
        if is_violated
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_schema_violations(
                value[name], property_schema, f"{path}.{to_canonical_json(name)[1:-1]}"
            )


def _type_names(schema: Mapping) -> set[str]:
    names = schema.get("type", _TYPES)
    return {names} if isinstance(names, str) else set(names)


def _json_equal(value: object, other: object) -> bool:
    return value == other and isinstance(value, bool) == isinstance(other, bool)


def _is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_REFERENCE_KEY), str)
    )
