"""Strict fallback parser for the few JSON payloads that Spark's parser rejects.

Spark also rejects some valid JSON: nesting beyond 1,000 levels, very long numbers and keys, and
duplicate keys inside a selected member. Python's ``json`` module decides whether such payloads are valid
and re-serializes the valid ones so that Spark can parse them.
"""

import json
import math
import sys
from collections.abc import Collection
from json.scanner import py_make_scanner

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarlake.sources.workers import register_pickle_by_value

JSON_WHITESPACE = " \t\r\n"
# An object with only this key wraps the raw JSON for a value that cannot be parsed as a VARIANT.
_RAW_JSON_MARKER = "sealed-5d1c7c0e9b8f4a63"
# These limits far exceed any declared member and are well within Spark's parser limits.
_MOST_LEVELS = 100
_LONGEST_NAME = 10_000
_LONGEST_INTEGER = 40


def parse_json_value(text: str, start: int = 0) -> tuple[object, int]:
    """The strict JSON value at ``start``, of any depth, and where it ends. Of a repeated name the last counts."""
    decoder = json.JSONDecoder(
        parse_int=_parse_integer, parse_constant=_reject_constant
    )
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        # The pure-Python scanner is bound only by the recursion limit, which can be raised.
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
        try:
            return decoder.raw_decode(text, start)
        finally:
            sys.setrecursionlimit(original_limit)


def parse_strict_json(text: str) -> object:
    """Parse ``text``, raising ``ValueError`` unless it is exactly one strict JSON value."""
    text = text.strip(JSON_WHITESPACE)
    value, end = parse_json_value(text)
    if end != len(text):
        raise ValueError("more than one value")
    return value


def normalize_json(
    text: Column, members: Collection[str], schemaless_members: Collection[str]
) -> Column:
    """Re-serialize an object's ``members``. Invalid JSON gives SQL null, and a non-object gives JSON ``null``.

    Values beyond the depth or key length limit cannot be declared in a schema and are pruned. Members in
    ``schemaless_members`` need those values, so they are wrapped as raw JSON instead; see :func:`get_wrapped_json`.
    """

    def normalize_payload(payload: str) -> str | None:
        try:
            document = parse_strict_json(payload)
        except ValueError:
            return None
        if not isinstance(document, dict):
            return "null"
        selected = {}
        for name in document.keys() & set(members):
            dropped = []
            selected[name] = _prune_to_limits(document[name], _MOST_LEVELS, dropped)
            if dropped and name in schemaless_members:
                selected[name] = {_RAW_JSON_MARKER: f"[{json.dumps(name)},{payload}]"}
        return json.dumps(selected)

    @F.arrow_udf("string")
    def normalize_batch(payloads: pa.Array) -> pa.Array:
        normalized = pa.array(
            [normalize_payload(payload.as_py()) for payload in payloads.drop_null()],
            payloads.type,
        )
        return pc.replace_with_mask(payloads, payloads.is_valid(), normalized)

    return normalize_batch(text)


def get_wrapped_json(member: Column | str) -> Column:
    """Extract the raw JSON of a wrapped VARIANT member for :func:`unwrap_json`; null if it is not wrapped."""
    return F.try_variant_get(member, f"$['{_RAW_JSON_MARKER}']", "string")


def unwrap_json(text: str) -> object:
    try:
        name, document = parse_strict_json(text)
        return document[name]
    except (ValueError, TypeError, LookupError):
        return {_RAW_JSON_MARKER: text}


def _prune_to_limits(value: object, max_depth: int, dropped: list) -> object:
    if isinstance(value, float) and math.isinf(value):
        return 10**400 if value > 0 else -(10**400)
    if not isinstance(value, (dict, list)):
        return value
    if not max_depth:
        dropped.append(value)
        return None
    if isinstance(value, list):
        return [_prune_to_limits(element, max_depth - 1, dropped) for element in value]
    dropped += [name for name in value if len(name) > _LONGEST_NAME]
    return {
        name: _prune_to_limits(value[name], max_depth - 1, dropped)
        for name in value
        if len(name) <= _LONGEST_NAME
    }


def _parse_integer(digits: str) -> int | float:
    return int(digits) if len(digits) <= _LONGEST_INTEGER else float(digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


register_pickle_by_value(__name__)
