"""Python fallback for the rare JSON values that exceed Spark's parser limits, such as 1,000 nesting levels.

The traversals are iterative and produce the same rows as their JVM counterparts.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hangarlake.functions.json_fallback import parse_strict_json, unwrap_json
from hangarlake.sources.workers import register_pickle_by_value

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
_ROWS_PER_BATCH = 1000


def traverse_json_column(
    df: DataFrame,
    json_col: Column,
    traverse: Callable[[str], Iterable[tuple]],
    template: DataFrame,
) -> DataFrame:
    """Apply ``traverse`` to each non-null value of ``json_col``, returning rows with the columns of ``template``.

    Columns shared with ``df`` come first and are passed through, followed by the values ``traverse`` yields.
    """
    schema = template.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    passthrough_columns = [name for name in template.columns if name in df.columns]

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        output_rows = (
            (*keys, *values)
            for *keys, json_text in input_rows
            for values in traverse(json_text)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch([*map(list, zip(*chunk))], arrow_schema)

    return (
        df.where(json_col.isNotNull())
        .select(*passthrough_columns, json_col)
        .mapInArrow(traverse_batches, schema)
    )


def values_by_shape(payload: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value below the root, with ``*`` in place of array indexes."""
    return (
        (path, _type_name(value))
        for path, value in _iter_descendants(parse_strict_json(payload), "*")
        if path
    )


def leaves(sealed: str) -> Iterator[tuple]:
    """Yield the JSON Pointer, the type, and the string, numeric or boolean value of every leaf."""
    for path, value in _iter_descendants(unwrap_json(sealed)):
        value_type = _type_name(value)
        if value_type not in ("object", "array") or not value:
            number = float(value) if value_type == "number" else None
            yield path, value_type, _as_string(value), number, (
                value if value_type == "boolean" else None
            )


def components(sealed: str) -> Iterator[tuple]:
    """Yield each component's path, depth, own and parent stock number, own and total quantity, and descendant count."""
    visited_count = 0
    stack = [
        (("", 0, None, None, None, 1), 0, _enumerate_elements(unwrap_json(sealed)))
    ]
    while stack:
        node, preorder_index, children = stack[-1]
        path, depth, stock_no, _, _, total_qty = node
        if (child := next(children, None)) is None:
            stack.pop()
            yield from [(*node, visited_count - preorder_index)] if depth else []
            continue
        position = child[0]
        members = child[1] if isinstance(child[1], dict) else {}
        qty = _as_bigint(members.get("qty"))
        visited_count = visited_count + 1
        child_total_qty = (
            None if None in (qty, total_qty) else _as_bigint(qty * total_qty)
        )
        node = (
            f"{path}.{position}".lstrip("."),
            depth + 1,
            _as_string(members.get("stock_no")),
            stock_no,
            qty,
            child_total_qty,
        )
        stack.append(
            (node, visited_count, _enumerate_elements(members.get("components")))
        )


def _iter_descendants(
    root: object, index_placeholder: str | None = None
) -> Iterator[tuple[str, object]]:
    stack = [("", root)]
    while stack:
        path, value = stack.pop()
        yield path, value
        for name, child in value.items() if isinstance(value, dict) else ():
            stack.append(
                (
                    f"{path}/{_as_string(name).replace('~', '~0').replace('/', '~1')}",
                    child,
                )
            )
        stack += (
            (f"{path}/{index_placeholder or position}", child)
            for position, child in _enumerate_elements(value)
        )


def _enumerate_elements(value: object) -> Iterator[tuple[int, object]]:
    return enumerate(value if isinstance(value, list) else ())


def _type_name(value: object) -> str:
    return _TYPE_NAMES.get(type(value), "null")


def _as_string(value: object) -> str | None:
    """Replace unpaired surrogates with ``?``, as the JVM does. Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _as_bigint(value: object) -> int | None:
    if isinstance(value, str) and (
        int_match := re.fullmatch("(-?)0*([0-9]{1,19})", value)
    ):
        value = int(int_match[1] + int_match[2])
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


register_pickle_by_value(__name__)
