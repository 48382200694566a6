"""Strict JSON parsing with lenient, typed access to the parsed members.

On its own, ``from_json`` cannot distinguish the string ``"5"`` from the number ``5``, rejects quoted numbers
and nulls a whole array if one element has the wrong type. The selected members are therefore parsed as VARIANT
and each value is checked against its declared type separately, so an invalid value never affects the others.

Spark's parsers also ignore anything after the first value. Each payload is therefore parsed as an array
element between two checksum sentinels; finding both in position confirms that it was exactly one value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'broken')"""

_INTEGER_PATTERN = r"^-?\d+\z"
_NUMBER_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"

# SQL templates that validate and cast a VARIANT to each declared leaf type. @ is the placeholder for the VARIANT.
_LEAF_CAST_TEMPLATES = {
    "string": "if(schema_of_variant(@) = 'STRING', string(@), null)",
    "bigint": (
        "case schema_of_variant(@) when 'BIGINT' then bigint(@)"
        f" when 'STRING' then if(string(@) rlike r'{_INTEGER_PATTERN}', try_cast(@ as bigint), null) end"
    ),
    "double": (
        "case when schema_of_variant(@) not in ('STRING', 'BOOLEAN')"
        f" or string(@) rlike r'{_NUMBER_PATTERN}' then try_cast(@ as double) end"
    ),
    "timestamp": f"if(string(@) rlike r'{_TIMESTAMP_PATTERN}', try_cast(@ as timestamp), null)",
    "variant": "@",
}


def parse_object(json_col: str, members: Iterable[str]) -> Column:
    """Parse only the named top-level members of a JSON string column. Pass the result to :func:`to_strict_object`."""
    fields = ", ".join(f"`{name}`: variant" for name in members)
    sentinel = f"""'{{"_checksum":"', {_checksum(json_col)}, '"}}'"""
    envelope = f"""concat('{{"values":[', {sentinel}, ',', {json_col}, ',', {sentinel}, ']}}')"""
    return F.expr(
        f"from_json({envelope}, 'values array<struct<{fields}, _checksum: string>>, broken string', {_STRICT_JSON_OPTIONS})"
    )


def to_strict_object(parsed_col: str, json_col: str) -> Column:
    """Return the members as a struct of VARIANTs; null unless ``json_col`` holds exactly one strict JSON object."""
    checks = " and ".join(
        f"get({parsed_col}.values, {index})._checksum = {_checksum(json_col)}"
        for index in (0, 2)
    )
    return F.expr(
        f"if({parsed_col}.broken is null and {checks}, get({parsed_col}.values, 1), null)"
    )


def cast_variant(variant: str, data_type: DataType, path: Sequence[str] = ()) -> Column:
    """Cast a VARIANT column, or the value at ``path`` within it, to its declared type.

    Type mismatches become null, except that quoted numbers are accepted. Array elements keep their
    positions even if invalid. A path through arrays returns all matching values as one flattened array.
    """
    return F.expr(_build_cast_sql(*_resolve_path(variant, data_type, path), depth=0))


def value_count(variant: str, data_type: DataType, path: Sequence[str]) -> Column:
    """Return the size of the array that :func:`cast_variant` would produce, without casting its elements."""
    values_sql, _ = _resolve_path(variant, data_type, path)
    return list_size(F.expr(values_sql)).cast("long")


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: object, array, string, number, boolean or null."""
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(
        F.try_element_at(type_map, spark_type), F.when(value.isNotNull(), "number")
    )


def reencode_variant(value: Column | str) -> Column:
    """Re-encode a VARIANT. One extracted from a larger value otherwise retains all the parent's keys as metadata."""
    return F.when(
        F.isnotnull(value),
        F.variant_get(F.to_variant_object(F.array(value)), "$[0]", "variant"),
    )


def escape_pointer_token(name: Column) -> Column:
    """Escape a member name for use in a JSON Pointer (RFC 6901)."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def list_size(elements: Column | str) -> Column:
    """Return the number of elements, treating a null array as empty."""
    return F.coalesce(F.array_size(elements), F.lit(0))


def array_sum(values: Column) -> Column:
    """Sum the non-null integers in an array; 0 if there are none, null on overflow."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.coalesce(values, F.array()),
        zero,
        lambda acc, x: F.try_add(acc, F.coalesce(x, zero)),
    )


def _checksum(json_col: str) -> str:
    return f"string(xxhash64({json_col}))"


def _resolve_path(
    variant: str, data_type: DataType, path: Sequence[str]
) -> tuple[str, DataType]:
    """Return the SQL for the value at ``path``, with its leaves still VARIANTs, and its declared type."""
    value_sql = (
        f"try_variant_get({variant}, '$', '{_build_variant_schema(data_type, path)}')"
    )
    in_array = False
    for name in path:
        if isinstance(data_type, ArrayType):
            value_sql = (
                f"flatten(array_compact({value_sql}))" if in_array else value_sql
            )
            data_type, in_array = data_type.elementType, True
        value_sql = f"{value_sql}.`{name}`"
        data_type = data_type[name].dataType
    return value_sql, ArrayType(data_type) if in_array else data_type


def _build_variant_schema(data_type: DataType, path: Sequence[str]) -> str:
    """Build the DDL for ``data_type`` with VARIANT leaves, pruned to the fields along ``path``."""
    if isinstance(data_type, ArrayType):
        return f"array<{_build_variant_schema(data_type.elementType, path)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"`{name}`: {_build_variant_schema(data_type[name].dataType, path[1:])}"
            for name in path[:1] or data_type.names
        )
        return f"struct<{', '.join(fields)}>"
    return "variant"


def _build_cast_sql(value_sql: str, data_type: DataType, depth: int) -> str:
    if isinstance(data_type, ArrayType):
        element = f"element{depth}"
        return f"transform({value_sql}, {element} -> {_build_cast_sql(element, data_type.elementType, depth + 1)})"
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', "
            + _build_cast_sql(f"{value_sql}.`{f.name}`", f.dataType, depth)
            for f in data_type
        )
        return f"named_struct({', '.join(fields)})"
    return _LEAF_CAST_TEMPLATES[data_type.simpleString()].replace("@", value_sql)
