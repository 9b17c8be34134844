"""Helpers for missing values, literals and reshaping.

Expressions that are repeated across many columns are built as SQL strings, which takes one JVM call
per expression instead of one per operator.
"""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    crc32,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    struct,
)

_MAX_SCANNED, _VALUES_PER_BUCKET = 32, 4


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Format a string as a SQL literal, escaping ``$`` to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_double(value: float) -> str:
    """Format a double as a SQL constant without losing precision."""
    return f"double('{float(value)!r}')"


def sql_is_finite(name: str) -> str:
    """Return a SQL predicate for finite values that supports Parquet pushdown (NaN sorts above infinity)."""
    return f"({sql_name(name)} > double('-inf') AND {sql_name(name)} < double('inf'))"


def sql_without_codegen(expression: str) -> str:
    """Exclude a very large expression from code generation by wrapping it in a lambda.

    The JVM does not JIT-compile methods larger than 8,000 bytes, so generating one would slow down the
    whole stage, including the scan, far more than interpreting the expression does.
    """
    return f"transform(array(0), _ -> {expression})[0]"


def is_finite(name: str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return expr(sql_is_finite(name))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column's type."""
    return expr(f"if({sql_is_finite(name)}, {sql_name(name)}, NULL)")


def to_binary_flag(name: str) -> Column:
    """Cast a boolean, a 0/1 number or the string TRUE or FALSE to 1 (true) or 0 (false)."""
    return expr(f"int(boolean({sql_name(name)}))")


def flag_above(name: str, threshold: float) -> Column:
    """Return 1 if the value is strictly above ``threshold``, 0 if it is not, and null if it is missing."""
    return (finite_or_null(name) > threshold).cast("int")


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles."""
    return expr(f"CAST(array({', '.join(map(sql_double, values))}) AS array<double>)")


def index_in(values: Sequence[str], text: Column) -> Column:
    """Return the 1-based index of ``text`` in ``values``, or 0 if absent. Long lists use a hash table lookup."""
    if len(values) <= _MAX_SCANNED:
        return array_position(
            from_json(lit(json.dumps(list(values))), "array<string>"), text
        ).cast("int")
    buckets = [
        {"texts": [], "places": [0]} for _ in range(len(values) // _VALUES_PER_BUCKET)
    ]
    for position, value in enumerate(values, 1):
        bucket = buckets[zlib.crc32(value.encode()) % len(buckets)]
        bucket["texts"].append(value)
        bucket["places"].append(position)
    hash_table = from_json(
        lit(json.dumps(buckets)),
        "array<struct<texts: array<string>, places: array<int>>>",
    )
    text_bucket = get(hash_table, (crc32(text) % len(buckets)).cast("int"))
    return get(
        text_bucket["places"], array_position(text_bucket["texts"], text).cast("int")
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse it instead of inlining copies."""
    return explode(array(value))


def explode_rows(rows: Iterable[Mapping[str, Column | str | int | bool]]) -> Column:
    """Explode each input row into one row per mapping of output names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))
