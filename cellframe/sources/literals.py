"""Parse array literals: nested JSON lists whose rank and element type vary by row.

``from_json`` requires one schema for all rows and accepts a lot of invalid JSON, so the text is
classified first. Replacing each leaf with 0 gives a skeleton such as ``[[0,0],[0,0]]``. A shape is
inferred from its first branch, and the literal is a valid array if and only if its skeleton matches
the expected skeleton for that shape. Only invalid literals are inspected further, to classify the
error.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    get_json_object,
    left,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from cellframe.functions import packed
from cellframe.operators.frames import evaluate_once
from cellframe.tensor import (
    Tensor,
    extent_names,
    index_names,
    alias_as_bigint,
    unravel_sql,
)

RANKS = (1, 2, 3)
# Maps each element type to the column that stores its values.
VALUE_COLUMNS = {
    "bool": "bool_values",
    "int64": "int_values",
    "uint64": "uint_values",
    "float64": "float_values",
    "string": "text_values",
    "object": "text_values",
}

# JSON token patterns. Possessive quantifiers avoid a stack overflow on long inputs.
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
WHITE_SPACE = " \t\r\n"
LEAF_PATTERN = f"{NUMBER_PATTERN}|{STRING_PATTERN}|true|false"
VALID_TOKENS_PATTERN = rf"\A(?:[\[\]{{}},:{WHITE_SPACE}]++|{LEAF_PATTERN}|null)*+\z"


def parse_literals(df: DataFrame, column: str = "body") -> DataFrame:
    """Parse and validate the array literals in ``column``, adding these columns:

    * ``status``: ``malformed`` (not a JSON list), ``unsupported`` (contains a null or an object, or
      is nested too deeply), ``ragged`` or ``ok``. The other columns are NULL unless it is ``ok``.
    * ``shape`` and ``dtype``.
    * ``all_numbers``: whether the array is non-empty and all of its leaves are numeric.
    * ``leaves``: the raw leaf tokens, in row-major order.
    """
    text = col(column)
    df = evaluate_once(
        df,
        _skeleton=_remove_chars(regexp_replace(text, LEAF_PATTERN, "0"), WHITE_SPACE),
    )
    df = evaluate_once(df, shape=_rectangular_shape("_skeleton"))

    is_array = col("shape").isNotNull()
    is_empty = array_contains("shape", 0)
    has_strings = text.contains('"')
    has_booleans = text.contains("true") | text.contains("false")
    # If there are no strings, every comma is a delimiter, so a plain split is safe.
    leaves = when(
        has_strings | is_empty, regexp_extract_all(text, lit(LEAF_PATTERN), 0)
    ).otherwise(split(_remove_chars(text, f"[]{WHITE_SPACE}"), ","))
    integer_type = when(text.rlike("[0-9]{19}"), _integer_type(leaves)).otherwise(
        "int64"
    )
    df = evaluate_once(df, _integer_type=when(is_array, integer_type))
    dtype = (
        when(col("_integer_type") == "object", "object")
        .when(has_strings, "string")
        .when(is_empty | text.rlike("[0-9][.eE]"), "float64")
        .when(text.rlike("[0-9]"), col("_integer_type"))
        .otherwise("bool")
    )
    return df.withColumns(
        {
            "status": when(is_array, "ok").otherwise(
                _error_status(text, col("_skeleton"))
            ),
            "dtype": when(is_array, dtype),
            "all_numbers": when(is_array, ~(is_empty | has_strings | has_booleans)),
            "leaves": when(is_array, leaves),
        }
    ).drop("_skeleton", "_integer_type")


def leaf_text(leaf: Column) -> Column:
    """Return the unescaped content of a string leaf, or NULL for any other leaf."""
    unquoted = substring(leaf, 2, F.length(leaf) - 2)
    decoded = get_json_object(leaf, "$")
    return when(
        leaf.startswith('"'), when(leaf.contains("\\"), decoded).otherwise(unquoted)
    )


def leaf_number(leaf: Column, spark_type: str = "double") -> Column:
    """Cast a leaf to a number: true becomes 1, false becomes 0 and a string becomes NULL."""
    bool_digit = when(leaf == "true", "1").when(leaf == "false", "0")
    return bool_digit.when(~leaf.startswith('"'), leaf).try_cast(spark_type)


def leaf_index(offset: str) -> Column:
    """Convert a row-major offset into an array of indices, using the parsed ``shape``."""
    indices = {
        n: unravel_sql(offset, [f"shape[{axis}]" for axis in range(n)]) for n in RANKS
    }
    cases = " ".join(
        f"WHEN {n} THEN array({', '.join(index)})" for n, index in indices.items()
    )
    return expr(f"CASE size(shape) {cases} END")


def typed_values(leaves: Column, dtype: Column) -> dict[str, Column]:
    """Convert leaves to the ``VALUE_COLUMNS``, populating only the column that matches ``dtype``.

    Integers wider than 64 bits can be arbitrarily long, so arrays with them are stored as text.
    """
    converted = {
        "bool_values": leaves.cast("array<boolean>"),
        "int_values": transform(leaves, lambda leaf: leaf_number(leaf, "bigint")),
        "uint_values": transform(leaves, lambda leaf: leaf_number(leaf, "decimal(20)")),
        "float_values": transform(leaves, lambda leaf: leaf_number(leaf)),
        "text_values": transform(leaves, lambda leaf: coalesce(leaf_text(leaf), leaf)),
    }
    column_by_dtype = map_from_arrays(
        lit(list(VALUE_COLUMNS)), lit(list(VALUE_COLUMNS.values()))
    )
    return {
        name: when(column_by_dtype[dtype] == name, values)
        for name, values in converted.items()
    }


def tensor_from_stored(
    stored_df: DataFrame, keys: Sequence[str], dtype: str, ndim: int
) -> Tensor:
    """Build a tensor from the stored arrays with the given element type and rank.

    ``stored_df`` must have ``shape``, ``dtype`` and the typed value columns.
    """
    if dtype not in VALUE_COLUMNS:
        raise ValueError(
            f"unknown element type {dtype!r}; choose from {', '.join(VALUE_COLUMNS)}"
        )
    extents = extent_names(ndim)
    indices = index_names(ndim)
    filtered_df = stored_df.where((stored_df.dtype == dtype) & (size("shape") == ndim))
    shaped_df = filtered_df.select(
        "*", *alias_as_bigint([f"shape[{axis}]" for axis in range(ndim)], extents)
    )
    exploded_df = shaped_df.select(
        *keys, *extents, posexplode(VALUE_COLUMNS[dtype]).alias("_offset", "v")
    )
    cells_df = exploded_df.select(
        *keys, *alias_as_bigint(unravel_sql("_offset", extents), indices), "v", *extents
    )
    return Tensor(cells_df, shaped_df.select(*keys, *extents), tuple(keys), ndim)


def map_leaves(arrays_df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Apply ``func`` to every leaf and serialize each array as compact JSON in ``result``."""
    mapped_df = evaluate_once(
        arrays_df, _values=transform("leaves", lambda leaf: func(leaf))
    )
    values, shape = col("_values"), col("shape")
    json_by_rank = (
        when(
            size(shape) == n,
            to_json(packed.to_nested_array(values, [shape[k] for k in range(n)])),
        )
        for n in RANKS
    )
    return mapped_df.withColumn("result", coalesce(*json_by_rank)).drop("_values")


def _remove_chars(text: Column, characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character))
    return text


def _rectangular_shape(skeleton: str) -> Column:
    """Infer the shape from a skeleton; return NULL unless it is rectangular with a supported rank."""
    cases = []
    for ndim in reversed(RANKS):
        extents = []
        expected_skeleton = "'0'"
        item_length = "1"
        for level in range(1, ndim + 1):
            # The first list at this level ends at the first run of `level` closing brackets.
            end = f"instr({skeleton}, '{']' * level}') + {level - 1}"
            length = f"greatest({end} - {ndim - level}, 1)"
            extents.insert(0, f"({length} - 1) div ({item_length} + 1)")
            items = f"array_repeat({expected_skeleton}, int({extents[0]}))"
            expected_skeleton = f"'[' || array_join({items}, ',') || ']'"
            item_length = length
        cases.append(
            f"WHEN startswith({skeleton}, '{'[' * ndim}') "
            f"THEN if({skeleton} = {expected_skeleton}, array({', '.join(extents)}), NULL)"
        )
    return expr(f"CASE {' '.join(cases)} END")


def _integer_type(leaves: Column) -> Column:
    """Infer the dtype that fits all integer leaves. Mixed int64 and uint64 promote to float64."""
    integers = F.filter(leaves, lambda leaf: leaf.rlike(r"\A-?[0-9]+\z"))
    values = transform(integers, lambda leaf: left(leaf, lit(30)).cast("decimal(30)"))
    min_value = array_min(values)
    max_value = array_max(values)
    return (
        when((min_value < -(2**63)) | (max_value >= expr(f"{2**64}BD")), "object")
        .when(min_value > 2**63 - 1, "uint64")
        .when(max_value > 2**63 - 1, "float64")
        .otherwise("int64")
    )


def _error_status(text: Column, skeleton: Column) -> Column:
    """Classify an invalid array literal as ``ragged``, ``unsupported`` or ``malformed``."""
    list_pattern = r"\[[0,]*+\]"
    for _ in RANKS[1:]:
        list_pattern = rf"\[(?:[0,]++|{list_pattern})*+\]"
    status = when(skeleton.rlike(rf"\A{list_pattern}\z"), "ragged").otherwise(
        "unsupported"
    )
    return when(skeleton.startswith("[") & _is_json(text), status).otherwise(
        "malformed"
    )


def _is_json(text: Column) -> Column:
    """Check whether ``text`` is one valid JSON value. Spark's parser limits depth and token length.

    Each value is reduced to 0, an opening brace and its first key to ``(``, and a comma followed by
    a key to ``;``. A regex then validates the token order, and a stack checks that brackets match.
    """
    tokens = regexp_replace(
        regexp_replace(text, STRING_PATTERN, "s"), f"{LEAF_PATTERN}|null", "0"
    )
    tokens = _remove_chars(tokens, WHITE_SPACE)
    for search, replacement in [
        ("{s:", "("),
        (",s:", ";"),
        ("s", "0"),
        ("[]", "0"),
        ("{}", "0"),
    ]:
        tokens = replace(tokens, lit(search), lit(replacement))
    item_pattern = r"[\[(]*+0[\]}]*+"

    def update_stack(stack: Column, token: Column) -> Column:
        expected_opener = when(token.isin("]", ","), lit(b"[")).otherwise(lit(b"("))
        remaining = when(token.isin("]", "}"), substr(stack, lit(2))).otherwise(stack)
        pushed = concat(token.cast("binary"), stack)
        return when(token.isin("[", "("), pushed).when(
            substring(stack, 1, 1) == expected_opener, remaining
        )

    structural_tokens = regexp_extract_all(tokens, lit("([^0])(?:0,(?<=,0,))*+"), 1)
    is_balanced = aggregate(structural_tokens, lit(b""), update_stack) == lit(b"")
    return (
        text.rlike(VALID_TOKENS_PATTERN)
        & tokens.rlike(rf"\A{item_pattern}(?:[,;]{item_pattern})*+\z")
        & is_balanced
    )
