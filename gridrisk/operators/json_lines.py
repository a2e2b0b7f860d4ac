"""Tolerant parsing of JSON lines against a declared schema.

Nearly all lines match their schema, and Spark's typed parser reads those about three times faster
than building and casting a variant. Every line therefore goes through the typed parser, and only
the lines it rejects (a quoted number, an unquoted NaN, a scalar in an array of objects) fall back
to variant parsing, where an invalid value does not affect other fields. Neither path limits the
length of strings or numbers. A line nested too deeply for a variant is truncated at a depth that
no schema reaches, so whether a line is accepted never depends on the schema.
"""

from collections.abc import Callable
from functools import cache, partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from gridrisk.functions.numbers import parse_double, parse_integer

_UNLIMITED = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}

# Variant parsing is recursive, so if it fails, arrays and objects beyond this depth are emptied.
_MAX_NESTING_DEPTH = 100
_JSON_TOKEN_PATTERN = r'[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")++'

# Matches everything up to the next NaN outside a string literal.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``raw_text`` into a ``record`` column using ``schema``, setting ``reason`` on failure.

    ``reason`` is 'malformed' unless the line is exactly one JSON value, and 'not_object' if that
    value is not an object. Within a record:

    * missing fields, nulls and unquoted NaNs become null, and the last duplicate key wins;
    * numbers may be quoted, and integers may end in '.0';
    * an invalid double becomes NaN, unlike a missing one; other invalid values become null;
    * a field declared as a variant keeps its JSON type.
    """
    return _with_parse_result(lines_df, *_build_parsing_steps(schema))


def with_json_value(lines_df: DataFrame) -> DataFrame:
    """Add ``value``: the line as a variant, or null unless it is exactly one JSON value."""
    steps = _build_variant_steps(lit(True))
    return _with_parse_result(
        lines_df,
        _build_envelope_steps() | steps,
        struct(_extract_single_value().alias("value")),
    )


def _with_parse_result(
    lines_df: DataFrame, steps: dict[str, Column], result: Column
) -> DataFrame:
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_df = lines_df
    for name, column in steps.items():
        parsed_df = parsed_df.withColumn(name, column)
    # The generator blocks predicate pushdown, which would parse each line a second time.
    return parsed_df.select(*lines_df.columns, inline(array(result)))


@cache
def _build_parsing_steps(schema: StructType) -> tuple[dict[str, Column], Column]:
    schema_with_sentinel = StructType(
        [*schema.fields, StructField("_mark", LongType())]
    )
    strict = col("_strict")
    steps = {
        **_build_envelope_steps(),
        "_strict": _parse_envelope(col("_enveloped"), schema_with_sentinel),
        "_typed": when(
            _is_envelope_valid(strict, itemgetter("_mark")), get(strict["values"], 1)
        ),
        **_build_variant_steps(isnull("_typed")),
        "_texts": _extract_single_value().try_cast(_to_lossless_type(schema)),
    }
    typed, fallback = col("_typed"), col("_texts")
    reason = when(
        typed.isNull() & fallback.isNull(),
        when(col("_is_json"), "not_object").otherwise("malformed"),
    )
    record = coalesce(
        typed.dropFields("_mark"), _cast_to_declared_type(fallback, schema)
    )
    return steps, struct(record.alias("record"), reason.alias("reason"))


def _build_envelope_steps() -> dict[str, Column]:
    """Wrap the line in an envelope, since the parser ignores anything after the first JSON value.

    Inside the envelope, trailing content either fails the parse or displaces one of the two
    sentinels. The sentinels hold the line's hash, which the line itself cannot contain.
    """
    sentinel = concat(lit('{"_mark":'), col("_mark").cast("string"), lit("}"))
    values = concat_ws(",", sentinel, "raw_text", sentinel)
    envelope = concat(lit('{"values":['), values, lit("]}"))
    return {"_mark": xxhash64("raw_text"), "_enveloped": envelope}


def _build_variant_steps(should_parse: Column) -> dict[str, Column]:
    envelope = col("_enveloped")
    sanitized = col("_plain")
    without_nan = when(
        envelope.contains("NaN"),
        regexp_replace(envelope, _UNQUOTED_NAN_PATTERN, "$1null"),
    ).otherwise(envelope)
    # Fields outside the schema are validated and skipped iteratively, so this works at any depth.
    syntax_check = _parse_envelope(
        sanitized, StructType().add("_mark", LongType()), maxNestingDepth=_UNLIMITED
    )
    is_too_deep = isnotnull("_whole._misfit") & syntax_check["_misfit"].isNull()
    truncated = _parse_envelope(_truncate_deep_nesting(sanitized), VariantType())
    get_sentinel = partial(try_variant_get, path="$._mark", targetType="bigint")
    return {
        "_plain": when(should_parse, without_nan),
        "_whole": _parse_envelope(sanitized, VariantType()),
        "_loose": when(is_too_deep, truncated).otherwise(col("_whole")),
        "_is_json": _is_envelope_valid(col("_loose"), get_sentinel),
    }


def _extract_single_value() -> Column:
    return when(col("_is_json"), get("_loose.values", 1))


def _parse_envelope(envelope: Column, element_type: DataType, **options: str) -> Column:
    envelope_schema = (
        StructType().add("values", ArrayType(element_type)).add("_misfit", StringType())
    )
    return from_json(envelope, envelope_schema, _PARSER_OPTIONS | options)


def _is_envelope_valid(
    parsed: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    first_matches, last_matches = (
        get_sentinel(get(parsed["values"], i)) == col("_mark") for i in (0, 2)
    )
    return (
        parsed["_misfit"].isNull()
        & (size(parsed["values"]) == 3)
        & first_matches
        & last_matches
    )


def _truncate_deep_nesting(text: Column) -> Column:
    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        is_within_limit = (
            least(acc["depth"], acc["depth"] + depth_delta) <= _MAX_NESTING_DEPTH
        )
        output = when(is_within_limit, concat(acc["kept"], token)).otherwise(
            acc["kept"]
        )
        return struct((acc["depth"] + depth_delta).alias("depth"), output.alias("kept"))

    tokens = regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("kept"))
    return aggregate(tokens, initial_state, consume_token)["kept"]


def _to_lossless_type(declared_type: DataType) -> DataType:
    """Return an intermediate type for ``declared_type`` that holds any value without loss."""
    match declared_type:
        case StructType():
            return StructType(
                [
                    StructField(f.name, _to_lossless_type(f.dataType))
                    for f in declared_type
                ]
            )
        case ArrayType() | VariantType():
            return VariantType()
        case _:
            return StringType()


def _cast_to_declared_type(value: Column, declared_type: DataType) -> Column:
    """Cast a value of type ``_to_lossless_type(declared_type)`` to ``declared_type``."""
    match declared_type:
        case StructType():
            fields = (
                _cast_to_declared_type(value[f.name], f.dataType).alias(f.name)
                for f in declared_type
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(elementType=element_type):
            elements = value.try_cast(ArrayType(_to_lossless_type(element_type)))
            # A non-empty value that is not an array becomes an array with one null element.
            has_content = ~value.try_cast("string").isin("", "{}")
            return coalesce(
                transform(
                    elements, lambda item: _cast_to_declared_type(item, element_type)
                ),
                when(has_content, array(lit(None).cast(element_type))),
            )
        case LongType():
            return parse_integer(value)
        case DoubleType():
            return when(
                value.isNotNull(), coalesce(parse_double(value), lit(float("nan")))
            )
        case BooleanType():
            return when(value.isin("true", "false"), value == "true")
        case _:
            return value
