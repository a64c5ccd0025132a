"""Parsers for raw CSV and JSON text that retain and flag malformed records.

Each parser takes a DataFrame with a ``text`` column and passes the other columns through as
lineage. The output has the schema's fields plus ``malformed_reason`` and ``raw_text``, which are
both null for valid records. All functions also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    explode_outer,
    forall,
    from_csv,
    from_json,
    get,
    inline,
    lit,
    map_filter,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    to_json,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from hirelake.functions.columns import column, prevent_filter_pushdown
from hirelake.schemas import text_fields

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "raw_text",
    "escape": '"',
    # A line with more fields than this fails the job instead of being flagged as malformed.
    "maxColumns": "1000000",
}

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_ENVELOPE = "values array<array<map<string,string>>>, corrupt string"


def _get_lineage_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "text"]


def drop_blank_lines(df: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return df.filter(col("text").rlike(r"\S"))


def split_lines(df: DataFrame) -> DataFrame:
    """Explode file contents into non-blank lines with a 1-based ``line_no``."""
    lines = split(replace("text", lit("\r\n"), lit("\n")), "\n")
    lines_df = df.select(
        *_get_lineage_columns(df), posexplode(lines).alias("line_no", "text")
    )
    return drop_blank_lines(lines_df.withColumn("line_no", col("line_no") + 1))


def with_raw_text(schema: StructType) -> StructType:
    """Return the schema with the corrupt record column that ``CSV_OPTIONS`` requires."""
    return StructType([*schema, *text_fields("raw_text")])


def parse_csv(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV by position, null-filling missing fields, dropping extras and flagging both."""
    parsed = from_csv("text", with_raw_text(schema).toDDL(), CSV_OPTIONS)
    return unpack_csv_records(df, parsed, schema, _get_lineage_columns(df))


def unpack_csv_records(
    df: DataFrame, parsed: Column, schema: StructType, lineage_cols: list[str]
) -> DataFrame:
    """Flatten a struct from Spark's CSV parser into columns and add ``malformed_reason``."""
    unquoted = regexp_replace("raw_text", '"[^"]*"', "")
    too_few_fields = regexp_count(unquoted, lit(",")) < len(schema) - 1
    reason = when(too_few_fields, "too_few_fields").when(
        ~too_few_fields, "too_many_fields"
    )
    # The generator ensures each line is parsed once and in full, regardless of column pruning.
    return df.select(*lineage_cols, inline(array(parsed))).select(
        *map(column, schema.names),
        *lineage_cols,
        reason.alias("malformed_reason"),
        "raw_text",
    )


def parse_json_objects(df: DataFrame, whole_file: bool) -> DataFrame:
    """Return one row per JSON ``object``, parsed as a string-to-string map.

    Each ``text`` must be an array of objects if ``whole_file`` is set, otherwise a single object.
    Any other input yields one row with a null ``object`` and the input in ``raw_text``.
    """
    raw_text = when(col("objects").isNull(), col("text")).alias("raw_text")
    return (
        _with_validated_objects(df, whole_file)
        .select(*_get_lineage_columns(df), "objects", raw_text)
        .select(
            *_get_lineage_columns(df),
            explode_outer("objects").alias("object"),
            "raw_text",
        )
        .filter(col("object").isNotNull() | col("raw_text").isNotNull())
    )


def _with_validated_objects(df: DataFrame, whole_file: bool) -> DataFrame:
    """Add an ``objects`` column parsed from ``text``, set to null for malformed input."""
    # Spark ignores anything after the first JSON value. To detect trailing content, parse the text
    # as an array element between two sentinels. The sentinel is a hash of the text, so the text
    # cannot contain it: the sentinels come first and third only if the text is exactly one value.
    sentinel = xxhash64("text").cast("string")
    sentinel_json = concat(lit('[{"seal":"'), sentinel, lit('"}]'))
    prefix, suffix = map(lit, (",", ",") if whole_file else (",[", "],"))
    wrapped = concat(
        lit('{"values":['),
        sentinel_json,
        prefix,
        "text",
        suffix,
        sentinel_json,
        lit("]}"),
    )
    first, objects, third = (
        get(col("envelope")["values"], index) for index in range(3)
    )
    sentinels_match = (get(first, 0)["seal"] == sentinel) & (
        get(third, 0)["seal"] == sentinel
    )
    if whole_file:
        has_valid_shape = forall(objects, lambda obj: obj.isNotNull())
    else:
        has_valid_shape = (array_size(objects) == 1) & get(objects, 0).isNotNull()
    is_valid = (
        sentinels_match & col("envelope")["corrupt"].isNull() & has_valid_shape
    ).eqNullSafe(True)
    parsed_df = df.withColumn(
        "envelope", from_json(wrapped, _JSON_ENVELOPE, _JSON_OPTIONS)
    )
    return parsed_df.withColumn("objects", when(is_valid, objects)).drop("envelope")


def extract_json_object_texts(df: DataFrame, whole_file: bool) -> DataFrame:
    """Return each valid JSON object as single-line ``text`` for schema inference."""
    is_valid = prevent_filter_pushdown(col("objects").isNotNull())
    valid_df = (
        _with_validated_objects(df, whole_file)
        .withColumn("is_sound", is_valid)
        .filter("is_sound")
    )
    if whole_file:
        valid_df = valid_df.withColumn(
            "text", explode(from_json("text", "array<string>"))
        )
    # JSON allows line breaks only between tokens, so replacing them with spaces is safe.
    return valid_df.select(
        *_get_lineage_columns(df), translate("text", "\r\n", "  ").alias("text")
    )


def parse_json(df: DataFrame, schema: StructType, whole_file: bool) -> DataFrame:
    """Parse JSON fields by key. A type mismatch never marks a record or file as malformed.

    Keys not in the schema are kept in ``undeclared``, as a JSON object with string values.
    """
    reason = when(
        col("object").isNull(), "bad_json_file" if whole_file else "bad_json_line"
    )
    undeclared_fields = map_filter("object", lambda key, _: ~key.isin(schema.names))
    return parse_json_objects(df, whole_file).select(
        *map(_extract_json_field, schema),
        when(size(undeclared_fields) > 0, to_json(undeclared_fields)).alias(
            "undeclared"
        ),
        *_get_lineage_columns(df),
        reason.alias("malformed_reason"),
        "raw_text",
    )


def _extract_json_field(field: StructField) -> Column:
    raw_value = col("object")[field.name]
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return from_json(raw_value, field.dataType).alias(field.name)
    return raw_value.try_cast(field.dataType).alias(field.name)
