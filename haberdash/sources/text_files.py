"""Lossless CSV and JSON Lines serialization.

CSV follows the database convention: quotes are escaped by doubling, null is an unquoted empty field
and the empty string is a quoted one. Structs and arrays are serialized as JSON, except that
"database-style" dumps write string arrays as literals like {"a, b",NULL,c} and booleans as t or f.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    date_format,
    format_string,
    get,
    inline,
    is_valid_utf8,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from haberdash.functions import json_values as js
from haberdash.functions.values import compute_once, first_match
from haberdash.sources.csv_records import quote_count, read_records
from haberdash.sources.shop import Output

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_JSON_OPTIONS = {"timestampFormat": TIME_FORMAT, "ignoreNullFields": "false"}
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Keep files small because Spark's built-in reader cannot split multiline CSV files.
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "",
    "emptyValue": '""',
    "maxRecordsPerFile": "500000",
}
# The reader substitutes `nullValue` for unquoted empty fields and then maps it to null. Use a
# sentinel because the default, the empty string, would also turn quoted empty fields into nulls.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": "\ufdd0null\ufdd0",
    "emptyValue": "",
}

# Match a field with its trailing comma, and a quoted section within a field, respectively.
_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
# Match an array literal element: quoted with backslash escapes, or unquoted up to the next comma.
_ARRAY_ELEMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^,]+'


def as_json_lines(rows: DataFrame) -> Output:
    return Output(rows, "json", options=_JSON_OPTIONS)


def as_csv(rows: DataFrame, database_style: bool = False) -> Output:
    serialized_cols = [
        _serialize_field(col(column.name), column.dataType, database_style).alias(
            column.name
        )
        for column in rows.schema
    ]
    return Output(
        rows.select(serialized_cols),
        "csv",
        options=_CSV_WRITE_OPTIONS,
        read_options=_CSV_READ_OPTIONS,
    )


def export_csv(rows: DataFrame, path: str, database_style: bool = False) -> None:
    """Write `rows` to a new directory of CSV files with headers."""
    output = as_csv(rows, database_style)
    output.rows.write.options(**output.options).csv(path)


def import_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    database_style: bool = False,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read CSV files of any size whose headers match `schema`, failing on malformed records."""
    records_df = read_records(spark, [path], range_bytes)
    validate_headers(records_df, lambda _: schema)
    error_message = format_string(
        "%s in record %d of %s", "problem", "record_no", "file"
    )
    row = when(col("problem").isNull(), col("row")).otherwise(
        raise_error(error_message)
    )
    return parse_records(records_df, schema, database_style).select(inline(array(row)))


def validate_headers(
    records_df: DataFrame, get_schema: Callable[[str], StructType | str]
) -> None:
    """Raise ValueError if any file's header does not match the column names in its schema."""
    headers_df = records_df.filter(col("record_no") == 0).select(
        "file", _split_fields()
    )
    for file, names in headers_df.collect():
        if names != (expected := _as_struct(get_schema(file)).names):
            raise ValueError(f"{file} has the columns {names} instead of {expected}")


def parse_records(
    records_df: DataFrame, schema: StructType | str, database_style: bool
) -> DataFrame:
    """Parse non-header records into a typed `row` struct and a `problem` code (null if valid).

    `problem` is 'bad_shape' for an incorrect field count or an unclosed quote, and 'bad_value' for
    a field that cannot be cast to its type or is not valid UTF-8.
    """
    struct_type = _as_struct(schema)
    fields = col("fields")
    record = col("record")
    raw_values = {
        column.name: get(fields, index) for index, column in enumerate(struct_type)
    }
    row = struct(
        [
            _parse_field(raw_values[c.name], c.dataType, database_style).alias(c.name)
            for c in struct_type
        ]
    )
    has_unclosed_quote = quote_count(record) % 2 == 1
    cast_failures = array(
        [
            raw_values[name].isNotNull() & col("row")[name].isNull()
            for name in raw_values
        ]
    )
    error_code = first_match(
        ((size(fields) != len(struct_type)) | has_unclosed_quote, "bad_shape"),
        (array_contains(cast_failures, True) | ~is_valid_utf8(record), "bad_value"),
    )
    return (
        records_df.filter(col("record_no") > 0)
        .withColumn("fields", compute_once(_split_fields()))
        .withColumn("row", compute_once(row))
        .withColumn("problem", error_code)
        .drop("fields")
    )


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _split_fields() -> Column:
    """Split the `record` column into unquoted fields, ignoring a trailing carriage return."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
        )
        return first_match((field.contains('"'), unescaped), (field != "", field))

    record = col("record")
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1),
        unquote_field,
    )


def _is_string_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    )


def _serialize_field(
    value: Column, data_type: DataType, database_style: bool
) -> Column:
    if database_style and isinstance(data_type, BooleanType):
        return when(value, "t").when(~value, "f")
    if database_style and _is_string_array(data_type):
        return concat(lit("{"), array_join(transform(value, _quote), ","), lit("}"))
    if isinstance(data_type, ArrayType | MapType | StructType):
        return to_json(value, _JSON_OPTIONS)
    if isinstance(data_type, TimestampType):
        return date_format(value, TIME_FORMAT)
    return value


def _parse_field(text: Column, data_type: DataType, database_style: bool) -> Column:
    """Parse a field as `data_type`, returning null if it cannot be cast."""
    if database_style and _is_string_array(data_type):
        inner_text = text.substr(lit(2), length(text) - 2)
        elements = transform(
            regexp_extract_all(inner_text, lit(_ARRAY_ELEMENT_PATTERN), 0), _unquote
        )
        return when(text.startswith("{") & text.endswith("}"), elements)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return js.parse(text).try_cast(data_type)
    if isinstance(data_type, TimestampType):
        text_with_tz = when(
            text.rlike(r"[ T][0-9:.]+\z"), concat(text, lit("Z"))
        ).otherwise(text)
        return text_with_tz.try_cast(data_type)
    return text.try_cast(data_type)


def _quote(element: Column) -> Column:
    escaped = regexp_replace(element, r'(["\\])', r"\\$1")
    needs_quotes = element.rlike(r'[{}",\\\s]|\A(?i:null)?\z')
    quoted = concat(lit('"'), escaped, lit('"'))
    return coalesce(when(needs_quotes, quoted), element, lit("NULL"))


def _unquote(element: Column) -> Column:
    inner_text = element.substr(lit(2), length(element) - 2)
    unescaped = regexp_replace(inner_text, r"(?s)\\(.)", "$1")
    return when(element.startswith('"'), unescaped).when(element != "NULL", element)
