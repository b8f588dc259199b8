"""Decode text lines, CSV records and topic messages into typed rows, and encode rows as CSV.

The decoders never drop a row. They add an ``error`` column, which is null for valid rows and otherwise
holds an error code, and set the typed columns of invalid rows to null. With ``strict``, evaluating any
decoded column of an invalid row fails the job instead.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from gaugeline.functions.literals import format_value, parse_value
from gaugeline.storage.tables import Schema, as_struct

ERROR = "error"
LINE_ERRORS = TOO_FEW_FIELDS, BAD_TIMESTAMP, BAD_TEMPERATURE = (
    "too_few_fields",
    "bad_timestamp",
    "bad_temperature",
)
LARGE_FILE_BYTES = 2**20
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A CSV field is either fully double-quoted with inner quotes doubled, or has no comma and no leading quote.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def filter_valid_rows(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.col(ERROR).isNull()).drop(ERROR)


def filter_invalid_rows(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.col(ERROR).isNotNull())


def split_lines(
    files_df: DataFrame, body_col: str = "body", keep_empty: bool = False
) -> DataFrame:
    """Explode each file's text into one row per ``line``, with a 1-based ``line_no``.

    Lines end in LF or CRLF, and the final terminator is optional. An empty file yields no rows, or one row
    of nulls with ``keep_empty``. Only the lines of large files are repartitioned across tasks.
    """
    text, line = F.col(body_col), F.col("line")
    trimmed_text = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).when(
        text != "", text
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    is_large = F.octet_length(text) > LARGE_FILE_BYTES
    small_df, large_df = (
        subset_df.select(
            "*", explode(F.split(trimmed_text, "\n")).alias("line_no", "line")
        ).drop(body_col)
        for subset_df in (files_df.where(~is_large), files_df.where(is_large))
    )
    lines_df = small_df.union(large_df.repartition("line_no"))
    return lines_df.withColumns(
        {
            "line_no": F.col("line_no").cast("bigint") + 1,
            "line": F.when(
                line.endswith("\r"), F.left(line, F.length(line) - 1)
            ).otherwise(line),
        }
    )


def parse_lines(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Decode ``line`` as ``id,ts,temperature``. Quotes are treated literally, and extra fields are ignored."""
    fields = F.col("_fields")
    numeric_cols = {
        "ts": parse_value(F.get(fields, 1), LongType()),
        "temperature": parse_value(F.get(fields, 2), DoubleType()),
    }
    parsed_df = _evaluate_once(
        lines_df.withColumn("_fields", F.split("line", ",", 4)),
        {"id": fields[0], "_width": F.size(fields), **numeric_cols},
    )
    error = (
        F.when(F.col("_width") < 3, TOO_FEW_FIELDS)
        .when(F.col("ts").isNull(), BAD_TIMESTAMP)
        .when(F.col("temperature").isNull(), BAD_TEMPERATURE)
    )
    return _handle_decode_errors(
        parsed_df,
        lines_df.columns,
        ["id", *numeric_cols],
        error,
        F.col("line") if strict else None,
    )


def decode_csv(lines_df: DataFrame, schema: Schema, strict: bool = False) -> DataFrame:
    """Decode ``line`` as one CSV record with exactly the fields in ``schema``. Empty fields become null."""
    parsed_df = _parse_csv_fields(lines_df, F.col("line"), schema)
    error = F.when(~F.col("_well_formed"), "bad_record")
    return _handle_decode_errors(
        parsed_df,
        lines_df.columns,
        as_struct(schema).names,
        error,
        F.col("line") if strict else None,
    )


def decode_messages(
    messages_df: DataFrame, schema: Schema, strict: bool = False
) -> DataFrame:
    """Decode the binary ``payload`` as one CSV record in UTF-8, like ``decode_csv``."""
    payload = F.col("payload")
    text = payload.cast("string")
    parsed_df = _parse_csv_fields(messages_df, F.try_validate_utf8(text), schema)
    error = (
        F.when(F.col("_well_formed"), None)
        .when(payload.isNull(), "no_payload")
        .when(~F.is_valid_utf8(text), "bad_encoding")
        .otherwise("bad_record")
    )
    position = F.format_string("partition %d, offset %d", "partition_no", "offset_no")
    return _handle_decode_errors(
        parsed_df,
        messages_df.columns,
        as_struct(schema).names,
        error,
        position if strict else None,
    )


def encode_csv_record(schema: Schema, quote_byte_order_mark: bool = False) -> Column:
    """Encode the columns in ``schema`` as one CSV record. Nulls become empty fields; strings are quoted as needed."""

    def encode_field(name: str, data_type: DataType) -> Column:
        text = format_value(F.col(name), data_type)
        if isinstance(data_type, StringType):
            needs_quotes = reduce(or_, map(text.contains, ',"\r\n'), text == "")
            if quote_byte_order_mark:
                needs_quotes |= text.startswith(BYTE_ORDER_MARK)
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = F.when(needs_quotes, quoted).otherwise(text)
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(
        ",", *(encode_field(field.name, field.dataType) for field in as_struct(schema))
    )


def _parse_csv_fields(df: DataFrame, text: Column, schema: Schema) -> DataFrame:
    """Parse ``text`` into typed columns and add a ``_well_formed`` flag.

    Spark's CSV parser tolerates malformed quotes and numbers, so it cannot be used to validate records.
    """
    schema = as_struct(schema)
    split_expr = F.when(text.contains('"'), _split_quoted(text)).otherwise(
        F.split(text, ",", len(schema) + 1)
    )
    fields = F.col("_fields")
    is_well_formed = F.size(fields) == len(schema)
    values = {}
    for index, field in enumerate(schema):
        raw_value = F.get(fields, index)
        values[field.name] = F.when(
            raw_value != "", parse_value(raw_value, field.dataType)
        )
        is_well_formed &= (raw_value == "") | F.col(field.name).isNotNull()
    parsed_df = _evaluate_once(_evaluate_once(df, {"_fields": split_expr}), values)
    return parsed_df.withColumn(
        "_well_formed", F.coalesce(is_well_formed, F.lit(False))
    )


def _split_quoted(text: Column) -> Column:
    """Split a CSV record containing quotes into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(text, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({CSV_FIELD_PATTERN}),"), 1)
    return F.when(
        terminated.rlike(rf"\A(?:(?:{CSV_FIELD_PATTERN}),)++\z"),
        F.transform(fields, unquote),
    )


def _evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive ``columns`` through a generator so that predicate pushdown does not duplicate their expressions."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _handle_decode_errors(
    parsed_df: DataFrame,
    passthrough_cols: list[str],
    decoded_cols: list[str],
    error: Column,
    strict_context: Column | None,
) -> DataFrame:
    """Set ``decoded_cols`` to null in invalid rows or, given ``strict_context``, make them raise an error that includes it."""
    is_valid = F.isnull(ERROR)
    on_error, error_code = F.lit(None), F.col(ERROR)
    if strict_context is not None:
        on_error = F.raise_error(
            F.format_string("bad input (%s): %s", ERROR, strict_context)
        )
        error_code = F.when(~is_valid, on_error).cast("string")
    values = [
        F.when(is_valid, F.col(name)).otherwise(on_error).alias(name)
        for name in decoded_cols
    ]
    return parsed_df.withColumn(ERROR, error).select(
        *passthrough_cols, *values, error_code.alias(ERROR)
    )
