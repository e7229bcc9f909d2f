"""Parsing and validation of raw click CSV files with varying columns and malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, size, split, struct, transform, when
from pyspark.sql.types import StructType

from clickloom.functions.keys import all_not_null
from clickloom.functions.parsing import strip, parse_utc_timestamp, parse_unsigned_int
from clickloom.operators.lookups import left_join_lookup
from clickloom.sources.tables import CLICK_FIELDS, CODES, LABEL, SCHEMAS

CLICK_COLUMNS = ("click_id", *CLICK_FIELDS)
LOG_COLUMNS = (*CLICK_FIELDS, LABEL)
SOURCE_LINE = ("file_name", "line_no")

# IP addresses are unsigned 32-bit integers; category codes are unsigned 16-bit integers.
MAXIMA = {"click_id": None, "ip": 2**32 - 1, LABEL: 1} | dict.fromkeys(CODES, 2**16 - 1)
NON_NULLABLE_COLUMNS = ("click_id", LABEL)


def parse_click_lines(
    lines: DataFrame, columns: Sequence[str] = CLICK_COLUMNS
) -> DataFrame:
    """Parse each non-blank data line into a ``status`` and, if it is 'ok', typed click columns.

    Line 0 of each file is its header. The error statuses, in order of precedence, are 'bad_header',
    'bad_width', 'bad_number' and 'bad_time'. Redelivered lines are deduplicated.
    """
    data_lines = lines.filter((col("line_no") != 0) & (strip(col("line")) != ""))
    joined_df = left_join_lookup(
        data_lines.distinct(),
        _parse_headers(lines, columns),
        ["file_name"],
        keys_like=data_lines,
    )
    tokenized_df = joined_df.withColumn("fields", split("line", ","))
    raw_fields_df = tokenized_df.withColumns(
        {f"{name}_text": strip(get("fields", f"{name}_at")) for name in columns}
    )
    numeric_columns = [name for name in columns if name in MAXIMA]
    parsed_df = raw_fields_df.withColumns(
        {
            name: parse_unsigned_int(col(f"{name}_text"), MAXIMA[name])
            for name in numeric_columns
        }
        | {"click_time": parse_utc_timestamp(col("click_time_text"))}
    )
    has_invalid_number = " OR ".join(
        f"({name} IS NULL AND ({name in NON_NULLABLE_COLUMNS} OR {name}_text != ''))"
        for name in numeric_columns
    )
    status = (
        when(col("width").isNull(), "bad_header")
        .when(size("fields") != col("width"), "bad_width")
        .when(expr(has_invalid_number), "bad_number")
        .when(col("click_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    typed_columns = [
        when(col("status") == "ok", col(field.name).cast(field.dataType)).alias(
            field.name
        )
        for field in StructType.fromDDL(SCHEMAS["train_clicks"])
        if field.name in columns
    ]
    validated_df = parsed_df.withColumn("status", status)
    return validated_df.select("file_name", "line_no", "line", "status", *typed_columns)


def get_latest_versions(parsed_df: DataFrame) -> DataFrame:
    """Return the latest accepted record for each click_id, by (file_name, line_no)."""
    latest_record = F.max(struct(*SOURCE_LINE, *CLICK_FIELDS)).alias("click")
    accepted_df = parsed_df.filter(col("status") == "ok")
    return (
        accepted_df.groupBy("click_id").agg(latest_record).select("click_id", "click.*")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return parsed_df.filter(col("status") != "ok").select(
        "file_name", "line_no", "status", "line"
    )


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the field count and click column indices for each file with a valid header."""
    header_names = transform(split("line", ","), strip).alias("names")
    headers = lines.filter(col("line_no") == 0).select("file_name", header_names)
    column_indices = {
        f"{name}_at": expr(f"int(nullif(array_position(names, '{name}'), 0)) - 1")
        for name in columns
    }
    layouts = headers.withColumns({"width": size("names"), **column_indices}).drop(
        "names"
    )
    return layouts.filter(all_not_null(column_indices)).distinct()
