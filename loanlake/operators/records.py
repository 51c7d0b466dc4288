"""Parse the lines of CSV files into typed records.

Columns are matched case-insensitively by the names in each file's header, so files may reorder,
add and omit columns freely. Every non-blank line after the header is a record. A leading
byte-order mark is stripped from the header.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loanlake.functions.csv_fields import (
    field_at,
    identifier,
    is_blank,
    parse_as,
    split_fields,
)
from loanlake.scale.joins import lookup_join
from loanlake.schema import EXTRA_COLUMNS_FIELD, RECORD_SCHEMA
from loanlake.sources.csv_files import BYTE_ORDER_MARK, CsvFiles

SOURCE_COLUMNS = ("file_name", "line_no")

# From narrowest to widest: each type accepts every value that the ones before it accept.
_INFERRED_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())


def split_records(csv: CsvFiles, *header_exprs: Column) -> DataFrame:
    """Return one row per record with its line, its ``fields`` and an ``is_ragged`` flag.

    Args:
        header_exprs: Additional columns, computed once per file from its lower-cased ``names``.
    """
    header_metadata = normalize_header_names(csv).select(
        "file_name", "header_no", F.size("names").alias("header_width"), *header_exprs
    )
    line = F.col("line_text")
    return (
        lookup_join(
            csv.lines.where(~is_blank(line)),
            csv.headers.narrowed_to(header_metadata),
            ["file_name"],
        )
        .where(F.col("line_no") > F.col("header_no"))
        # A generator, unlike a projection, keeps downstream filters from re-evaluating the split.
        .withColumn("fields", F.explode(F.array(split_fields(line))))
        .withColumn("is_ragged", F.size("fields") != F.col("header_width"))
    )


def normalize_header_names(csv: CsvFiles) -> DataFrame:
    """Return the headers with original (``written``) and lower-cased (``names``) column names."""
    line = F.regexp_replace("header_line", f"^{BYTE_ORDER_MARK}", "")
    # ASCII fast path: the first lower() call in a JVM spends seconds loading Unicode tables.
    ascii_lowercase_line = F.translate(
        line, string.ascii_uppercase, string.ascii_lowercase
    )
    lowercase_line = F.when(
        F.octet_length(line) == F.length(line), ascii_lowercase_line
    ).otherwise(F.lower(line))
    name_columns = {
        "written": split_fields(line),
        "names": split_fields(lowercase_line),
    }
    return csv.headers.frame.withColumns(name_columns)


def parse_text_records(
    csv: CsvFiles,
    columns: Sequence[str],
    keep: Sequence[str | Column] = SOURCE_COLUMNS,
    *header_exprs: Column,
) -> DataFrame:
    """Parse the named columns as strings. Missing columns and empty fields become null.

    Args:
        keep: Columns from :func:`split_records` to include before the parsed columns.
        header_exprs: Per-file header expressions that the ``keep`` columns depend on.
    """
    positions = (
        (F.array_position("names", name.lower()).cast("int") - 1).alias(
            f"place_{index}"
        )
        for index, name in enumerate(columns)
    )
    fields = (
        field_at("fields", f"place_{i}").alias(name) for i, name in enumerate(columns)
    )
    return split_records(csv, *positions, *header_exprs).select(*keep, *fields)


def standardize_types(df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Cast columns to their declared types. Unparseable values become null instead of failing.

    Missing schema columns are added as nulls, and columns outside the schema are left unchanged.
    """
    input_types = dict(df.dtypes)

    def cast_field(field: StructField) -> Column:
        if input_types.get(field.name) == "string":
            return parse_as(field.name, field.dataType)
        value = (
            F.col(identifier(field.name)) if field.name in input_types else F.lit(None)
        )
        return value.try_cast(field.dataType)

    return df.withColumns({field.name: cast_field(field) for field in schema})


def parse_typed_records(
    csv: CsvFiles,
    schema: StructType = RECORD_SCHEMA,
    keep: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """Parse every record into the declared schema, with its source file and line number."""
    return standardize_types(parse_text_records(csv, schema.names, keep), schema)


def parse_records_with_extras(
    csv: CsvFiles,
    schema: StructType = RECORD_SCHEMA,
    keep: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """Like :func:`parse_typed_records`, with all undeclared fields in the ``further_columns`` map.

    Keys are the column names as spelled in the source file. Each value holds the field's raw
    ``text`` and the ``type`` inferred for its column in that file. Empty fields are omitted.
    """
    declared_names = [name.lower() for name in schema.names]
    extra_names = F.array_except("names", F.lit(declared_names).cast("array<string>"))
    positions = F.transform(
        extra_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    headers_with_extras = normalize_header_names(csv).where(F.size(extra_names) > 0)
    if headers_with_extras.isEmpty():
        empty_map = F.create_map().cast(EXTRA_COLUMNS_FIELD.dataType)
        return parse_typed_records(csv, schema, keep).withColumn(
            EXTRA_COLUMNS_FIELD.name, empty_map
        )

    column_profiles = _profile_column_types(
        CsvFiles(csv.lines, csv.headers.narrowed_to(headers_with_extras)), positions
    )
    column_specs = F.sort_array(
        F.collect_list(F.struct("place", "column_name", _inferred_type_name()))
    )
    extras_by_file = column_profiles.groupBy("file_name").agg(
        column_specs.alias("further")
    )
    enriched_csv = csv.with_headers(
        csv.headers.frame.join(extras_by_file, "file_name", "left")
    )
    extras_map = F.expr("""map_from_entries(filter(
               transform(coalesce(further, array()), c -> struct(
                   c.column_name,
                   struct(c.inferred_type AS type, get(fields, c.place) AS text) AS value)),
               entry -> entry.value.text <> ''))""").alias(EXTRA_COLUMNS_FIELD.name)
    text_records = parse_text_records(
        enriched_csv, schema.names, [*keep, extras_map], F.col("further")
    )
    output_columns = map(identifier, (*keep, *schema.names, EXTRA_COLUMNS_FIELD.name))
    return standardize_types(text_records, schema).select(*output_columns)


def explode_extra_columns(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per record and extra column, with the value in the matching typed column."""
    entries = F.explode(EXTRA_COLUMNS_FIELD.name).alias("column_name", "value")
    column_type = F.col("type")
    return (
        records.select(*keep, entries)
        .select(*keep, "column_name", "value.*")
        .select(
            *keep,
            "column_name",
            column_type.alias("column_type"),
            F.when(
                column_type.isin("int", "bigint"), parse_as("text", LongType())
            ).alias("integer_value"),
            F.when(column_type == "double", parse_as("text", DoubleType())).alias(
                "double_value"
            ),
            F.when(column_type == "string", F.col("text")).alias("text_value"),
        )
    )


def infer_columns(csv: CsvFiles) -> DataFrame:
    """Return the name, null count and narrowest compatible type of each column in each file."""
    return _profile_column_types(csv).select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        _inferred_type_name(),
        F.zeroifnull("null_count").alias("null_count"),
    )


def infer_schema(csv: CsvFiles) -> StructType:
    """Infer a merged schema that fits all named columns, using each name's first-seen spelling."""
    columns = (
        _profile_column_types(csv)
        .where(~is_blank(F.col("column_name")))
        .groupBy(F.lower("column_name"))
        .agg(
            F.min(F.struct("file_name", "place", "column_name")).alias("first_seen"),
            F.coalesce(F.max("type_index"), F.lit(len(_INFERRED_TYPES) - 1)).alias(
                "type_index"
            ),
        )
        .orderBy("first_seen")
        .select("first_seen.column_name", "type_index")
    )
    return StructType(
        [
            StructField(name, _INFERRED_TYPES[type_index])
            for name, type_index in columns.collect()
        ]
    )


def _inferred_type_name() -> Column:
    type_names = F.lit([data_type.simpleString() for data_type in _INFERRED_TYPES])
    return F.coalesce(F.get(type_names, F.col("type_index")), F.lit("string")).alias(
        "inferred_type"
    )


def _profile_column_types(csv: CsvFiles, positions: Column | None = None) -> DataFrame:
    """Compute the null count and ``_INFERRED_TYPES`` index of each column in each file.

    Args:
        positions: Field positions to profile, computed from a file's ``names``. Defaults to all.
    """
    if positions is None:
        positions = F.sequence(F.lit(0), F.size("names") - 1)
    value = F.col("value")
    long_value = parse_as("value", LongType())
    # Use a range check because overflowing casts are slow, and entire id columns would overflow.
    type_checks = (
        long_value.between(-(2**31), 2**31 - 1),
        long_value.isNotNull(),
        parse_as("value", DoubleType()).isNotNull(),
        value.isNotNull(),
    )
    type_index = F.coalesce(
        *(F.when(check, index) for index, check in enumerate(type_checks))
    )
    column_stats = (
        split_records(csv, positions.alias("places"))
        .withColumn("place", F.explode("places"))
        .withColumn("value", field_at("fields", "place"))
        .groupBy("file_name", "place")
        .agg(
            F.max(type_index).alias("type_index"),
            F.count_if(value.isNull()).alias("null_count"),
        )
    )
    header_columns = (
        normalize_header_names(csv)
        .withColumn("place", F.explode(positions))
        .select("file_name", "place", F.get("written", "place").alias("column_name"))
    )
    return header_columns.join(column_stats, ["file_name", "place"], "left")
