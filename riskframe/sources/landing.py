"""Load a landing folder of untrusted CSV files into typed tables.

The input is a table of lines: ``file_name``, ``line_id``, which increases within a file, and
``line_text``. Spark's CSV reader repairs stray quotes silently, so fields are parsed here with a
strict regex, and malformed lines are rejected rather than repaired. Multiline records are not
supported.

The lines are scanned twice, regardless of the file count: once for the headers, and once to be parsed
and staged, partitioned by file. One aggregation over the staged values then infers every column's type.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sqltext import assign, literal, named_columns
from riskframe.runtime import broadcast_if_small, map_concurrently, run_concurrently
from riskframe.sources.scratch import Scratch
from riskframe.sources.tables import TableFolder

CSV_SUFFIX = ".csv"

# Matches one field and its trailing comma. Possessive quantifiers keep matching linear on very long fields.
_CSV_FIELD_PATTERN = literal(r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),')
_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]++\z")
_DECIMAL_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_BOOLEAN_PATTERN = literal(r"\A(?i:y|n|true|false)\z")

# Bit flags for the non-string types that can be inferred, narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


@dataclass(frozen=True)
class LandedFile:
    """Metadata for one CSV file. ``fit`` maps each non-empty column's position to its compatible ``_TYPE_BITS``."""

    file_name: str
    header: str
    file_number: int
    fit: dict[int, int] | None

    @property
    def table_name(self) -> str:
        return self.file_name.removesuffix(CSV_SUFFIX)

    @property
    def columns(self) -> list[str]:
        return next(csv.reader([self.header.removeprefix("\N{BYTE ORDER MARK}")]))


@dataclass(frozen=True)
class LoadResult:
    """The typed tables and rejected lines written by a load."""

    tables: dict[str, DataFrame]
    rejected: DataFrame


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, its field count as ``width``, and a ``file_number``."""
    headers = lines.groupBy("file_name").agg(
        *named_columns(header="min_by(line_text, line_id)")
    )
    width_expr = """size(split(regexp_replace(header, '"[^"]*"', ''), ','))"""
    return broadcast_if_small(
        assign(headers, width=width_expr, file_number="monotonically_increasing_id()"),
        10_000,
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse well-formed data lines into ``values`` and return malformed lines in ``rejected``."""
    strict_split_expr = (
        f"regexp_extract_all(concat(line_text, ','), {_CSV_FIELD_PATTERN}, 1)"
    )
    split_df = assign(
        lines.join(headers, "file_name").filter("line_text NOT IN ('', header)"),
        fields=f"""if(contains(line_text, '"'), {strict_split_expr}, split(line_text, ','))""",
    )
    return assign(
        split_df,
        well_formed="size(fields) = width AND concat_ws(',', fields) = line_text",
    ).selectExpr(
        f"if(well_formed, transform(fields, field -> {_unquote_expr('field')}), NULL) AS values",
        "if(well_formed, NULL, struct(file_name, line_id, line_text)) AS rejected",
        "file_number",
    )


def _unquote_expr(field: str) -> str:
    unescaped_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN {unescaped_expr} ELSE {field} END"""


def _compatible_types_expr(text: str) -> str:
    """Build SQL for the ``_TYPE_BITS`` mask of a string's compatible types, skipping casts that cannot succeed."""
    bigint, double, boolean = _TYPE_BITS.values()
    return f"""CASE WHEN {text} IS NULL THEN NULL
        WHEN if({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS bigint), NULL) IS NOT NULL THEN {bigint | double}
        WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN if(abs(double({text})) < double('inf'), {double}, 0)
        WHEN {text} RLIKE {_BOOLEAN_PATTERN} THEN {boolean} ELSE 0 END"""


def _infer_file_schemas(headers: DataFrame, records: DataFrame) -> list[LandedFile]:
    """For each file, infer the types that are compatible with all values in each column."""
    type_masks = (
        records.selectExpr("file_number", "posexplode(values) AS (position, value)")
        .groupBy("file_number", "position")
        .agg(*named_columns(bits=f"bit_and({_compatible_types_expr('value')})"))
        .filter("bits IS NOT NULL")
        .groupBy("file_number")
        .agg(
            *named_columns(fit="map_from_entries(collect_list(struct(position, bits)))")
        )
    )
    file_schemas = headers.drop("width").join(type_masks, "file_number", "left")
    return [LandedFile(**row.asDict()) for row in file_schemas.collect()]


def _cast_records(records: DataFrame, file: LandedFile) -> DataFrame:
    """Select a file's valid records and cast each column to the narrowest type that fits all its values."""

    def cast_expr(position: int) -> str:
        type_mask = (file.fit or {}).get(position, 0)
        data_type = next(
            (data_type for data_type, bit in _TYPE_BITS.items() if bit & type_mask),
            "string",
        )
        return f"CAST(values[{position}] AS {data_type})"

    valid_df = records.filter(
        f"file_number = {file.file_number}L AND values IS NOT NULL"
    )
    return valid_df.select(
        *named_columns(
            **{name: cast_expr(position) for position, name in enumerate(file.columns)}
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in ``folder`` as a table of lines. Large files are read in parallel."""
    return spark.read.text(folder, pathGlobFilter=f"*{CSV_SUFFIX}").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS line_id",
        "value AS line_text",
    )


def load_lines(lines: DataFrame, destination: TableFolder) -> LoadResult:
    """Overwrite one typed table per file whose name ends in ``.csv``; write malformed lines under ``rejected``."""
    spark = lines.sparkSession
    lines = lines.filter(f"endswith(file_name, {literal(CSV_SUFFIX)})")
    headers = _extract_headers(lines)
    with Scratch(spark) as scratch:
        parsed_df = _parse_records(lines, headers)
        staging_path = scratch.new_path()
        parsed_df.write.parquet(staging_path, partitionBy="file_number")
        records = spark.read.schema(parsed_df.schema).parquet(staging_path)
        malformed_df = records.filter("rejected IS NOT NULL").select("rejected.*")

        def load_file(file: LandedFile) -> tuple[str, DataFrame]:
            return file.table_name, destination.write(
                file.table_name, _cast_records(records, file)
            )

        tables, rejected = run_concurrently(
            spark,
            lambda: dict(
                map_concurrently(
                    spark, load_file, _infer_file_schemas(headers, records)
                )
            ),
            lambda: TableFolder(spark, destination.subfolder("rejected")).write(
                "lines", malformed_df
            ),
        )
    return LoadResult(tables, rejected)
