"""Locate and load input tables from Parquet or raw text files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.ordering import with_rank
from scoreloom.runtime import checkpoint, log, path_exists, apply_sql_defaults
from scoreloom.sources import schemas
from scoreloom.sources.delimited import CsvLayout
from scoreloom.sources.inference import FILE_ORDER, INFERRED_LAYOUT, parse_table
from scoreloom.sources.lines import read_lines, rejected
from scoreloom.sources.matrices import pair_matrix_lines, parse_matrix_lines
from scoreloom.sources.output import Output


@dataclass(frozen=True)
class Audited:
    """A data source that writes unparseable lines to ``output`` and tracks them by table in ``rejected``."""

    tables: str | Mapping[str, str]
    output: Output
    rejected: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, data: DataSource, output: Output) -> Audited:
        """Wrap ``data`` in an :class:`Audited`, unless it already is one."""
        return data if isinstance(data, Audited) else cls(data, output)

    def keep(self, table: str, rejected_df: DataFrame) -> None:
        """Write a table's rejected lines to ``rejected/<table>`` and their counts by reason to ``rejections/<table>``."""
        self.rejected[table] = self.output.table(f"rejected/{table}", rejected_df)
        reason_counts = dict(
            sorted(self.rejected[table].groupBy("reason").count().collect())
        )
        self.output.summary(
            f"rejections/{table}",
            lines=sum(reason_counts.values()),
            reasons=reason_counts,
        )
        if reason_counts:
            log.warning(
                "Lines of %s were rejected: %s. See %s.",
                table,
                reason_counts,
                self.output.path("rejected"),
            )


# A directory containing the tables by name, or a mapping from table name to path.
DataSource = str | Mapping[str, str] | Audited


def loan_layout(column_types: Mapping[str, str]) -> CsvLayout:
    """Build the CSV layout for loan files, which use CamelCase headers and ``ID`` for the key column."""
    return CsvLayout(
        column_types,
        headings={name: name.title().replace("_", "") for name in column_types}
        | {"loan_id": "ID"},
    )


HEALTH_LAYOUT = CsvLayout(schemas.HEALTH_TYPES)
MUSHROOM_LAYOUT = CsvLayout(
    dict.fromkeys(("edibility", *schemas.MUSHROOM_FEATURES), "string"), has_header=False
)

# Key column and CSV layout of each known table. Other tables use schema inference.
_CSV_TABLES = {
    "loan_applications": ("loan_id", loan_layout(schemas.APPLICATION_TYPES)),
    "loan_requests": ("loan_id", loan_layout(schemas.REQUEST_TYPES)),
    "submission_template": ("loan_id", loan_layout(schemas.TEMPLATE_TYPES)),
    "health_survey": ("respondent_id", HEALTH_LAYOUT),
    "mushrooms": ("specimen_id", MUSHROOM_LAYOUT),
    "board_games": (
        "game_id",
        CsvLayout(dict.fromkeys((*schemas.BOARD_CELLS, "outcome"), "string")),
    ),
    "students": (
        "student_id",
        CsvLayout({**dict.fromkeys(schemas.STUDENT_FEATURES, "double"), "uns": "int"}),
    ),
}
_SUFFIXES = (".parquet", ".csv", ".data", "")


def load(spark: SparkSession, data: DataSource, table: str) -> DataFrame:
    """Read a table by name.

    In a directory, look for ``<table>.parquet``, then for text input named ``<table>.csv``, ``<table>.data`` or
    ``<table>``; each may be a file or a directory. Text is parsed once and checkpointed. If the key column is missing,
    rows are numbered from 0 in file order. Rejected lines are written to the output of an :class:`Audited`, or
    otherwise to a new output in the shared directory. Every job starts here, so this also calls
    :func:`~scoreloom.runtime.apply_sql_defaults` to configure sessions created outside this library.
    """
    path = resolve_table_path(apply_sql_defaults(spark), data, table)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    if table == "sensor_windows":
        valid_df, rejected_df = _read_sensor_files(spark, path)
    else:
        valid_df, rejected_df = _read_csv_files(spark, path, table)
    Audited.of(data, Output(spark, "load")).keep(table, rejected_df)
    return valid_df


def count_rejected(data: DataSource, table: str, file_prefix: str = "") -> int:
    """Count the lines :func:`load` rejected from an :class:`Audited` table, filtered by file name prefix."""
    rejected_df = data.rejected.get(table) if isinstance(data, Audited) else None
    return (
        0
        if rejected_df is None
        else rejected_df.filter(F.col("file_name").startswith(file_prefix)).count()
    )


def resolve_table_path(spark: SparkSession, data: DataSource, table: str) -> str:
    """Return the path that :func:`load` reads a table from."""
    data = _unwrap_source(data)
    if isinstance(data, Mapping):
        candidates = [str(data[table])] if table in data else []
    else:
        candidates = [f"{data}/{table}{suffix}" for suffix in _SUFFIXES]
    for path in candidates:
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"The table {table} was not found in {data}.")


def delivered_lines(
    spark: SparkSession, data: DataSource, file_names: list[str]
) -> DataFrame:
    """Read the raw lines of the named files, either from the ``landing_lines`` table or from a directory."""
    data = _unwrap_source(data)
    if isinstance(data, Mapping) or path_exists(spark, f"{data}/landing_lines.parquet"):
        lines_df = load(spark, data, "landing_lines")
    else:
        lines_df = read_lines(
            spark, str(data), "{" + ",".join(file_names) + "}", batch_per_folder=True
        )
    return lines_df.filter(F.col("file_name").isin(file_names))


def _unwrap_source(data: DataSource) -> str | Mapping[str, str]:
    return data.tables if isinstance(data, Audited) else data


def _read_csv_files(
    spark: SparkSession, path: str, table: str
) -> tuple[DataFrame, DataFrame]:
    key_column, layout = _CSV_TABLES.get(table, (None, INFERRED_LAYOUT))
    valid_df, rejected_df = parse_table(read_lines(spark, path), layout)
    return _keyed(valid_df, key_column, FILE_ORDER), rejected_df


def _read_sensor_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    lines_df = read_lines(
        spark, path, "[xXyY]_*.txt", batch_per_folder=True
    ).withColumn("file_name", F.lower("file_name"))
    valid_df, rejected_df = pair_matrix_lines(
        checkpoint(
            parse_matrix_lines(
                lines_df, schemas.SENSOR_FEATURE_COUNT, schemas.ACTIVITIES
            )
        )
    )
    windows_df = valid_df.withColumn(
        "is_test", F.col("split_name") == "test"
    ).withColumnRenamed("label", "activity")
    return _keyed(windows_df, "window_id", ["is_test", "batch_id", "row_no"]), rejected(
        rejected_df
    )


def _keyed(
    df: DataFrame, key_column: str | None, order_columns: list[str]
) -> DataFrame:
    if key_column is None or key_column in df.columns:
        return df.drop(*order_columns)
    ranked_df = with_rank(
        df.select(*order_columns, F.struct("*").alias("row")), order_columns
    )
    return ranked_df.select((F.col("rank") - 1).alias(key_column), "row.*").drop(
        *order_columns
    )
