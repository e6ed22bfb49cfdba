"""Test helpers for reading tables, injecting dirty data and comparing results."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

DOMAIN_TABLES = (
    "loan_applications",
    "loan_requests",
    "outside_scores",
    "health_survey",
    "mushrooms",
    "board_games",
    "students",
    "shape_points",
    "map_points",
    "sensor_windows",
    "lineitem",
)
NON_NULLABLE_COLUMNS = {
    "received_at",
    "model_name",
    "scored_at",
    "split_name",
    "subject_id",
    "shape",
    "features",
}

# Synthetic strings that exercise edge cases in quoting, case-insensitive column names and SQL generation.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "it's",
    "IT'S",
    "a.b`c",
    "${x}",
    "back\\slash",
    "100%41",
    "é",
    "e\u0301",
    "\U0001f600",
    "\uff5e",
]
EDGE_CASE_NUMBERS = [np.nan, np.inf, -np.inf, -0.0, 0.0]


def write_dirty_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables, injecting about 1% nulls and 1% edge-case values into each eligible column."""
    rng = np.random.default_rng(7)
    for name in DOMAIN_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        for index, field in list(enumerate(table.schema))[1:]:
            if field.name not in NON_NULLABLE_COLUMNS:
                edge_cases = {
                    pa.string(): EDGE_CASE_STRINGS,
                    pa.float64(): EDGE_CASE_NUMBERS,
                }.get(field.type, [None])
                edge_cases = [
                    edge_cases[choice]
                    for choice in rng.permutation(len(edge_cases))[:3]
                ]
                values = table[index].to_pylist()
                for i, row_index in enumerate(
                    np.flatnonzero(rng.random(len(values)) < 0.02)
                ):
                    values[row_index] = (
                        None if i % 2 else edge_cases[i % len(edge_cases)]
                    )
                table = table.set_column(index, field, pa.array(values, field.type))
        pq.write_table(table, target_dir / f"{name}.parquet")
    for name in ("submission_template", "landing_lines"):
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_loans_as_csv(
    data_dir: str, target_dir: Path, excluded_columns: list[str]
) -> str:
    """Write the loan tables as CSV files with CamelCase headers, omitting ``excluded_columns``."""
    target_dir.mkdir()
    for table_name in ("loan_applications", "loan_requests", "submission_template"):
        pdf = read(data_dir, table_name).drop(columns=excluded_columns, errors="ignore")
        headers = [
            "ID" if name == "loan_id" else name.title().replace("_", "") for name in pdf
        ]
        pdf.to_csv(target_dir / f"{table_name}.csv", header=headers, index=False)
    return str(target_dir)


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, replacing infinities with NaN."""
    pdf = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()
    float_columns = pdf.select_dtypes("float")
    return pdf.assign(**float_columns.where(np.isfinite(float_columns)))


def to_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, asserting that missing numbers are null rather than NaN."""
    table = df.toArrow()
    for column in table.columns:
        values = column.combine_chunks()
        values = values.flatten() if pa.types.is_list(values.type) else values
        assert not pa.types.is_floating(values.type) or not values.is_nan().true_count
    return table.to_pandas()


def to_matrix(vectors: pd.Series) -> np.ndarray:
    """Stack a column of vectors into a matrix."""
    return np.stack(vectors.to_list())


def summary(output_dir, name: str = "summary") -> dict:
    """Read the JSON summary metrics written by a job."""
    return json.loads(
        "".join(part.read_text() for part in Path(output_dir, name).glob("part-*"))
    )


def read_submission_lines(output_dir) -> list[str]:
    """Return the header and data lines of a submission, in part-file order."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir, "submission").glob("part-*"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def assert_frames_equivalent(
    actual, expected: pd.DataFrame, key: list[str] | None = None, rtol=1e-8, atol=1e-10
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats and vectors within tolerance."""
    actual = actual if isinstance(actual, pd.DataFrame) else to_pandas(actual)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected) > 0
    key = key or [actual.columns[0]]
    actual, expected = (
        pdf.reset_index(drop=True).sort_values(key) for pdf in (actual, expected)
    )
    for name in actual.columns:
        actual_column = actual[name]
        expected_column = expected[name]
        if (
            isinstance(actual_column.iloc[0], np.ndarray)
            and actual_column.iloc[0].dtype != object
        ):
            np.testing.assert_allclose(
                to_matrix(actual_column),
                to_matrix(expected_column),
                rtol,
                atol,
                err_msg=name,
            )
        elif pd.api.types.is_float_dtype(actual_column):
            np.testing.assert_allclose(
                actual_column, expected_column.astype(float), rtol, atol, err_msg=name
            )
        else:
            assert _normalise_values(actual_column) == _normalise_values(
                expected_column
            ), name


def _normalise_values(values: pd.Series) -> list:
    return [
        list(v) if isinstance(v, (list, np.ndarray)) else None if pd.isna(v) else v
        for v in values
    ]
