import csv
import math
from decimal import Decimal, InvalidOperation
from itertools import zip_longest

import numpy as np
import pandas as pd
import pytest

from scoreloom.plans.health.reports import health_survey_questions
from scoreloom.plans.ingest import deliveries
from scoreloom.plans.ingest.checks import (
    delivered_column_types,
    input_validation_report,
)
from scoreloom.sources.schemas import HEALTH_TYPES
from tests.tables import assert_frames_equivalent, read, to_pandas

NULL_TOKENS = {"", "NA", "N/A", "NaN", "nan", "None", "null", "NULL"}
CSV_JOBS = {
    "loans.csv": deliveries.loan_csv_ingest,
    "health.csv": deliveries.health_csv_ingest,
    "mushrooms.data": deliveries.mushroom_csv_ingest,
}


def fields_of(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def parse_value(text: str | None, dtype: str):
    if text is None or text in NULL_TOKENS or dtype == "string":
        return None if text in NULL_TOKENS else text
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    if dtype == "double":
        return float(number) if math.isfinite(number) else None
    return int(number) if number.is_finite() and number == int(number) else None


def write_files(lines: pd.DataFrame, landing_dir) -> str:
    for (batch_id, file_name), file_lines in lines.sort_values("line_no").groupby(
        ["batch_id", "file_name"]
    ):
        path = landing_dir / f"batch-{batch_id:04}" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in file_lines.line_text))
    return str(landing_dir)


def test_infers_column_types(spark, data):
    cells = []
    for (name, _), lines in (
        read(data, "landing_lines")
        .sort_values("line_no")
        .groupby(["file_name", "batch_id"])
    ):
        if name.endswith(".csv"):
            header, *rows = filter(None, map(fields_of, lines.line_text))
            cells += [
                (name, *cell)
                for row in rows
                if len(row) <= len(header)
                for cell in zip_longest(header, row)
            ]
    expected = []
    for column, raw_values in pd.DataFrame(cells).groupby([0, 1])[2]:
        values = [
            text for text in raw_values if parse_value(text, "string") is not None
        ]
        numbers = [text for text in values if parse_value(text, "double") is not None]
        integers = [
            text
            for text in numbers
            if text.strip(" +-").isdigit() and abs(int(text)) < 2**63
        ]
        dtype = (
            "string"
            if not values or numbers != values
            else "double" if integers != values else "bigint"
        )
        expected.append(
            (
                *column,
                len(raw_values) - len(values),
                len(values),
                len(numbers),
                len(integers),
                dtype,
            )
        )
    result = delivered_column_types(spark, data)
    assert_frames_equivalent(
        result, pd.DataFrame(expected, columns=result.columns), ["file_name", "heading"]
    )


@pytest.mark.parametrize("file_name", CSV_JOBS)
def test_csv_ingest_matches_stdlib_parser(spark, data, tmp_path, file_name):
    result = CSV_JOBS[file_name](spark, data, tmp_path)
    dtypes = dict(result.drop("batch_id", "line_no", "systolic", "diastolic").dtypes)
    expected, expected_rejects = [], set()
    for batch_id, lines in (
        read(data, "landing_lines").query("file_name == @file_name").groupby("batch_id")
    ):
        text_by_line, header = dict(zip(lines.line_no, lines.line_text)), list(dtypes)
        raw_header = (
            fields_of(text_by_line.pop(1)) if file_name.endswith(".csv") else None
        )
        if file_name == "loans.csv":
            column_mapping = {name.replace("_", ""): name for name in dtypes} | {
                "id": "loan_id"
            }
            header = [column_mapping.get(raw_name.lower()) for raw_name in raw_header]
        for line_no, fields in (
            (number, fields_of(text)) for number, text in text_by_line.items() if text
        ):
            if fields is None or len(fields) > len(header):
                expected_rejects.add((batch_id, line_no))
            else:
                values = dict(zip(header, fields))
                expected.append(
                    [
                        batch_id,
                        line_no,
                        *(
                            parse_value(values.get(name), dtype)
                            for name, dtype in dtypes.items()
                        ),
                    ]
                )
    expected = pd.DataFrame(expected, columns=["batch_id", "line_no", *dtypes])
    if file_name == "health.csv":
        pressures = expected.blood_pressure.str.extract(r"^ *(\d+) */ *(\d+) *$")
        expected[["systolic", "diastolic"]] = pressures.astype(float)
    assert_frames_equivalent(result, expected, ["batch_id", "line_no"], rtol=0)
    rejected = pd.read_parquet(tmp_path / "rejected")
    assert (
        set(zip(rejected.batch_id, rejected.line_no)) == expected_rejects
        and rejected.reason.notna().all()
    )


def test_ingest_scans_input_once(spark, small_data, tmp_path, monkeypatch):
    lines = deliveries.delivered_lines(spark, small_data, ["mushrooms.data"])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        deliveries,
        "delivered_lines",
        lambda *_: lines.mapInArrow(count_rows, lines.schema),
    )
    row_count = deliveries.mushroom_csv_ingest(spark, small_data, tmp_path).count()
    assert (
        rows_read.value == lines.count()
        and len(pd.read_parquet(tmp_path / "lines/status=accepted")) == row_count
    )


def test_sensor_ingest_joins_features_and_labels_by_position(spark, data, tmp_path):
    lines = read(data, "landing_lines").sort_values("line_no")
    lines = lines[
        lines.file_name.str.endswith(".txt") & (lines.line_text.str.strip() != "")
    ]
    files = lines.groupby(["batch_id", "file_name"]).line_text.agg(list).to_dict()
    expected = []
    for (batch_id, name), vectors in files.items():
        labels = files.get((batch_id, name.replace("x_", "y_")), [])
        if name.startswith("x") and len(labels) == len(vectors):
            for row_no, line_pair in enumerate(zip(vectors, labels), 1):
                x, y = (
                    [parse_value(token, "double") for token in text.split()]
                    for text in line_pair
                )
                if (len(x), len(y)) == (561, 1) and None not in x + y and 1 <= y[0] < 7:
                    expected.append(
                        (batch_id, name[2:-4], row_no, int(y[0]), np.array(x))
                    )
    result = deliveries.sensor_text_ingest(spark, data, tmp_path)
    assert_frames_equivalent(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["batch_id", "split_name", "row_no"],
    )
    assert len(pd.read_parquet(tmp_path / "rejected")) == len(lines) - 2 * len(expected)


@pytest.mark.parametrize("ingest", [*CSV_JOBS.values(), deliveries.sensor_text_ingest])
def test_directory_ingest_matches_table_ingest_and_overwrites_output(
    spark, small_data, tmp_path, ingest
):
    from_table = to_pandas(ingest(spark, small_data, tmp_path / "out"))
    from_files = ingest(
        spark,
        write_files(read(small_data, "landing_lines"), tmp_path / "in"),
        tmp_path / "out",
    )
    assert_frames_equivalent(from_files, from_table, list(from_table.columns[:3]))


def test_survey_questions_accept_csv_input(spark, small_data, tmp_path):
    answers = read(small_data, "health_survey")[list(HEALTH_TYPES)].replace(
        dict.fromkeys(NULL_TOKENS)
    )
    answers.to_parquet(tmp_path / "answers.parquet")
    answers.add_suffix(" (g/cm²)").to_csv(tmp_path / "health_survey.csv", index=False)
    from_table = to_pandas(
        health_survey_questions(spark, {"health_survey": tmp_path / "answers.parquet"})
    )
    assert_frames_equivalent(health_survey_questions(spark, str(tmp_path)), from_table)


def test_validation_error_lists_missing_columns(spark, small_data):
    with pytest.raises(
        ValueError, match="loan_applications lacks .* risk_score, loan_approved"
    ):
        input_validation_report(
            spark, {"loan_applications": f"{small_data}/loan_requests.parquet"}
        )
