import pytest
from pyspark.sql import functions as F

from scoreloom import runtime
from scoreloom.sources.delimited import CsvLayout, parse_csv
from scoreloom.sources.inference import read_csv
from scoreloom.sources.lines import accepted, read_lines, rejected
from scoreloom.sources.output import Output
from scoreloom.sources.tables import Audited, count_rejected, load
from tests.tables import read_submission_lines, summary

LINE_SCHEMA = "batch_id long, file_name string, line_no long, line_text string"


@pytest.mark.usefixtures("many_tasks")
def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    for name in ("b.txt", "a.txt"):
        (tmp_path / name).write_text(
            "\n".join(
                f"{name} {line_no}" if line_no % 7 else "" for line_no in range(1, 900)
            )
        )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 2 * 899 and {
        (line.batch_id, line.file_name) for line in lines
    } == {(1, "a.txt"), (2, "b.txt")}
    assert all(
        line.line_text
        == (f"{line.file_name} {line.line_no}" if line.line_no % 7 else "")
        for line in lines
    )


def test_parse_csv_handles_schema_drift_and_malformed_lines(spark):
    # Synthetic input files, intentionally malformed.
    files = {
        1: ["\N{BYTE ORDER MARK}A,B", "1,x", '"NA", NA', "2", "", '3,"open', "4,y,z"],
        2: ["Extra,B", "e,w"],
    }
    lines = [
        (batch, "f", line_no, text)
        for batch, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    lines = spark.createDataFrame([*lines, (3, "f", 2, "5,v")], LINE_SCHEMA)
    parsed_df = parse_csv(
        lines, CsvLayout({"a": "int", "b": "string"}, headings={"a": "A", "b": "B"})
    )
    rows = sorted(accepted(parsed_df).collect())
    assert rows == [
        (1, 2, 1, "x"),
        (1, 3, None, " NA"),
        (1, 4, 2, None),
        (2, 2, None, "w"),
    ]
    reasons = [row.reason for row in sorted(rejected(parsed_df).collect())]
    assert reasons == ["unclosed quote", "too many fields", "no header"]


def test_load_adds_surrogate_key_and_omits_missing_columns(spark, tmp_path):
    (tmp_path / "loan_requests.csv").write_text(
        "CreditScore,LoanPurpose\n700,Home\nNone,Auto\n"
    )
    loans_df = load(spark, str(tmp_path), "loan_requests")
    assert loans_df.columns == ["loan_id", "credit_score", "loan_purpose"]
    assert sorted(loans_df.collect()) == [(0, 700, "Home"), (1, None, "Auto")]


def test_load_skips_header_and_keeps_first_row_of_headerless_file(spark, tmp_path):
    (tmp_path / "board_games.csv").write_text(
        "V1,V2,V3,V4,V5,V6,V7,V8,V9,V10\n" + "ring," * 9 + "negative\n"
    )
    (tmp_path / "mushrooms.data").write_text("p" + ",?" * 22 + "\n")
    assert load(spark, str(tmp_path), "board_games").collect() == [
        (0, *["ring"] * 9, "negative")
    ]
    assert load(spark, str(tmp_path), "mushrooms").collect() == [(0, "p", *"?" * 22)]


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        'n,Size (cm/s.),note,empty\n1,NA,7,\nNone, 2.5 ,"a,""b""",null\n3,4,?,\n'
    )
    df = load(spark, str(tmp_path), "any")
    assert df.dtypes == [
        ("n", "bigint"),
        ("Size (cm/s.)", "double"),
        ("note", "string"),
        ("empty", "string"),
    ]
    assert df.collect() == [
        (1, None, "7", None),
        (None, 2.5, 'a,"b"', None),
        (3, 4, "?", None),
    ]
    assert read_csv(spark, f"{tmp_path}/any.csv", names=list("abcd")).first().a == "n"


def test_malformed_lines_are_quarantined_or_raise_instead_of_being_truncated(
    spark, tmp_path
):
    # Synthetic input file, intentionally malformed.
    (tmp_path / "any.csv").write_text('reason,line_no\n1,2\n3,4,5\n"6,7\n')
    source = Audited(str(tmp_path), Output(spark, "test", tmp_path / "out"))
    assert [row.asDict() for row in load(spark, source, "any").collect()] == [
        {"reason": 1, "line_no": 2}
    ]
    bad_df = spark.read.parquet(f"{tmp_path}/out/rejected/any").select(
        "file_name", "line_no", "line_text", "reason"
    )
    assert sorted(bad_df.collect()) == [
        ("any.csv", 3, "3,4,5", "too many fields"),
        ("any.csv", 4, '"6,7', "unclosed quote"),
    ]
    assert (
        summary(tmp_path / "out", "rejections/any")["lines"]
        == count_rejected(source, "any")
        == 2
    )
    with pytest.raises(ValueError, match="Line 3 of .*any.csv is malformed"):
        read_csv(spark, f"{tmp_path}/any.csv")


def test_load_reads_sensor_windows_from_matrix_files(spark, tmp_path):
    for split, labels in (("train", [3, 1]), ("test", [6])):
        (tmp_path / split).mkdir()
        (tmp_path / split / f"X_{split}.txt").write_text(
            "".join(f" {label}e-001" * 561 + "\n" for label in labels)
        )
        (tmp_path / split / f"y_{split}.txt").write_text(
            "".join(f"{label}\n" for label in labels)
        )
    df = load(spark, {"sensor_windows": tmp_path}, "sensor_windows").withColumn(
        "features", F.col("features")[560]
    )
    assert sorted(df.collect()) == [
        (0, "train", 3, 0.3),
        (1, "train", 1, 0.1),
        (2, "test", 6, 0.6),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="students"):
        load(spark, str(tmp_path), "students")


@pytest.mark.usefixtures("many_tasks")
def test_submission_is_sorted_and_overwrite_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    writer = Output(spark, "test", tmp_path)
    df = spark.range(99, -1, -1).selectExpr("id", "id / 2 AS score")
    for single_file in (False, True):
        writer.submission(df, "id", "score", "Score", single_file)
        assert read_submission_lines(tmp_path) == [
            "ID,Score",
            *(f"{key},{key / 2}" for key in range(100)),
        ]
        assert (len(list(tmp_path.glob("submission/part-*"))) == 1) == single_file
    assert (tmp_path / "notes.txt").exists()


def test_output_defaults_to_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.get_checkpoint_dir(spark)
    assert Output(spark, "test").folder.startswith(runtime.get_checkpoint_dir(spark))
