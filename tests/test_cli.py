import pandas as pd
import pytest

from scoreloom import cli
from tests.tables import summary


def test_accepts_named_tables_and_job_arguments(spark, small_data, tmp_path):
    table_arg = f"loan_applications={small_data}/loan_applications.parquet"
    cli.main(
        [
            "top_correlated_features",
            "--table",
            table_arg,
            "--set",
            "count=3",
            "--output",
            str(tmp_path),
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "result").strength_rank) == [1, 2, 3]


@pytest.mark.parametrize("arguments", [["no_such_job"]])
def test_rejects_invalid_commands(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
