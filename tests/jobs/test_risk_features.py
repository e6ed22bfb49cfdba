import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from scoreloom.plans.risk import screening
from tests.brute import NUMBERS
from tests.tables import assert_frames_equivalent, read, summary, to_pandas

KEY = ["dataset", "loan_id"]


def build_feature_frame(loans: pd.DataFrame, vectors) -> pd.DataFrame:
    return loans[[*KEY, "risk_score"]].assign(features=list(np.asarray(vectors)))


def find_redundant_features(abs_corr: pd.DataFrame, columns: list[str]) -> set[str]:
    dropped = set()
    for i, name in enumerate(columns):
        correlated = [other for other in columns[:i] if abs_corr[name][other] > 0.9]
        is_redundant = any(
            abs_corr.risk_score[other] > abs_corr.risk_score[name]
            for other in correlated
        )
        dropped.update([name] if is_redundant else correlated)
    return dropped


def test_pruning_report(spark, data):
    loans = read(data, "loan_applications")
    abs_corr = (
        loans[loans.risk_score.between(0, 150)][[*NUMBERS, "risk_score"]].corr().abs()
    )
    max_preceding_corr = np.array(
        [abs_corr[name].iloc[:i].max() for i, name in enumerate(NUMBERS)]
    )
    expected = pd.DataFrame(
        {
            "feature": NUMBERS,
            "max_earlier_strength": max_preceding_corr,
            "target_strength": abs_corr.risk_score[NUMBERS].to_numpy(),
            "dropped_plain": max_preceding_corr > 0.95,
            "dropped_by_target": np.isin(
                NUMBERS, list(find_redundant_features(abs_corr, NUMBERS))
            ),
        }
    )
    assert_frames_equivalent(
        screening.correlated_feature_pruning(spark, data), expected
    )


def test_outlier_filters_report_dropped_row_counts(spark, small_data, tmp_path):
    flags = to_pandas(
        screening.target_outlier_flags(spark, small_data, tmp_path)
    ).set_index("loan_id")
    assert summary(tmp_path)["dropped"] == (~flags).sum().to_dict()
