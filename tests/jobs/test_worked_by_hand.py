"""Test jobs on small synthetic inputs against hand-calculated results."""

from datetime import date
from math import inf, nan

import pandas as pd
import pytest

from scoreloom.cli import discover_jobs
from scoreloom.runtime import create_small_dataframe
from scoreloom.sources import schemas
from tests.tables import summary

TYPES = {
    "health_survey": schemas.HEALTH_TYPES,
    "loan_applications": schemas.APPLICATION_TYPES,
    "submission_template": schemas.TEMPLATE_TYPES,
    "outside_scores": schemas.SCORE_TYPES,
    "mushrooms": dict.fromkeys(("edibility", *schemas.MUSHROOM_FEATURES), "string"),
    "loan_requests": schemas.REQUEST_TYPES,
    "students": {**dict.fromkeys(schemas.STUDENT_FEATURES, "double"), "uns": "int"},
    "shape_points": {
        "shape": "string",
        "x1": "double",
        "x2": "double",
        "class_label": "int",
    },
    "lineitem": {
        **dict.fromkeys(("l_orderkey", "l_suppkey", "l_partkey"), "bigint"),
        **dict.fromkeys(("l_quantity", "l_extendedprice"), "double"),
    },
    "sensor_windows": {
        "split_name": "string",
        "subject_id": "bigint",
        "activity": "int",
        "device_guess": "int",
        "features": "array<double>",
    },
}


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes an input table from column values, filling omitted columns with nulls."""

    def write_table(table: str, **columns: list) -> None:
        nulls = [None] * len(next(iter(columns.values())))
        rows = zip(*(columns.get(name, nulls) for name in TYPES[table]), strict=True)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in TYPES[table].items())
        create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    return write_table


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a function that runs a job on the input tables and collects its rows, rounding floats to six decimals."""

    def run_job(job_name: str, *args) -> set[tuple]:
        rows = discover_jobs()[job_name](spark, str(tmp_path), *args).collect()
        rounded = {
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }
        assert len(rounded) == len(rows)
        return rounded

    return run_job


def test_health_survey_questions(given, rows_of):
    given(
        "health_survey",
        gender=["Male", "Male", "Male", "Female", "Female", "Female", "male"],
        age=[51, 50, 70, 30, 60, 45, 80],
        weight_kg=[80, 60, 90, 50, 85, nan, 55],
        blood_pressure=[
            "150/90",
            " 130 / 80",
            "120/",
            "110/70",
            "high",
            "120/80",
            "200/100",
        ],
        stress_level=[71, 90, 95, 30, 10, 0, 70],
        cholesterol=[190, 210, None, 200, 220, inf, 0],
        cognitive_function=[1, 1, 1, 80, 69.5, 1, 1],
        physical_activity=["Low", "High", None, "Low", "High", "low", None],
        income_level=["High", "Low", "High", "Low", "High", "Low", " Low"],
        bmi=[75, 30, 60, 60.1, 80, 29.9, nan],
        chronic_diseases=["a", "", "b", "c", None, "d", "e"],
        sun_exposure=[9, 8, 5, 1, 2, 3, 7],
    )
    assert rows_of("health_survey_questions") == {
        (1, 70, None, None),
        (2, 3, 3, True),
        (3, 140, 115, True),
        (4, 210, 200, False),
        (5, 80, 69.5, True),
        (6, 85, 80, False),
        (7, 60, 80, False),
        (8, 1, 2, False),
        (9, 2, 2, False),
        (10, 0.5, 2, None),
    }


def test_empty_cohorts_return_zero_counts_and_null_statistics(given, rows_of):
    given("health_survey", gender=[None])
    count_rows = {
        (2, 0, 0, None),
        (8, 0, 0, False),
        (9, 0, 0, False),
        (10, None, 0, None),
    }
    assert rows_of("health_survey_questions") == count_rows | {
        (n, None, None, None) for n in (1, 3, 4, 5, 6, 7)
    }


def test_bmi_band_boundaries(given, rows_of):
    diseases = [None, None, "x", "x", None, None, "", "x", "x", None, "x", "x", "x"]
    given("health_survey", bmi=[*range(20, 31), nan, None], chronic_diseases=diseases)
    assert rows_of("bmi_band_disease_rates") == {
        ("above_p75", 27.5, None, 3, 2, 0.666667, True),
        ("p30_to_p60", 23, 26, 4, 2, 0.5, False),
    }


def test_empty_bmi_band_has_null_rate(given, rows_of):
    given("health_survey", bmi=[25, 25], chronic_diseases=["x", None])
    expected = {
        ("above_p75", 25, None, 0, 0, None, None),
        ("p30_to_p60", 25, 25, 2, 1, 0.5, None),
    }
    assert rows_of("bmi_band_disease_rates") == expected


def test_value_on_iqr_fence_is_not_an_outlier(given, rows_of):
    given(
        "health_survey",
        income_level=["Low", "Low", "Low", "Low", "Low", "low", None],
        stress_level=[-2, 2, 3, 4, 7, 5, 9],
        cognitive_function=[0, 0, 0, 100, inf, None, 9],
    )
    assert rows_of("health_box_stats") == {
        ("stress_level", "Low", 5, 2, 3, 4, 2, 7, 1),
        ("stress_level", "low", 1, 5, 5, 5, 5, 5, 0),
        ("cognitive_function", "Low", 4, 0, 0, 25, 0, 25, 1),
    }


def test_value_counts_break_ties_by_code_point(given, rows_of):
    given(
        "health_survey", diet=["b", "b", "a", "Z", "", None], blood_pressure=["1/2"] * 6
    )
    assert rows_of("health_value_counts") == {
        ("diet", "b", 2, 0.4, 1),
        ("diet", "", 1, 0.2, 2),
        ("diet", "Z", 1, 0.2, 3),
        ("diet", "a", 1, 0.2, 4),
    }


def test_calendar_includes_leap_days_and_ignores_malformed_dates(given, rows_of):
    valid_dates = ["2024-02-28", "2024-03-01", "2024-03-01", "2023-12-31", "2024-01-01"]
    invalid_dates = [" 2024-03-05", "2023-02-29", "2024-1-2"]
    given(
        "loan_applications",
        branch_id=[1, 1, 1, 2, None, 1, 2, 3],
        application_date=valid_dates + invalid_dates,
    )
    assert rows_of("branch_daily_calendar") == {
        (1, date(2024, 2, 28), 1),
        (1, date(2024, 2, 29), 0),
        (1, date(2024, 3, 1), 2),
        (2, date(2023, 12, 31), 1),
    }


def test_crosstab_excludes_nulls_and_empty_cells(given, rows_of):
    given(
        "loan_applications",
        branch_id=[1, 1, 1, 2, 3, None],
        loan_purpose=["Car", "Car", "car", "Car", None, "Home"],
    )
    assert rows_of("branch_purpose_crosstab") == {
        ("cell", 1, "Car", 2),
        ("cell", 1, "car", 1),
        ("cell", 2, "Car", 1),
        ("branch_total", 1, None, 3),
        ("branch_total", 2, None, 1),
        ("purpose_total", None, "Car", 3),
        ("purpose_total", None, "car", 1),
        ("grand_total", None, None, 4),
    }


def test_target_rate_rank_breaks_ties_by_code_point(given, rows_of):
    given(
        "mushrooms",
        edibility=list("epepepP"),
        odor=["a", "a", "?", None, "n", "B", "n"],
    )
    ranks = rows_of("category_target_rate_rank")
    assert {row[1:] for row in ranks if row[0] == "odor"} == {
        ("n", 1, 0, 0, 0),
        ("?", 2, 1, 0.5, 1),
        ("a", 2, 1, 0.5, 2),
        ("B", 1, 1, 1, 3),
    }
    assert len(ranks) == 25 and ("habitat", "?", 6, 3, 0.5, 0) in ranks


def test_numeric_profile_interpolates_quantiles_and_distinguishes_null_from_zero(
    given, rows_of
):
    given(
        "loan_applications",
        loan_amount=[1, 2, 4, 9, inf],
        age=[30, None, None, None, None],
        legacy_fee=[0, -0.0, 0, 0, 0],
        dependents=[0, 0, 0, 0, None],
    )
    profile = {name: tuple(values) for name, *values in rows_of("loan_numeric_profile")}
    assert len(profile) == 24
    assert profile["loan_amount"] == (
        4,
        1,
        4,
        round((38 / 3) ** 0.5, 6),
        1,
        1.75,
        3,
        5.25,
        9,
        False,
    )
    assert profile["age"] == (1, 4, 30, None, 30, 30, 30, 30, 30, False)
    assert profile["legacy_fee"] == (5, 0, 0, 0, 0, 0, 0, 0, 0, True)
    assert profile["dependents"] == (4, 1, 0, 0, 0, 0, 0, 0, 0, False)
    assert profile["risk_score"] == (0, 5, *[None] * 7, False)


def test_column_profile_is_case_sensitive_and_normalizes_negative_zero(given, rows_of):
    given(
        "health_survey",
        gender=["Male", "male", "", None, "Male"],
        age=[0.0, -0.0, nan, -inf, 40],
    )
    profile = {
        name: tuple(values) for name, *values in rows_of("health_column_profile")
    }
    assert set(profile) == set(schemas.HEALTH_TYPES)
    assert profile["gender"] == (1, "categorical", 5, 1, 0.2, 3)
    assert profile["age"] == (2, "numeric", 5, 2, 0.4, 2)
    assert profile["income_level"] == (26, "categorical", 5, 5, 1, 0)


def test_correlations_and_scatter_density_use_pairwise_complete_rows(given, rows_of):
    given(
        "health_survey",
        stress_level=[1, 2, 3, 4],
        cognitive_function=[4, 2, 3, 1],
        height_cm=[1, 2, 3, nan],
        weight_kg=[1, 3, 2, 9],
        vision_sharpness=[5, 5, 5, None],
        hearing_ability=[0, 10, 10, 70],
    )
    mental_cols = ("stress_level", "cognitive_function")
    physical_cols = ("height_cm", "weight_kg")
    sensory_cols = "vision_sharpness", "hearing_ability"
    assert rows_of("health_pair_correlations") == {
        (*mental_cols, 4, -0.8, "negative"),
        (*physical_cols, 3, 0.5, "positive"),
        (*sensory_cols, 3, None, "weak"),
    }
    cells = {
        mental_cols: [(0, 49, 1), (16, 16, 1), (33, 33, 1), (49, 0, 1)],
        physical_cols: [(0, 0, 1), (25, 49, 1), (49, 25, 1)],
        sensory_cols: [(0, 0, 1), (0, 49, 2)],
    }
    assert rows_of("health_scatter_density") == {
        (*pair, *cell) for pair in cells for cell in cells[pair]
    }


def test_scatter_density_bins_each_shape_independently(given, rows_of):
    given(
        "shape_points",
        shape=["ring"] * 5 + ["dot"],
        x1=[0, 1.9, 2, 100, 900, 7],
        x2=[-5, -5, 0, 5, nan, 7],
        class_label=[0, 0, None, 1, 1, 2],
    )
    assert rows_of("shape_scatter_density") == {
        ("ring", 0, 0, 0, 2),
        ("ring", 1, 25, -1, 1),
        ("ring", 49, 49, 1, 1),
        ("dot", 0, 0, 2, 1),
    }


def test_class_histograms_share_bins_and_gini_ties_use_lowest_threshold(given, rows_of):
    given("students", stg=[0, 1, 2, 4, 99], scg=[3, 3, 3, nan, 0], uns=[1, 0, 0, 1, 2])
    assert rows_of("student_class_histograms") == {
        *[("stg", 0, 1, 1), ("stg", 12, 0, 1), ("stg", 25, 0, 1), ("stg", 49, 1, 1)],
        *[("scg", 0, 0, 2), ("scg", 0, 1, 1)],
    }
    assert rows_of("student_gini_curves") == {
        ("stg", 1, 3, 0.5, -0.333333, True),
        ("stg", 2, 2, 1.5, -0.5, False),
        ("stg", 3, 1, 3, -0.333333, False),
    }


def test_mape_excludes_zero_targets(given, rows_of):
    given("loan_applications", loan_id=[1, 2, 3, 4], risk_score=[0, 10, 20, 150])
    given(
        "outside_scores",
        loan_id=[1, 2, 3, 3, 4, 5, 2, 2],
        model_name=[*"aaaaaabb"],
        predicted_risk=[3, 10, 14, nan, 1, 1, 12, 12],
    )
    assert rows_of("regression_metrics") == {
        ("a", 3, 15, 3, 0.775, 15),
        ("b", 2, 4, 2, 0, 20),
    }


def test_tied_scores_count_half_in_auc_and_share_one_threshold(given, rows_of):
    given("loan_applications", loan_id=[1, 2, 3, 4, 5], loan_approved=[1, 1, 0, 0, 2])
    given(
        "outside_scores",
        loan_id=[1, 2, 3, 4, 5, 3],
        model_name=[*"aaaaab"],
        approval_prob=[0.9, 0.5, 0.5, 0.1, 0.7, 0.2],
    )
    assert rows_of("classification_metrics") == {
        ("a", 4, 0.75, 0.666667, 1, 0.8, 0.875, 0.916667),
        ("b", 1, 1, 0, 0, 0, None, None),
    }
    assert rows_of("score_threshold_curve") == {
        ("a", 0, None, 0, 0, 0, 0, 1),
        ("a", 1, 0.9, 1, 0, 0.5, 0, 1),
        ("a", 2, 0.5, 2, 1, 1, 0.5, 0.666667),
        ("a", 3, 0.1, 2, 2, 1, 1, 0.5),
        ("b", 0, None, 0, 0, None, 0, 1),
        ("b", 1, 0.2, 0, 1, None, 1, 0),
    }


def test_sort_by_amount_puts_nulls_last_and_breaks_ties_by_id(given, rows_of):
    given(
        "loan_applications",
        loan_id=[9, 4, 7, 2, 5],
        loan_amount=[10, 10, -3, -inf, None],
    )
    assert rows_of("loans_sorted_by_amount") == {
        (7, -3, 1),
        (4, 10, 2),
        (9, 10, 3),
        (2, None, 4),
        (5, None, 5),
    }


def test_matrix_product_sums_duplicate_entries_and_keeps_explicit_zeros(given, rows_of):
    given(
        "lineitem",
        l_orderkey=[1, 1, 1, 2, 3],
        l_suppkey=[10, 10, 20, 10, 30],
        l_partkey=[7, 7, 8, 7, None],
        l_quantity=[1, 2, nan, -3, 1],
        l_extendedprice=[4, 6, 5, 10, 1],
    )
    assert rows_of("sparse_matrix_product") == {(10, 7, 0), (10, 8, 15)}


def test_outlier_filters_handle_boundaries_and_missing_targets(given, rows_of):
    given(
        "loan_applications",
        loan_id=[1, 2, 3, 4, 5, 6],
        risk_score=[-100, 0, 10, 20, 150, nan],
    )
    # Q1 is 0 and Q3 is 20, so the IQR fences are -30 and 50.
    assert rows_of("target_outlier_flags") == {
        (1, True, False, False, False, False, False, False),
        (2, True, True, True, False, True, True, False),
        (3, True, True, True, True, True, True, False),
        (4, True, True, True, False, True, True, False),
        (5, True, True, False, False, False, False, False),
        (6, True, True, False, False, False, True, False),
    }


def test_correlation_ranking_breaks_ties_by_name_and_excludes_constant_features(
    given, rows_of
):
    given(
        "loan_applications",
        risk_score=[1, 2, 3, 4, 150],
        loan_amount=[2, 4, 6, nan, 0],
        credit_score=[8, 6, 4, 2, 0],
        age=[4, 2, 3, 1, 0],
        legacy_fee=[0, 0, 0, 0, 1],
        loan_purpose=["Car", "Car", "Home", "Home", "Boat"],
    )
    assert rows_of("top_correlated_features") == {
        ("credit_score", 1, 4, -1),
        ("loan_amount", 2, 3, 1),
        ("loan_purpose_Home", 3, 4, round(0.8**0.5, 6)),
        ("age", 4, 4, -0.8),
    }


def test_validation_report_counts_failures_without_raising(given, rows_of):
    given(
        "loan_applications",
        risk_score=[1, inf, None],
        loan_approved=[1, 2, None],
        application_date=["2024-02-29", "2023-02-29", None],
    )
    given("loan_requests", loan_id=[1, 2])
    given("submission_template", loan_id=[2, 3])
    valid_vector = [0.0] * schemas.SENSOR_FEATURE_COUNT
    given(
        "sensor_windows",
        features=[valid_vector, valid_vector[1:], [nan, *valid_vector[1:]], None],
        activity=[1, 6, 7, None],
    )
    assert rows_of("input_validation_report") == {
        ("risk_present", 3, 2, False),
        ("label_binary", 2, 1, False),
        ("both_classes", 2, 1, False),
        ("date_valid", 2, 1, False),
        ("template_length", 1, 0, True),
        ("template_ids_known", 2, 1, False),
        ("request_ids_listed", 2, 1, False),
        ("sensor_shape", 4, 3, False),
        ("sensor_label", 4, 2, False),
    }
