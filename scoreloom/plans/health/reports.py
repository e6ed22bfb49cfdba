"""Cohort comparisons and chart data for the health survey. Rows are not deduplicated, and string matching is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.functions.text import parse_number_pair
from scoreloom.operators import profile
from scoreloom.operators.cohorts import (
    Comparison,
    compare,
    exceeds,
    group_mean_spread,
    is_balanced,
    share_above_median,
)
from scoreloom.operators.columns import text_columns, replace_non_finite
from scoreloom.operators.correlation import melt_pairs, pair_correlations
from scoreloom.operators.filters import count_rows, in_range
from scoreloom.operators.quantiles import column_quantiles
from scoreloom.plans import job
from scoreloom.runtime import create_small_dataframe
from scoreloom.sources.tables import DataSource, load

RELATED_MEASURES = (
    ("stress_level", "cognitive_function"),
    ("height_cm", "weight_kg"),
    ("vision_sharpness", "hearing_ability"),
)


@job
def health_survey_questions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Evaluate ten cohort questions and return each answer with its two supporting values."""
    survey = replace_non_finite(_load_health_survey(spark, data)).withColumn(
        "systolic", parse_number_pair("blood_pressure")[0]
    )
    men = "gender = 'Male'"
    women = "gender = 'Female'"
    high_income = "income_level = 'High'"
    low_income = "income_level = 'Low'"
    questions = {
        1: Comparison(F.avg("weight_kg")),
        2: is_balanced(men, women),
        3: exceeds("avg(systolic)", "stress_level > 70", "stress_level <= 30"),
        4: exceeds("avg(cholesterol)", women, men, margin=10),
        5: exceeds(
            "avg(cognitive_function)",
            f"{women} AND age <= 30",
            f"{women} AND age >= 60",
            margin=10,
        ),
        7: exceeds(
            "min(weight_kg)", f"{men} AND {low_income}", f"{men} AND {high_income}"
        ),
        8: exceeds("count(chronic_diseases)", "bmi >= 75", "bmi BETWEEN 30 AND 60"),
        9: exceeds(
            "count_if(physical_activity IS DISTINCT FROM 'Low')",
            high_income,
            low_income,
        ),
        10: share_above_median(survey, "sun_exposure", men, high_income),
    }
    weight_by_activity = group_mean_spread(
        survey.filter("age > 50"), 6, "physical_activity", "weight_kg", margin=5
    )
    return compare(survey, questions).unionByName(weight_by_activity)


@job
def bmi_band_disease_rates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare chronic disease rates in two BMI bands: above the 75th percentile, and from the 30th to the 60th."""
    valid_bmi_rows = _load_health_survey(spark, data).filter(is_finite("bmi"))
    p30, p60, p75 = column_quantiles(valid_bmi_rows, "bmi", [0.3, 0.6, 0.75])
    bounds = {"above_p75": (p75, None), "p30_to_p60": (p30, p60)}
    bands = {
        "above_p75": F.col("bmi") > F.lit(p75),
        "p30_to_p60": in_range("bmi", p30, p60),
    }
    disease_filters = {
        f"{band}_ill": in_band & F.isnotnull("chronic_diseases")
        for band, in_band in bands.items()
    }
    counts = count_rows(valid_bmi_rows, bands | disease_filters)

    rates = {
        band: counts[f"{band}_ill"] / counts[band] if counts[band] else None
        for band in bands
    }
    rows = []
    for band, rate in rates.items():
        is_higher = None if None in rates.values() else rate > min(rates.values())
        rows.append(
            (band, *bounds[band], counts[band], counts[f"{band}_ill"], rate, is_higher)
        )
    schema = "band string, low_bmi double, high_bmi double, n_rows long, n_ill long, ill_rate double, is_higher boolean"
    return create_small_dataframe(spark, rows, schema)


@job
def health_value_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the count, share and frequency rank of each value in the string columns, for bar and pie charts."""
    survey = _load_health_survey(spark, data).drop("blood_pressure")
    return profile.value_counts(survey, text_columns(survey))


@job
def health_box_stats(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute box plot statistics for stress and cognitive function by income level."""
    survey = _load_health_survey(spark, data).filter("income_level IS NOT NULL")
    return profile.box_stats(
        survey, ["stress_level", "cognitive_function"], ["income_level"]
    )


@job
def health_pair_correlations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the correlation of each pair in ``RELATED_MEASURES`` and classify it as positive, negative or weak."""
    return pair_correlations(_load_health_survey(spark, data), RELATED_MEASURES)


@job
def health_scatter_density(spark: SparkSession, data: DataSource) -> DataFrame:
    """Bin each pair in ``RELATED_MEASURES`` into a 50 by 50 grid and count the points per cell."""
    points = melt_pairs(_load_health_survey(spark, data), RELATED_MEASURES)
    return profile.scatter_density(points, "a", "b", ["column_a", "column_b"])


@job
def health_column_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each column's kind, missing value count and exact distinct count."""
    return profile.column_profile(_load_health_survey(spark, data))


def _load_health_survey(spark: SparkSession, data: DataSource) -> DataFrame:
    return load(spark, data, "health_survey")
