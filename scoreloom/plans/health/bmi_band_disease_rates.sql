WITH measured AS (SELECT bmi, chronic_diseases FROM health_survey WHERE isfinite(bmi)),
bands (band, low_bmi, high_bmi) AS (
    SELECT 'above_p75', quantile_cont(bmi, 0.75), NULL::DOUBLE FROM measured
    UNION ALL SELECT 'p30_to_p60', quantile_cont(bmi, 0.3), quantile_cont(bmi, 0.6) FROM measured
),
rates AS (
    SELECT bands.*, count(bmi) AS n_rows, count(chronic_diseases) AS n_ill, n_ill / nullif(n_rows, 0) AS ill_rate
    FROM bands LEFT JOIN measured ON if(band = 'above_p75', bmi > low_bmi, bmi BETWEEN low_bmi AND high_bmi)
    GROUP BY band, low_bmi, high_bmi
)
SELECT own.*, own.ill_rate > other.ill_rate AS is_higher
FROM rates own JOIN rates other ON own.band <> other.band
