"""Column names and types of the input tables."""

# Loans.
LOAN_MEASURE_COLUMNS = (
    "age",
    "experience",
    "annual_income",
    "monthly_income",
    "credit_score",
    "loan_amount",
    "loan_duration",
    "dependents",
    "monthly_debt_payments",
    "credit_utilization",
    "debt_to_income_ratio",
    "savings_balance",
    "total_assets",
    "total_liabilities",
    "net_worth",
    "base_interest_rate",
    "interest_rate",
    "monthly_loan_payment",
    "total_debt_to_income_ratio",
    "legacy_fee",
)
LOAN_HISTORY_COLUMNS = (
    "bankruptcy_history",
    "payment_history",
    "utility_bills_payment_history",
)
LOAN_NUMERIC_COLUMNS = LOAN_MEASURE_COLUMNS + LOAN_HISTORY_COLUMNS
LOAN_CATEGORICAL_COLUMNS = (
    "marital_status",
    "home_ownership_status",
    "loan_purpose",
    "employment_status",
    "education_level",
)
_LOAN_INTEGER_COLUMNS = (
    "age",
    "experience",
    "loan_duration",
    "dependents",
    *LOAN_HISTORY_COLUMNS,
)

_LOAN_TYPES = {
    "loan_id": "bigint",
    "branch_id": "bigint",
    "application_date": "string",
    **{
        name: "int" if name in _LOAN_INTEGER_COLUMNS else "double"
        for name in LOAN_NUMERIC_COLUMNS
    },
    **dict.fromkeys(LOAN_CATEGORICAL_COLUMNS, "string"),
}
APPLICATION_TYPES = {**_LOAN_TYPES, "risk_score": "double", "loan_approved": "int"}
REQUEST_TYPES = {**_LOAN_TYPES, "received_at": "timestamp_ntz"}
TEMPLATE_TYPES = {"loan_id": "bigint", "loan_approved": "double"}
SCORE_TYPES = {
    "loan_id": "bigint",
    "model_name": "string",
    "scored_at": "timestamp_ntz",
    "predicted_risk": "double",
    "approval_prob": "double",
}

# Health survey columns, in file order.
HEALTH_TYPES = {
    "gender": "string",
    "age": "double",
    "height_cm": "double",
    "weight_kg": "double",
    "blood_pressure": "string",
    "cholesterol": "double",
    "bmi": "double",
    "blood_glucose": "double",
    "bone_density": "double",
    "vision_sharpness": "double",
    "hearing_ability": "double",
    "physical_activity": "string",
    "smoking_status": "string",
    "alcohol_consumption": "string",
    "diet": "string",
    "chronic_diseases": "string",
    "medication_use": "string",
    "family_history": "string",
    "cognitive_function": "double",
    "mental_health": "string",
    "sleep_pattern": "string",
    "stress_level": "double",
    "pollution_exposure": "double",
    "sun_exposure": "double",
    "education_level": "string",
    "income_level": "string",
}

MUSHROOM_FEATURES = (
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_surface_below_ring",
    "stalk_color_above_ring",
    "stalk_color_below_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "spore_print_color",
    "population",
    "habitat",
)
BOARD_CELLS = tuple(f"v{number}" for number in range(1, 10))
STUDENT_FEATURES = ("stg", "scg", "str", "lpr", "peg")

# Motion sensors: feature vector length and activity codes.
SENSOR_FEATURE_COUNT = 561
ACTIVITIES = {
    1: "walking",
    2: "upstairs",
    3: "downstairs",
    4: "sitting",
    5: "standing",
    6: "lying",
}
