"""Names and fixed rules of the diabetes-screening schema.

The 21 indicator names below are the model's feature order and the field order
of the JSON messages; they must match the survey export exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 21 survey indicators, in feature-vector and message-field order.
INDICATORS: tuple[str, ...] = (
    "HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke",
    "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies",
    "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost", "GenHlth",
    "MentHlth", "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income",
)

# The outcome column as exported, and its name after preparation.
RAW_LABEL = "Diabetes_binary"
LABEL = "DiabetesBinary"

# Key of a survey answer sheet.
SURVEY_KEY = "resp_id"

# Weights of the fixed risk score used as a checkable stand-in model:
# 12*HighBP + 8*HighChol + BMI + 6*GenHlth + 2*Age - Income + 5*HeartDiseaseorAttack.
RISK_WEIGHTS: dict[str, int] = {
    "HighBP": 12,
    "HighChol": 8,
    "BMI": 1,
    "GenHlth": 6,
    "Age": 2,
    "Income": -1,
    "HeartDiseaseorAttack": 5,
}

# A record scores positive under the fixed rule when its risk reaches this value.
RISK_THRESHOLD = 80


def risk_score(prefix: str = "") -> Column:
    """The risk score as a Spark expression over indicator columns."""
    terms = [F.col(prefix + name) * F.lit(w) for name, w in RISK_WEIGHTS.items()]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def risk_sql(prefix: str = "") -> str:
    """The risk score as SQL text, for SQL transformers and reference queries."""
    parts = []
    for name, w in RISK_WEIGHTS.items():
        parts.append(f"{w} * {prefix}{name}" if w != 1 else f"{prefix}{name}")
    return " + ".join(parts).replace("+ -1 * ", "- ")
