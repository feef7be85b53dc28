"""Clinical vocabularies matched against upper-cased record descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each finding to its search terms. A finding matches if any of its terms does.
Vocabulary = dict[str, tuple[str, ...]]


class WholeWord(str):
    """A term that matches only when not adjacent to an ASCII letter, digit or underscore."""


# Diagnoses included regardless of date.
CHRONIC_CONDITIONS = {
    "has_asthma": ("ASTHMA",),
    "has_copd": ("CHRONIC OBSTRUCTIVE", WholeWord("COPD"), "EMPHYSEMA"),
    "has_emphysema": ("EMPHYSEMA",),
    "has_chronic_bronchitis": ("CHRONIC BRONCHITIS",),
}

# Diagnoses included only within the lookback window.
ACUTE_CONDITIONS = {
    "recent_pneumonia": ("PNEUMONIA",),
    "recent_respiratory_infection": ("SINUSITIS", "RESPIRATORY INFECTION"),
}

# Visit types. A visit can match more than one type.
EMERGENCY_VISIT_TERMS = ("EMERGENCY",)
VISIT_TYPES = {
    "asthma_emergency_admission_count": ("EMERGENCY HOSPITAL ADMISSION FOR ASTHMA",),
    "emergency_encounter_count": EMERGENCY_VISIT_TERMS,
    "hospital_admission_count": ("INPATIENT", "HOSPITAL ADMISSION"),
    "asthma_followup_count": ("ASTHMA FOLLOW",),
}

# Reasons for a visit.
VISIT_REASONS = {
    "respiratory_reason_count": (
        "ASTHMA",
        "SINUSITIS",
        "BRONCHITIS",
        "PNEUMONIA",
        "RESPIRATORY",
    ),
}

# Drug classes. Terms match as substrings, so PREDNISOLONE also matches methylprednisolone.
DRUG_CLASSES = {
    "uses_oxygen": ("OXYGEN",),
    "uses_steroid": ("PREDNISONE", "PREDNISOLONE", "DEXAMETHASONE", "HYDROCORTISONE"),
    "uses_inhaler": (
        "ALBUTEROL",
        "SALBUTAMOL",
        "IPRATROPIUM",
        "TIOTROPIUM",
        "FORMOTEROL",
        "SALMETEROL",
        "FLUTICASONE",
        "BUDESONIDE",
        "BECLOMETHASONE",
        "INHALER",
        "BRONCHODILATOR",
    ),
    "uses_respiratory_med": (
        "THEOPHYLLINE",
        "MONTELUKAST",
        "ZAFIRLUKAST",
        "ROFLUMILAST",
    ),
}

# Diagnoses for the coarse baseline, where COPD matches as a substring rather than a whole word.
BASELINE_CONDITIONS = {
    "has_asthma": ("ASTHMA",),
    "has_copd": ("CHRONIC OBSTRUCTIVE", "COPD", "EMPHYSEMA"),
    "has_heart_failure": ("HEART FAILURE",),
    "has_hypertension": ("HYPERTENSION",),
}


def _build_contains_sql(column: str, term: str) -> str:
    contains_sql = f"contains({column}, '{term}')"
    if isinstance(term, WholeWord):
        # Check for the substring first so the regex runs only on the few candidate rows.
        return f"({contains_sql} AND {column} RLIKE '(?<![A-Za-z0-9_]){term}(?![A-Za-z0-9_])')"
    return contains_sql


def match_vocabulary(column: str, vocabulary: Vocabulary) -> dict[str, Column]:
    """Return a boolean match expression per finding for an upper-cased text column. Null text yields null."""
    return {
        name: expr(" OR ".join(_build_contains_sql(column, term) for term in terms))
        for name, terms in vocabulary.items()
    }
