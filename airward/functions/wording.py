"""Templates and formatting helpers for user-facing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    format_string,
    lit,
    try_element_at,
    when,
)

# Recommended actions per risk level; %s is a placeholder for the dominant pollutant.
ADVICE = {
    "high": (
        "Keep indoors and put off hard exercise until %s comes down.",
        "Carry your rescue inhaler wherever you go.",
        "Call your care team if you wheeze, feel short of breath or have a tight chest.",
    ),
    "medium": (
        "Keep time outdoors short for as long as %s stays up.",
        "Do not skip your controller medication.",
        "Watch how you feel, and seek care if it gets worse.",
    ),
    "low": (
        "The air poses little risk, so go about your day as usual.",
        "Keep to your regular medication.",
        "Look at your risk again tomorrow.",
    ),
}

# Phrases used in verdict text for each pollutant severity.
SEVERITY_PHRASES = {
    "high": "is high",
    "medium": "is elevated",
    "low": "is within normal range",
}


def lookup(key: Column, mapping: dict) -> Column:
    """Look up a key in a small literal map, returning null if the key is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), key
    )


def join_flag_names(
    flag_labels: dict[str, str], separator: str, default: str
) -> Column:
    """Concatenate the labels of flag columns equal to 1 in the given order, or return `default` if none are set."""
    joined_labels = concat_ws(
        separator, *[when(col(flag) == 1, label) for flag, label in flag_labels.items()]
    )
    return when(joined_labels == "", default).otherwise(joined_labels)


def format_template(template: str, *values: Column | str) -> Column:
    """Replace each %s in the template with a column value, using 'n/a' for null."""
    columns = [col(value) if isinstance(value, str) else value for value in values]
    return format_string(
        template, *[coalesce(column.cast("string"), lit("n/a")) for column in columns]
    )


def build_advice(level: Column, pollutant: Column) -> Column:
    """Build three lines of recommended actions for a risk level. Unknown levels fall back to 'low'."""
    advice_by_level = {
        name: format_string("\n".join(lines), pollutant)
        for name, lines in ADVICE.items()
    }
    return (
        when(level == "high", advice_by_level["high"])
        .when(level == "medium", advice_by_level["medium"])
        .otherwise(advice_by_level["low"])
    )
