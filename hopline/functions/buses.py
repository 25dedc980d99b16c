"""Bus id cleaning and delay and speed classification rules shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that exporters write for a missing id.
MISSING_IDS = ["", "nan", "None"]
# Minimum delay in minutes (inclusive) for each class.
DELAY_CLASSES = {"Delayed": 4.0, "Moderate": 1.5}
ON_TIME = "On Time"
# Speed ranges in km/h: lower bound exclusive, upper bound inclusive.
SPEED_CATEGORIES = {"low": (0, 20), "medium": (20, 40), "high": (40, 60)}
UNCLASSIFIED = "unclassified"


def nullify_missing_bus_id(trimmed_id: Column) -> Column:
    """Replace missing-id placeholders with null. The id must already be trimmed."""
    return F.when(~trimmed_id.isin(MISSING_IDS), trimmed_id)


def delay_class(delay_min: Column) -> Column:
    return F.coalesce(
        *[
            F.when(delay_min >= threshold, name)
            for name, threshold in DELAY_CLASSES.items()
        ],
        F.lit(ON_TIME)
    )


def speed_category(speed: Column) -> Column:
    cases = [
        F.when((speed > low) & (speed <= high), name)
        for name, (low, high) in SPEED_CATEGORIES.items()
    ]
    return F.coalesce(*cases, F.lit(UNCLASSIFIED))
