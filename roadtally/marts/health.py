"""Station health ratings for maintenance planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.numbers import bucketize, percent
from roadtally.quality.gaps import monthly_note_coverage

# Each station-month is assigned the first matching state.
_MONTH_STATE_SQL = """CASE
    WHEN adt_value IS NULL AND is_winter_closing THEN 'closed'
    WHEN adt_value IS NULL AND covered_days > 0 THEN 'outage'
    WHEN adt_value IS NULL THEN 'unexplained'
    WHEN adt_value = 0 THEN 'zero'
    WHEN is_estimate THEN 'estimated'
    ELSE 'measured'
END"""

# Weight of each state relative to a measured month. Planned closures are excluded from the score,
# and a reported outage is penalized less than an unexplained gap.
MONTH_STATE_SCORES = {
    "measured": 1.0,
    "estimated": 0.75,
    "zero": 0.5,
    "outage": 0.25,
    "unexplained": 0.0,
}

# A counter is flagged as stuck if it has at least this many monthly readings and all of them are identical.
STUCK_AFTER_MONTHS = 6

RATING_THRESHOLDS = {50: "critical", 80: "poor", 95: "fair"}
BEST_RATING = "good"

_ACTION_SQL = """CASE
    WHEN is_stuck OR measured_months + estimated_months + zero_months = 0 THEN 'replace counter'
    WHEN unexplained_months + zero_months > 0 THEN 'inspect on site'
    WHEN outage_months > 0 THEN 'confirm repair'
    WHEN estimated_months > 0 THEN 'check estimates'
    ELSE 'none'
END"""


def station_health(readings: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each station's month counts by state, days covered by notes, 0-100 score and maintenance action."""
    station_months = readings.join(
        monthly_note_coverage(notes), ["station_id", "month_num"], "left"
    )
    stations = (
        station_months.withColumn("state", F.expr(_MONTH_STATE_SQL))
        .groupBy("station_id", "station_name", "canton", "road")
        .agg(
            *(
                F.expr(f"int(count_if(state = '{state}')) AS {state}_months")
                for state in (*MONTH_STATE_SCORES, "closed")
            ),
            F.expr("int(coalesce(sum(covered_days), 0)) AS disturbed_days"),
            F.expr(
                f"count(adt_value) >= {STUCK_AFTER_MONTHS} AND min(adt_value) = max(adt_value) AS is_stuck"
            ),
        )
    )
    weighted_sum_sql = " + ".join(
        f"{weight}D * {state}_months" for state, weight in MONTH_STATE_SCORES.items()
    )
    score = percent(
        F.expr(f"if(is_stuck, 0D, {weighted_sum_sql})"), F.expr("12 - closed_months"), 1
    )
    return stations.withColumn("health_score", F.zeroifnull(score)).withColumns(
        {
            "health_rating": bucketize("health_score", RATING_THRESHOLDS, BEST_RATING),
            "maintenance_action": F.expr(_ACTION_SQL),
        }
    )
