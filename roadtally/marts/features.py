"""Build the station feature matrix, with January to September as inputs and October to December as targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.domain import MONTH_COLUMNS, MONTH_NAMES
from roadtally.functions.literals import map_lookup
from roadtally.functions.numbers import (
    count_non_null,
    percent,
    safe_divide,
    sum_non_null,
)
from roadtally.functions.stations import in_region, road_category
from roadtally.operators.reshape import pivot_metrics

MONTH_ADT_COLUMNS = tuple(f"adt_{name[:3].lower()}" for name in MONTH_NAMES)
KNOWN_MONTHS = MONTH_ADT_COLUMNS[:9]
TARGETS = MONTH_ADT_COLUMNS[9:]
ENGINEERED_FEATURES = (
    "summer_peak_ratio",
    "weekday_weekend_ratio",
    "hgv_pct_jul",
    "winter_depression_ratio",
    "mean_adt_jan_sep",
)
FEATURE_COLUMNS = (
    *KNOWN_MONTHS,
    *ENGINEERED_FEATURES,
    "canton_code",
    "road_type_code",
    "is_romandy_int",
)

# A station needs data for at least this many of the nine input months to be used for modelling.
MIN_KNOWN_MONTHS = 7

# canton_code is the 1-based index in this list; all other cantons get 0. Saved models depend on the order.
ENCODED_CANTONS = "VD GE NE FR JU VS BE AG ZH LU BS BL SG GR TI SO TG SH".split()

# Fill values for null months when computing the peak and the trough.
PEAK_FLOOR, TROUGH_CEILING = 0, 999999


def build_station_features(
    annual: DataFrame, classes: DataFrame | None = None
) -> DataFrame:
    """Return one row per station with its monthly ADT and model features, without filtering on completeness.

    The main bulletin rarely lists heavy goods vehicles, which leaves ``hgv_pct_jul`` at 0. Pass the vehicle-class
    bulletin as ``classes`` to fill in the missing values.
    """
    month_aliases = ", ".join(
        f"{column} AS {name}" for column, name in zip(MONTH_COLUMNS, MONTH_ADT_COLUMNS)
    )
    july = F.col("adt_07")
    stations = pivot_metrics(
        annual,
        own=("ADT", F.expr(f"struct(station_name, canton, road, {month_aliases})")),
        awt_jul=("AWT", july),
        hgv_jul=("ADT HGV", july),
    ).select("station_id", "own.*", "awt_jul", "hgv_jul")
    if classes is not None:
        class_hgv = pivot_metrics(classes, class_hgv_jul=("ADT HGV", july))
        stations = stations.join(class_hgv, "station_id", "left")
        stations = stations.withColumn(
            "hgv_jul", F.coalesce("hgv_jul", "class_hgv_jul")
        )
    return with_engineered_features(stations).withColumn(
        "months_with_data", count_non_null(MONTH_ADT_COLUMNS)
    )


def feature_matrix(annual: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Return features and targets from :func:`build_station_features` for stations with enough input months."""

    def coalesce_months_sql(fill_value: int) -> str:
        return ", ".join(f"coalesce({month}, {fill_value}D)" for month in KNOWN_MONTHS)

    return (
        build_station_features(annual, classes)
        .filter(f"months_known >= {MIN_KNOWN_MONTHS}")
        .selectExpr(
            "station_id",
            "station_name",
            "canton",
            "road",
            *FEATURE_COLUMNS,
            *TARGETS,
            "road_category",
            "is_romandy",
            "months_with_data",
            f"greatest({coalesce_months_sql(PEAK_FLOOR)}) AS peak_month_adt",
            f"least({coalesce_months_sql(TROUGH_CEILING)}) AS trough_month_adt",
        )
    )


def with_engineered_features(stations: DataFrame) -> DataFrame:
    """Add ``months_known`` and the engineered features. Training and live scoring share this definition.

    ``stations`` must have the ``KNOWN_MONTHS`` columns, ``canton``, ``road``, and July's working-day and heavy goods
    traffic as ``awt_jul`` and ``hgv_jul``. In ratios, a null numerator is treated as 0 and a null denominator gives null.
    """
    months_known = count_non_null(KNOWN_MONTHS)
    total_adt = sum_non_null(KNOWN_MONTHS)
    canton_codes = {
        canton: code for code, canton in enumerate(ENCODED_CANTONS, start=1)
    }
    return stations.withColumns(
        {
            "months_known": months_known,
            "summer_peak_ratio": safe_divide(
                F.expr("coalesce(adt_jul, 0D)"), "adt_jan", 3
            ),
            "weekday_weekend_ratio": safe_divide(
                F.expr("coalesce(awt_jul, 0D)"), "adt_jul", 3
            ),
            "hgv_pct_jul": percent(F.expr("coalesce(hgv_jul, 0D)"), "adt_jul", 2),
            "winter_depression_ratio": safe_divide(
                F.expr("coalesce(adt_jan, 0D)") * months_known, total_adt, 3
            ),
            "mean_adt_jan_sep": safe_divide(total_adt, months_known),
            "canton_code": F.zeroifnull(map_lookup("canton", canton_codes)),
            "road_category": road_category(),
            "road_type_code": (road_category() == "Motorway").cast("int"),
            "is_romandy": in_region(),
            "is_romandy_int": in_region().cast("int"),
        }
    )
