"""Schema definitions for the input tables and for the warehouse tables that downstream jobs depend on."""

from pyspark.sql import DataFrame

from roadtally.domain import VALUE_COLUMNS

type Schema = dict[str, str]


def _columns_of_type(data_type: str, names: str) -> Schema:
    return dict.fromkeys(names.split(), data_type)


STATION = {"station_id": "bigint"} | _columns_of_type(
    "string", "station_name canton road"
)
BULLETIN_SCHEMA = (
    STATION | {"metric_type": "string"} | dict.fromkeys(VALUE_COLUMNS, "double")
)
NOTES_SCHEMA = {"station_id": "bigint"} | _columns_of_type(
    "string", "station_name gap_from gap_until notes"
)

INPUT_TABLES: dict[str, Schema] = {
    "bulletin_files": {
        "file_id": "bigint",
        **_columns_of_type("string", "file_name kind office"),
        "delivered_at": "timestamp",
    },
    "bulletin_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_bytes": "binary",
    },
    "annual_results": BULLETIN_SCHEMA,
    "adtwithclasses": BULLETIN_SCHEMA,
    "station_notes": NOTES_SCHEMA,
    "monthly_feed": {
        **_columns_of_type("bigint", "reading_id station_id"),
        "metric_type": "string",
        **_columns_of_type("int", "traffic_year month_num"),
        "adt_value": "double",
        **_columns_of_type("timestamp", "issued_at received_at"),
    },
    "past_forecasts": {
        "station_id": "bigint",
        **_columns_of_type("string", "model_version target station_name canton"),
        **_columns_of_type("double", "actual predicted"),
    },
    "training_runs": {
        **_columns_of_type("bigint", "run_id session_id"),
        "started_at": "timestamp",
        **_columns_of_type("string", "target model_type status"),
        "params": "array<struct<name:string,value:string>>",
        **_columns_of_type("double", "cv_mae mae rmse r2"),
    },
    "gate_reports": {"report_id": "bigint", "report_json": "string"},
}

_CLASSIFIED_STATION_FIELDS = STATION | {
    "road_category": "string",
    "is_romandy": "boolean",
}
_MONTH_FIELDS = {"month_num": "int"} | _columns_of_type(
    "string", "month_name quarter season"
)
_MODEL_FIELDS = {
    **_columns_of_type(
        "double",
        "adt_jan adt_feb adt_mar adt_apr adt_may adt_jun adt_jul adt_aug adt_sep",
    ),
    **_columns_of_type(
        "double",
        "summer_peak_ratio weekday_weekend_ratio hgv_pct_jul winter_depression_ratio",
    ),
    **_columns_of_type("double", "mean_adt_jan_sep adt_oct adt_nov adt_dec"),
    **_columns_of_type("int", "canton_code road_type_code is_romandy_int"),
}

# Required columns for each warehouse table. Extra columns are allowed, such as the source file of a raw row.
WAREHOUSE_TABLES: dict[str, Schema] = {
    "raw.annual_results": BULLETIN_SCHEMA,
    "raw.adtwithclasses": BULLETIN_SCHEMA,
    "raw.station_notes": NOTES_SCHEMA,
    "staging.stg_stations": {
        **_CLASSIFIED_STATION_FIELDS,
        "station_name_clean": "string",
        "months_with_data": "int",
        **_columns_of_type(
            "boolean", "has_data_gaps has_winter_closing has_estimated_months"
        ),
        "annual_adt": "double",
    },
    "staging.stg_monthly_traffic": {
        **_CLASSIFIED_STATION_FIELDS,
        **_MONTH_FIELDS,
        "metric_type": "string",
        "months_with_data": "int",
        "adt_value": "double",
    },
    "mart.traffic_features": {
        **_CLASSIFIED_STATION_FIELDS,
        **_MODEL_FIELDS,
        "months_with_data": "int",
        **_columns_of_type("double", "peak_month_adt trough_month_adt"),
    },
    "mart.predictions": {
        **_CLASSIFIED_STATION_FIELDS,
        **_MODEL_FIELDS,
        **_columns_of_type(
            "double",
            "annual_adt_2025 pred_oct pred_nov pred_dec pred_q4_avg adt_2026_est growth_rate_used",
        ),
        **_columns_of_type("string", "prediction_date model_version"),
    },
    "ml.training_runs": INPUT_TABLES["training_runs"],
}


class SchemaError(ValueError):
    """Raised when a required column is missing from a DataFrame or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def check_schema(table: str, df: DataFrame) -> None:
    """Raise :class:`SchemaError` if any of the warehouse table's required columns is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in WAREHOUSE_TABLES.get(table, {}).items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"refusing to write {table}: {'; '.join(mismatches)}")
