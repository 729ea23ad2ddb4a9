"""Pump record schemas, column groups and placeholder values for missing data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "id"
LABEL = "status_group"

# Sorted alphabetically, which is also the order used for probabilities and tie-breaking.
CLASSES = ["functional", "needs repair", "not working"]
FUNCTIONAL, NEEDS_REPAIR, NOT_WORKING = CLASSES

_WHOLE = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()

_PUMP_TYPES = {
    "id": _WHOLE,
    "amount": _REAL,
    "date_recorded": _TEXT,
    "funder": _TEXT,
    "gps_height": _WHOLE,
    "installer": _TEXT,
    "longitude": _REAL,
    "latitude": _REAL,
    "wpt_name": _TEXT,
    "num_private": _WHOLE,
    "basin": _TEXT,
    "subvillage": _TEXT,
    "region": _TEXT,
    "region_code": _WHOLE,
    "district_code": _WHOLE,
    "lga": _TEXT,
    "ward": _TEXT,
    "population": _WHOLE,
    "public_meeting": _FLAG,
    "recorded_by": _TEXT,
    "scheme_management": _TEXT,
    "scheme_name": _TEXT,
    "permit": _FLAG,
    "construction_year": _WHOLE,
    "extraction_type": _TEXT,
    "extraction_type_group": _TEXT,
    "extraction_type_class": _TEXT,
    "management": _TEXT,
    "management_group": _TEXT,
    "payment": _TEXT,
    "payment_type": _TEXT,
    "water_quality": _TEXT,
    "quality_group": _TEXT,
    "quantity": _TEXT,
    "quantity_group": _TEXT,
    "water_source": _TEXT,
    "source_type": _TEXT,
    "source_class": _TEXT,
    "waterpoint_type": _TEXT,
    "waterpoint_type_group": _TEXT,
}


def _build_schema(types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PUMP_SCHEMA = _build_schema(_PUMP_TYPES)
STATUS_SCHEMA = _build_schema({KEY: _WHOLE, LABEL: _TEXT})
REPORT_SCHEMA = _build_schema(
    {
        "report_id": _WHOLE,
        "reported_at": TimestampNTZType(),
        **_PUMP_TYPES,
        LABEL: _TEXT,
    }
)
LINE_SCHEMA = _build_schema(
    {
        "line_id": _WHOLE,
        "file_kind": _TEXT,
        "file_name": _TEXT,
        "line_no": IntegerType(),
        "line_text": _TEXT,
    }
)
CSV_CHUNK_SCHEMA = _build_schema(
    {
        "file_id": _WHOLE,
        "file_name": _TEXT,
        "piece_no": IntegerType(),
        "piece_text": _TEXT,
    }
)

# Sort key that orders a pump's reports from earliest to latest.
REPORT_ORDER = ["reported_at", "report_id"]

PUMP_COLUMNS = list(_PUMP_TYPES)
ATTRIBUTES = [name for name in PUMP_COLUMNS if name != KEY]
NUMERIC_COLUMNS = [name for name in ATTRIBUTES if _PUMP_TYPES[name] in (_WHOLE, _REAL)]
TEXT_COLUMNS = [name for name in ATTRIBUTES if _PUMP_TYPES[name] == _TEXT]
COORDINATES = ["longitude", "latitude"]

# Excluded from all models: free text, fine-grained locations, and duplicates or coarser versions of other columns.
UNUSED_COLUMNS = [
    "wpt_name",
    "num_private",
    "subvillage",
    "region",
    "district_code",
    "lga",
    "ward",
    "scheme_name",
    "extraction_type_group",
    "extraction_type_class",
    "quality_group",
    "quantity_group",
    "source_type",
    "waterpoint_type_group",
]
FEATURE_COLUMNS = [name for name in ATTRIBUTES if name not in UNUSED_COLUMNS]
NUMERIC_FEATURES = [name for name in FEATURE_COLUMNS if name in NUMERIC_COLUMNS]
NON_NUMERIC_FEATURES = [name for name in FEATURE_COLUMNS if name not in NUMERIC_COLUMNS]
CATEGORICAL_FEATURES = [
    name for name in NON_NUMERIC_FEATURES if name != "date_recorded"
]

# Placeholders that survey forms and GPS devices record when a measurement is missing.
NEAR_ZERO_LATITUDE = -2e-08
PLACEHOLDERS = {
    "longitude": [0.0],
    "latitude": [0.0, NEAR_ZERO_LATITUDE],
    "construction_year": [0],
    "gps_height": [0],
    "population": [0],
}

# Columns with more distinct values than this are not one-hot encoded.
MAX_CATEGORIES = 50
SEED = 42
