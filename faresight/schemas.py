"""Column lists, declared types and missing-value spellings used by the loaders."""

from __future__ import annotations

# The 18 columns of a monthly yellow trip CSV file, in their declared order.
YELLOW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Declared yellow column types: nullable 64-bit integers, zone-less timestamps, one text flag;
# every other declared column is a double.
YELLOW_INTEGER_COLUMNS = {
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
}
YELLOW_TIMESTAMP_COLUMNS = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
YELLOW_STRING_COLUMNS = {"store_and_fwd_flag"}


def yellow_type(column: str) -> str:
    """Spark SQL type name of a declared yellow column."""
    if column in YELLOW_INTEGER_COLUMNS:
        return "bigint"
    if column in YELLOW_TIMESTAMP_COLUMNS:
        return "timestamp_ntz"
    if column in YELLOW_STRING_COLUMNS:
        return "string"
    return "double"


# Text spellings that CSV readers treat as a missing value by default (pandas' list).
# Comparison is exact: case and surrounding spaces matter.
MISSING_MARKERS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# The same list without the empty string, for reports that count empties separately.
MISSING_MARKER_WORDS = [m for m in MISSING_MARKERS if m]

# Money parts of a green trip that add up to its amount charged.
GREEN_AMOUNT_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "cbd_congestion_fee",
]

# Input tables of the trip data set, by name.
TRIP_TABLES = [
    "green_trips",
    "taxi_zones",
    "yellow_csv_lines",
    "yellow_deliveries",
    "folder_files",
    "run_requests",
]
