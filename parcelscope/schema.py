"""The delivery record schema, domain constants and explicit schemas for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def fields_of(schema: StructType) -> dict[str, DataType]:
    """Map the field names of `schema` to their types, for deriving schemas with `record`."""
    return {field.name: field.dataType for field in schema}


# The five standard statuses. Each failed status maps to one reason code.
DELIVERED = "Delivered"
DELIVERED_LATE = "Delivered - Late"
DELIVERED_STATUSES = (DELIVERED, DELIVERED_LATE)
STATUS_BY_REASON = {
    "ADDR_ERR": "Failed - Wrong Address",
    "CARRIER_DELAY": "Failed - Carrier Delay",
    "CUST_UNAVAIL": "Failed - Customer Unavailable",
}
REASON_CODES = tuple(STATUS_BY_REASON)
REASON_COLUMN = "failure_reason_code"

# Fill value used during cleaning for a missing region, carrier or status.
UNKNOWN = "Unknown"

# A hotspot is a region-carrier pair. Groups below MIN_ROWS are too small for a reliable rate.
PAIR_COLUMNS = ("region", "carrier")
MIN_ROWS = 15
HOTSPOT_COUNT = 8

MONEY_TYPE = DecimalType(22, 2)

DELIVERY_SCHEMA = record(
    delivery_id=LongType(),
    order_id=LongType(),
    region=StringType(),
    carrier=StringType(),
    ship_date=DateType(),
    promised_delivery_date=DateType(),
    actual_delivery_date=DateType(),
    delivery_status=StringType(),
    failure_reason_code=StringType(),
    order_complete=StringType(),
    distance_miles=IntegerType(),
)
EXPORT_COLUMNS = tuple(DELIVERY_SCHEMA.names)
ID_COLUMNS = ("delivery_id", "order_id")
LABEL_COLUMNS = ("region", "carrier", "delivery_status")
DATE_COLUMNS = ("ship_date", "promised_delivery_date", "actual_delivery_date")

# The header name of each column in the ERP's CSV files.
EXPORT_HEADER = {
    "delivery_id": "Delivery_ID",
    "order_id": "Order_ID",
    "region": "Region",
    "carrier": "Carrier",
    "ship_date": "Ship_Date",
    "promised_delivery_date": "Promised_Delivery_Date",
    "actual_delivery_date": "Actual_Delivery_Date",
    "delivery_status": "Delivery_Status",
    "failure_reason_code": "Failure_Reason_Code",
    "order_complete": "Order_Complete",
    "distance_miles": "Distance_Miles",
}

# All-string schema for raw exports, whose numbers and dates may not parse.
TEXT_SCHEMA = record(**dict.fromkeys(EXPORT_COLUMNS, StringType()))

# IDs are strings because BI tools would sum numeric IDs or show them in scientific notation.
BI_SCHEMA = record(
    **fields_of(DELIVERY_SCHEMA) | dict.fromkeys(ID_COLUMNS, StringType())
)

# One scan as extracted from the ERP. `source_seq` is its position in file order.
SCAN_SCHEMA = record(
    source_seq=LongType(),
    **fields_of(TEXT_SCHEMA) | dict.fromkeys(ID_COLUMNS, LongType()),
    scanned_at=TimestampNTZType(),
    export_date=DateType(),
)

LINE_SCHEMA = record(file_name=StringType(), line_no=LongType(), line_text=StringType())

TABLE_SCHEMAS = {
    "raw_export": SCAN_SCHEMA,
    "deliveries": DELIVERY_SCHEMA,
    "export_lines": LINE_SCHEMA,
    "order_terms": record(
        entry_id=LongType(), order_id=LongType(), lead_days=IntegerType()
    ),
    "rate_card": record(
        entry_no=LongType(),
        failure_reason_code=StringType(),
        cost_per_failure=DecimalType(10, 2),
    ),
    "scenarios": record(
        scenario=StringType(),
        adoption=DecimalType(5, 4),
        effectiveness=DecimalType(5, 4),
        unit_cost=DecimalType(10, 2),
    ),
    "market_volumes": record(
        entry_no=LongType(),
        market=StringType(),
        region=StringType(),
        parcels_per_year=LongType(),
    ),
    "slicer_views": record(
        view_id=LongType(),
        regions=ArrayType(StringType()),
        carriers=ArrayType(StringType()),
    ),
}
