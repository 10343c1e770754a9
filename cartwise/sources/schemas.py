"""Declared schemas of the raw exports, the hand-off files and clean lines.

Inputs are always read with these schemas instead of inferring types, so a
file with a drifted column fails loudly rather than changing the results.
"""

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Current point-of-sale export layout: one row per line of a monthly export
# file, each file closed by a subtotal row.
BILL_LINES = _schema(
    ("row_no", LongType()),
    ("export_file", StringType()),
    ("calendar_month", StringType()),
    ("billing_date", TimestampNTZType()),
    ("billing_time", StringType()),
    ("bill_number", LongType()),
    ("line_seq", IntegerType()),
    ("smart_card", LongType()),
    ("plant", StringType()),
    ("plant_region", StringType()),
    ("brick", StringType()),
    ("class_code", LongType()),
    ("class_name", StringType()),
    ("family_code", LongType()),
    ("family_name", StringType()),
    ("material_code", LongType()),
    ("material_name", StringType()),
    ("product_segment", StringType()),
    ("mrp", DecimalType(12, 2)),
    ("sales_qty", DecimalType(18, 3)),
    ("gross_sales", DecimalType(18, 2)),
    ("loaded_at", TimestampNTZType()),
)

# Older export layout: the previous tool wrote dates, cards and amounts as
# text or floating point.
LEGACY_BILL_LINES = _schema(
    ("row_no", LongType()),
    ("source_file", StringType()),
    ("calendar_month", StringType()),
    ("billing_date", StringType()),
    ("billing_time", StringType()),
    ("bill_number", LongType()),
    ("line_seq", IntegerType()),
    ("smart_card", StringType()),
    ("plant", StringType()),
    ("brick", StringType()),
    ("class_name", StringType()),
    ("material_code", LongType()),
    ("material_name", StringType()),
    ("sales_qty", DoubleType()),
    ("gross_sales", DoubleType()),
)

# Segment hand-off file of an earlier segmentation run.
CARD_CLUSTERS = _schema(
    ("smart_card", LongType()),
    ("cluster", IntegerType()),
)

# Clean sales lines, the common input of every feature and interaction job.
SALES_LINES = _schema(
    ("export_file", StringType()),
    ("row_no", LongType()),
    ("calendar_month", StringType()),
    ("billing_date", TimestampNTZType()),
    ("billed_at", TimestampNTZType()),
    ("bill_id", LongType()),
    ("line_seq", IntegerType()),
    ("customer_id", LongType()),
    ("plant", StringType()),
    ("brick", StringType()),
    ("item", StringType()),
    ("family", StringType()),
    ("material", StringType()),
    ("qty", DecimalType(18, 3)),
    ("gross", DecimalType(18, 2)),
    ("loaded_at", TimestampNTZType()),
)

SALES_COLUMNS = [f.name for f in SALES_LINES.fields]

TABLE_SCHEMAS = {
    "bill_lines": BILL_LINES,
    "legacy_bill_lines": LEGACY_BILL_LINES,
    "card_clusters": CARD_CLUSTERS,
}
