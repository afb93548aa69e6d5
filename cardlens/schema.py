"""Table names, schemas, natural keys and string length limits."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(10, 2)
MONEY = DecimalType(20, 2)
PERCENT = DecimalType(10, 2)
LARGE_PERCENT = DecimalType(20, 2)
COORDINATE = DecimalType(9, 6)

STAGING_TABLE = "staging_transactions"
CUSTOMER_TABLE = "dim_customer"
MERCHANT_TABLE = "dim_merchant"
DATE_TABLE = "dim_date"
FACT_TABLE = "fact_transactions"
ARCHIVE_TABLE = "export_lines"

DIMENSION_TABLES = (CUSTOMER_TABLE, MERCHANT_TABLE, DATE_TABLE)

# Partition column of tables written by streaming jobs.
BATCH_ID = "batch_id"


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Archive of delivered CSV files, one row per line.
ARCHIVE_SCHEMA = nullable_schema(
    file_id=LongType(),
    line_no=LongType(),
    delivered_at=TimestampNTZType(),
    line_text=StringType(),
)

# Fields of a delivered CSV line in file order, excluding the leading row index.
STAGING_SCHEMA = nullable_schema(
    trans_datetime=StringType(),
    cc_num=LongType(),
    merchant=StringType(),
    category=StringType(),
    amt=AMOUNT,
    first_name=StringType(),
    last_name=StringType(),
    gender=StringType(),
    street=StringType(),
    city=StringType(),
    state=StringType(),
    zip=IntegerType(),
    lat=COORDINATE,
    lng=COORDINATE,
    city_pop=IntegerType(),
    job=StringType(),
    dob=StringType(),
    trans_num=StringType(),
    unix_time=LongType(),
    merch_lat=COORDINATE,
    merch_lng=COORDINATE,
    is_fraud=IntegerType(),
)

# The four star schema tables. The first column of each is its primary key.
STAR_SCHEMAS = {
    CUSTOMER_TABLE: nullable_schema(
        customer_id=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        gender=StringType(),
        date_of_birth=DateType(),
        job=StringType(),
        street=StringType(),
        city=StringType(),
        state=StringType(),
        lat=COORDINATE,
        lng=COORDINATE,
        city_pop=IntegerType(),
    ),
    MERCHANT_TABLE: nullable_schema(
        merchant_id=LongType(),
        merchant_name=StringType(),
        category=StringType(),
        merch_lat=COORDINATE,
        merch_lng=COORDINATE,
    ),
    DATE_TABLE: nullable_schema(
        date_id=LongType(),
        full_date=TimestampNTZType(),
        year=ShortType(),
        month=ByteType(),
        day=ByteType(),
        hour=ByteType(),
        weekday=StringType(),
        is_weekend=ByteType(),
    ),
    FACT_TABLE: nullable_schema(
        transaction_id=LongType(),
        customer_id=LongType(),
        merchant_id=LongType(),
        date_id=LongType(),
        amount=AMOUNT,
        trans_num=StringType(),
        is_fraud=ByteType(),
    ),
}

# Natural keys. The most selective column comes first so that sorts resolve most comparisons on its prefix.
CUSTOMER_KEY = ["street", "last_name", "first_name"]
MERCHANT_KEY = ["merchant", "category"]
STORED_MERCHANT_KEY = ["merchant_name", "category"]

# Maximum string length, in code points, for each column of the typed star schema.
TEXT_LIMITS = {
    "first_name": 50,
    "last_name": 50,
    "gender": 1,
    "job": 100,
    "street": 150,
    "city": 100,
    "state": 2,
    "merchant_name": 150,
    "category": 80,
    "weekday": 10,
    "trans_num": 50,
}

# Default values in the typed star schema, used when an insert omits the column.
COLUMN_DEFAULTS = {"is_weekend": 0, "is_fraud": 0}
