"""Table names and declared schemas for the raw and warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
FRACTION = DecimalType(3, 2)

CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
RAW_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

ORDER_UPDATES = "order_updates"
PRICE_CHANGES = "price_changes"
ORDER_CSV_RECORDS = "order_csv_records"
ORDER_ARRIVALS = "order_arrivals"
LINE_ARRIVALS = "line_arrivals"

FACT_ORDERS = "fact_orders"
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
WAREHOUSE_TABLES = (FACT_ORDERS, DIM_CUSTOMERS, DIM_PRODUCTS)

FACT_ORDER_LINES = "fact_order_lines"
FACT_TABLES = (FACT_ORDERS, FACT_ORDER_LINES)


class SchemaError(ValueError):
    """Raised when a table is incompatible with its declared schema."""


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_COLUMNS = dict(
    order_id=LONG,
    customer_id=LONG,
    order_date=DATE,
    status=STRING,
    shipping_address=STRING,
    payment_method=STRING,
    delivery_date=DATE,
    is_gift=BOOLEAN,
)

SCHEMAS = {
    CUSTOMERS: schema_of(
        customer_id=LONG,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        phone=STRING,
        city=STRING,
        state=STRING,
        zip_code=STRING,
        signup_date=DATE,
        customer_segment=STRING,
        is_active=BOOLEAN,
    ),
    PRODUCTS: schema_of(
        product_id=LONG,
        product_name=STRING,
        category=STRING,
        sub_category=STRING,
        price=PRICE,
        cost=PRICE,
        stock_quantity=INT,
        supplier=STRING,
        rating=DOUBLE,
        review_count=INT,
        created_at=DATE,
    ),
    ORDERS: schema_of(**_ORDER_COLUMNS),
    ORDER_ITEMS: schema_of(
        order_item_id=LONG,
        order_id=LONG,
        product_id=LONG,
        quantity=INT,
        unit_price=PRICE,
        discount_percent=FRACTION,
        total_amount=AMOUNT,
    ),
    ORDER_UPDATES: schema_of(
        update_id=LONG,
        changed_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        is_deleted=BOOLEAN,
        **_ORDER_COLUMNS,
    ),
    PRICE_CHANGES: schema_of(
        change_id=LONG, product_id=LONG, effective_date=DATE, price=PRICE, cost=PRICE
    ),
    ORDER_CSV_RECORDS: schema_of(record_id=LONG, file_name=STRING, record_text=STRING),
    ORDER_ARRIVALS: schema_of(order_id=LONG, received_at=TIMESTAMP_NTZ),
    LINE_ARRIVALS: schema_of(order_item_id=LONG, received_at=TIMESTAMP_NTZ),
    FACT_ORDERS: schema_of(
        order_id=LONG,
        customer_id=LONG,
        order_date=DATE,
        status=STRING,
        payment_method=STRING,
        total_amount=AMOUNT,
        item_count=LONG,
    ),
    DIM_CUSTOMERS: schema_of(
        customer_id=LONG,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        city=STRING,
        state=STRING,
        customer_segment=STRING,
        total_orders=LONG,
        total_spent=AMOUNT,
        rfm_segment=STRING,
        days_since_last_order=INT,
    ),
    DIM_PRODUCTS: schema_of(
        product_id=LONG,
        product_name=STRING,
        category=STRING,
        sub_category=STRING,
        price=PRICE,
        cost=PRICE,
        rating=DOUBLE,
        review_count=INT,
        revenue=AMOUNT,
        units_sold=LONG,
        profit=AMOUNT,
        profit_margin=DOUBLE,
    ),
}


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Cast the columns of ``df`` to their declared types and drop undeclared columns.

    Casts within a type family are allowed, such as float to decimal or timestamp to date. A missing
    column or an incompatible type (a zip code stored as a number) raises ``SchemaError``.
    A number that does not fit its declared type, such as a price of 1.2345, fails the job that
    reads it rather than being rounded.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    if df.schema == schema:
        return df
    casts = {
        field.name: _cast_lossless(field, actual_types[field.name], table_name)
        for field in schema
        if isinstance(actual_types[field.name], NumericType)
        and actual_types[field.name] != field.dataType
    }
    return (df.withColumns(casts) if casts else df).to(schema)


def _cast_lossless(
    field: StructField, actual_type: DataType, table_name: str
) -> Column:
    """Cast a numeric column to its declared type, failing on values that do not round-trip."""
    original = col(field.name)
    if isinstance(actual_type, IntegralType) and field.dataType == LONG:
        return original.cast(LONG)
    converted = original.try_cast(field.dataType)
    message = (
        f"{table_name}: {field.name} is {field.dataType.simpleString()} and can't hold "
    )
    error = raise_error(concat(lit(message), original.cast("string")))
    return when(
        converted.try_cast(actual_type).eqNullSafe(original), converted
    ).otherwise(error)


def _is_compatible(actual_type: DataType, declared_type: DataType) -> bool:
    families = (_type_family(actual_type), _type_family(declared_type))
    return families[0] in (families[1], "void") or families == ("whole", "fractional")


def _type_family(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        is_integral = (
            isinstance(data_type, IntegralType)
            or getattr(data_type, "scale", None) == 0
        )
        return "whole" if is_integral else "fractional"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "datetime"
    return data_type.typeName()
