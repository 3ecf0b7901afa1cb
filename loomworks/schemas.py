"""Column groups and table schemas of the sources, the warehouse and the customer report."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(15, 2)

ORDER = [
    T.StructField("order_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
]
CRAFTSMAN = [
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_address", T.StringType()),
    T.StructField("craftsman_birthday", T.DateType()),
    T.StructField("craftsman_email", T.StringType()),
]
PRODUCT = [
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_price", PRICE),
]
CUSTOMER = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("customer_birthday", T.DateType()),
    T.StructField("customer_email", T.StringType()),
]


def _field(group, name):
    return next(f for f in group if f.name == name)


def struct(*fields) -> T.StructType:
    return T.StructType(list(fields))


# The conformed order record every source layout is mapped to (19 columns, in this order).
RECORD = struct(*ORDER, *CRAFTSMAN, *PRODUCT, *CUSTOMER)
RECORD_COLUMNS = RECORD.fieldNames()

# Source tables, by the name of their file.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "wide_orders": RECORD,
    "catalogue": struct(*CRAFTSMAN, *PRODUCT),
    "catalogue_orders": struct(
        *ORDER, _field(PRODUCT, "product_id"), _field(CRAFTSMAN, "craftsman_id"), *CUSTOMER
    ),
    "norm_orders": struct(
        *ORDER, *PRODUCT, _field(CRAFTSMAN, "craftsman_id"), _field(CUSTOMER, "customer_id")
    ),
    "norm_craftsmen": struct(*CRAFTSMAN),
    "norm_customers": struct(*CUSTOMER),
    "ext_orders": struct(*ORDER, *CRAFTSMAN, *PRODUCT, _field(CUSTOMER, "customer_id")),
    "ext_customers": struct(*CUSTOMER),
}
SOURCE_TABLES = list(SOURCE_SCHEMAS)

# What an order was charged; each layout has a table of its own.
AMOUNT = struct(
    _field(ORDER, "order_id"), T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", PRICE)
)

STAMP = "load_dttm"


class Dimension:
    """A warehouse dimension: its id column, natural key and the attributes an upsert overwrites."""

    def __init__(self, name: str, kind: str, fields, key: list[str], update: list[str]):
        self.name = name
        self.kind = kind
        self.id_col = fields[0].name
        self.columns = [f.name for f in fields]
        self.key = key
        self.update = update
        self.schema = struct(*fields, T.StructField(STAMP, T.TimestampNTZType()))


CRAFTSMEN = Dimension(
    "d_craftsman",
    "craftsman",
    CRAFTSMAN,
    key=["craftsman_name", "craftsman_email"],
    update=["craftsman_address", "craftsman_birthday"],
)
PRODUCTS = Dimension(
    "d_product",
    "product",
    PRODUCT,
    key=["product_name", "product_description", "product_price"],
    update=["product_type"],
)
CUSTOMERS = Dimension(
    "d_customer",
    "customer",
    CUSTOMER,
    key=["customer_name", "customer_email"],
    update=["customer_address", "customer_birthday"],
)
DIMENSIONS = [CRAFTSMEN, PRODUCTS, CUSTOMERS]

FACT_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]
FACT_UPDATE = ["order_completion_date", "order_status"]
FACT = struct(
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField(STAMP, T.TimestampNTZType()),
)
FACT_COLUMNS = FACT.fieldNames()

# Natural keys a record needs to become a fact, in the order rejects list them.
FACT_NATURAL_KEY = [
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "customer_name",
    "customer_email",
    "order_created_date",
]

# The four statuses the report counts; matching is exact (case and spaces matter).
KNOWN_STATUSES = ["created", "in progress", "delivery", "done"]

REPORT = struct(
    T.StructField("id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("customer_address", T.StringType(), False),
    T.StructField("customer_birthday", T.DateType(), False),
    T.StructField("customer_email", T.StringType(), False),
    T.StructField("customer_money", T.DecimalType(15, 2), False),
    T.StructField("platform_money", T.LongType(), False),
    T.StructField("count_order", T.LongType(), False),
    T.StructField("avg_price_order", T.DecimalType(10, 2), False),
    T.StructField("median_time_order_completed", T.DecimalType(10, 1), True),
    T.StructField("top_product_category", T.StringType(), False),
    T.StructField("top_craftsman", T.StringType(), False),
    T.StructField("count_order_created", T.LongType(), False),
    T.StructField("count_order_in_progress", T.LongType(), False),
    T.StructField("count_order_delivery", T.LongType(), False),
    T.StructField("count_order_done", T.LongType(), False),
    T.StructField("count_order_not_done", T.LongType(), False),
    T.StructField("report_period", T.StringType(), False),
)
REPORT_COLUMNS = REPORT.fieldNames()
REPORT_VALUE_COLUMNS = REPORT_COLUMNS[1:]
REPORT_KEY = ["customer_id", "report_period"]

QUARANTINE = struct(
    *[T.StructField(f.name, f.dataType, True) for f in REPORT.fields[1:]],
    T.StructField("violations", T.ArrayType(T.StringType(), False), False),
)

CRAFTSMAN_REPORT = struct(
    T.StructField("id", T.LongType()),
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_email", T.StringType()),
    T.StructField("report_period", T.StringType()),
    T.StructField("craftsman_money", T.DecimalType(15, 2)),
    T.StructField("platform_money", T.LongType()),
    T.StructField("count_order", T.LongType()),
    T.StructField("count_customers", T.LongType()),
    T.StructField("avg_price_order", T.DecimalType(10, 2)),
    T.StructField("median_time_order_completed", T.DecimalType(10, 1)),
    T.StructField("count_order_done", T.LongType()),
    T.StructField("top_product_category", T.StringType()),
)

LOAD_LOG = struct(
    T.StructField("id", T.LongType(), False),
    T.StructField(STAMP, T.TimestampNTZType(), False),
)
