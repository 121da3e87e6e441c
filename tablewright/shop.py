"""Table specs, sequences and input feed schemas for the order database.

customers 1--< orders 1--< order_items >--1 products
        cascade      cascade         restrict        (ON DELETE action)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.schema import NOW, Field, ForeignKey, TableSpec

ID = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP_LTZ = TimestampType()
PRICE = DecimalType(10, 2)
ORDER_TOTAL = DecimalType(12, 2)

_CREATED_AT = Field("created_at", TIMESTAMP_NTZ, default=NOW)
_UPDATED_AT = Field("updated_at", TIMESTAMP_NTZ, default=NOW)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", ID),
        Field("first_name", TEXT, limit=100, editable=True),
        Field("last_name", TEXT, limit=100, editable=True),
        Field("email", TEXT, limit=320),
        Field("phone", TEXT, required=False, limit=20, editable=True),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    unique=("email",),
    indexes=(("email",), ("last_name",)),
    issues_keys=True,
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", ID),
        Field("product_name", TEXT, limit=200, editable=True),
        Field("description", TEXT, required=False, editable=True),
        Field("price", PRICE, editable=True),
        Field("stock_quantity", INT, default=0),
        Field("is_active", BOOLEAN, default=True, editable=True),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    indexes=(("is_active", "product_name"), ("product_name",)),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", ID),
        Field("customer_id", ID),
        Field("order_date", TIMESTAMP_NTZ, default=NOW),
        Field("total_amount", ORDER_TOTAL),
        Field("status", TEXT, limit=20, default="pending", editable=True),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS, cascade=True),),
    indexes=(("customer_id", "status"), ("order_date",), ("status", "order_date")),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_item_id", ID),
        Field("order_id", ID),
        Field("product_id", ID),
        Field("quantity", INT),
        Field("unit_price", PRICE),
        _CREATED_AT,
    ),
    foreign_keys=(
        ForeignKey("order_id", ORDERS, cascade=True),
        ForeignKey("product_id", PRODUCTS, cascade=False),
    ),
    indexes=(("order_id", "product_id"),),
    issues_keys=True,
)

# In dependency order: parent tables come before their children.
SHOP = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

USERS = TableSpec(
    "users",
    (
        Field("user_id", ID),
        Field("username", TEXT, limit=255),
        Field("email", TEXT, limit=320),
        Field("password_hash", TEXT),
        Field("profile", TEXT, required=False),
        Field("created_at", TIMESTAMP_LTZ, required=False, default=NOW),
        Field("updated_at", TIMESTAMP_LTZ, required=False, default=NOW),
    ),
    unique=("username", "email"),
    issues_keys=True,
)

SHORT_USERS = TableSpec(
    "short_users",
    (
        Field("user_id", ID),
        Field("username", TEXT, limit=100),
        Field("email", TEXT),
        _CREATED_AT,
    ),
    unique=("username",),
    issues_keys=True,
)


@dataclass(frozen=True)
class NumberSequence:
    """A sequence that generates values for `column`, starting at `start`."""

    column: str
    start: int


INVOICE_NUMBERS = NumberSequence("invoice_number", start=1000)
TRACKING_NUMBERS = NumberSequence("tracking_number", start=100000)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINE_CHANGES_SCHEMA = _build_schema(
    change_seq=ID,
    op=TEXT,
    order_item_id=ID,
    order_id=ID,
    product_id=ID,
    quantity=INT,
    unit_price=PRICE,
    old_order_id=ID,
    old_product_id=ID,
    old_quantity=INT,
    old_unit_price=PRICE,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

STOCK_CHANGES_SCHEMA = _build_schema(
    change_id=ID,
    product_id=ID,
    quantity_change=INT,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

REQUESTS_SCHEMA = _build_schema(
    request_id=ID,
    kind=TEXT,
    customer_id=ID,
    order_id=ID,
    product_id=ID,
    quantity=INT,
    search_text=TEXT,
    new_customer_id=ID,
    requested_at=TIMESTAMP_NTZ,
)

STAGED_ROWS_SCHEMA = _build_schema(
    staged_id=ID,
    batch_id=ID,
    source_dialect=TEXT,
    table_name=TEXT,
    customer_id=ID,
    order_id=ID,
    product_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    product_name=TEXT,
    description=TEXT,
    price=TEXT,
    stock_quantity=TEXT,
    is_active=TEXT,
    order_date=TEXT,
    total_amount=TEXT,
    status=TEXT,
    quantity=TEXT,
    unit_price=TEXT,
    created_at=TEXT,
)

CHANGELOG_SCHEMA = _build_schema(
    edit_seq=ID,
    changeset_no=ID,
    checksum=TEXT,
    run_on_change=BOOLEAN,
    op=TEXT,
    table_name=TEXT,
    customer_id=ID,
    order_id=ID,
    product_id=ID,
    column_name=TEXT,
    edit_value=TEXT,
    new_updated_at=TIMESTAMP_NTZ,
)

LEDGER_SCHEMA = _build_schema(
    ledger_id=ID,
    database_id=TEXT,
    changeset_no=ID,
    checksum=TEXT,
    exec_type=TEXT,
    executed_at=TIMESTAMP_NTZ,
)

SIGNUPS_SCHEMA = _build_schema(
    signup_id=ID,
    username=TEXT,
    email=TEXT,
    password_hash=TEXT,
    created_at=TIMESTAMP_LTZ,
)

SESSIONS_SCHEMA = _build_schema(session_id=ID, user_id=ID, expires_at=TIMESTAMP_NTZ)
