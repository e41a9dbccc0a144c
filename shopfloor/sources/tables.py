"""Fixed schemas of the shop tables and the readers that load them.

The shop database holds seven tables (staff, catalogue, stock, loyalty cards,
receipts and receipt lines). Three more tables carry the raw inputs of the
change jobs: checkout baskets posted by the tills, restocking form rows and
other back-office form posts. Every table is read under its fixed schema, so
a scan never infers types and Parquet can prune columns and push filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


EMPLOYEE = _schema(
    ("id", T.LongType()),
    ("last_name", T.StringType()),
    ("first_name", T.StringType()),
    ("middle_name", T.StringType()),
    ("position", T.StringType()),
    ("salary", MONEY),
    ("start_date", T.DateType()),
    ("birth_date", T.DateType()),
    ("phone", T.StringType()),
    ("city", T.StringType()),
    ("street", T.StringType()),
    ("postal_code", T.StringType()),
    ("password", T.StringType()),
    ("email", T.StringType()),
)

CATEGORY = _schema(("category_number", T.LongType()), ("name", T.StringType()))

PRODUCT = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("manufacturer", T.StringType()),
    ("specifications", T.StringType()),
    ("category_number", T.LongType()),
)

STORE_PRODUCT = _schema(
    ("upc", T.StringType()),
    ("price", MONEY),
    ("quantity", T.LongType()),
    ("expiration_date", T.DateType()),
    ("is_promotional", T.BooleanType()),
    ("promo_price", MONEY),
    ("product_id", T.LongType()),
)

CUSTOMER_CARD = _schema(
    ("card_number", T.StringType()),
    ("last_name", T.StringType()),
    ("first_name", T.StringType()),
    ("middle_name", T.StringType()),
    ("phone", T.StringType()),
    ("city", T.StringType()),
    ("street", T.StringType()),
    ("postal_code", T.StringType()),
    ("discount_percent", PERCENT),
)

RECEIPT = _schema(
    ("receipt_number", T.StringType()),
    ("date", T.TimestampNTZType()),
    ("customer_card_number", T.StringType()),
    ("employee_id", T.LongType()),
)

RECEIPT_ITEM = _schema(
    ("id", T.LongType()),
    ("receipt_number", T.StringType()),
    ("upc", T.StringType()),
    ("quantity", T.LongType()),
)

BASKET_ITEM = T.StructType(
    [T.StructField("upc", T.StringType(), True), T.StructField("quantity", T.LongType(), True)]
)

BASKETS = _schema(
    ("basket_id", T.LongType()),
    ("employee_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("card_number", T.StringType()),
    ("items", T.ArrayType(BASKET_ITEM, True)),
)

DELIVERIES = _schema(
    ("seq", T.LongType()),
    ("upc", T.StringType()),
    ("product_id", T.StringType()),
    ("price", T.StringType()),
    ("quantity", T.StringType()),
    ("expiration_date", T.StringType()),
    ("is_promotional", T.StringType()),
)

# Inputs of the back-office forms; each form sets only its own fields.
FORM_FIELD_NAMES = (
    "full_name", "position", "salary", "birth_date", "start_date", "phone", "address",
    "email", "password", "last_name", "first_name", "middle_name", "city", "street",
    "postal_code", "discount_percent", "name", "manufacturer", "specifications",
    "category_number", "price", "quantity", "expiration_date", "is_promotional",
)

FORM_POSTS = _schema(
    ("seq", T.LongType()),
    ("posted_at", T.TimestampNTZType()),
    ("form", T.StringType()),
    ("target_key", T.StringType()),
    ("fields", _schema(*[(n, T.StringType()) for n in FORM_FIELD_NAMES])),
)

SCHEMAS: dict[str, T.StructType] = {
    "employee": EMPLOYEE,
    "category": CATEGORY,
    "product": PRODUCT,
    "store_product": STORE_PRODUCT,
    "customer_card": CUSTOMER_CARD,
    "receipt": RECEIPT,
    "receipt_item": RECEIPT_ITEM,
    "baskets": BASKETS,
    "deliveries": DELIVERIES,
    "form_posts": FORM_POSTS,
}

# The seven tables of the shop database; the rest are inputs of change jobs.
SHOP_TABLES = ("employee", "category", "product", "store_product", "customer_card", "receipt",
               "receipt_item")


# Columns that may hold NULL; every other column of a shop table is always given.
OPTIONAL_COLUMNS = {
    "employee": {"middle_name"},
    "product": {"specifications"},
    "store_product": {"expiration_date", "is_promotional", "promo_price"},
    "customer_card": {"middle_name", "discount_percent"},
    "receipt": {"customer_card_number"},
}


# What a column holds when a new row doesn't give it, and columns besides the key that never repeat.
DEFAULTS = {"store_product": {"is_promotional": False}, "customer_card": {"discount_percent": 0}}
UNIQUE = {"employee": ("email",)}


class SchemaMismatch(ValueError):
    """Raised when files on disk do not carry a table's fixed schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True)
                             for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def verify_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless every Parquet file under `path` has exactly `schema` (names and types).

    Footers are merged by Spark in a distributed job, so a file with a
    conflicting type fails the merge and a file with an extra or missing
    column shows up in the merged schema.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:  # conflicting types across files
        raise SchemaMismatch(f"{path}: files disagree on the schema: {exc}") from exc
    if _strip_nullability(found) != _strip_nullability(schema):
        raise SchemaMismatch(
            f"{path}: expected {schema.simpleString()}, found {found.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table under its fixed schema; with `verify`, fail when the files differ from it.

    Names and types are checked before reading. A single file that lacks a
    column would give NULLs, so for the shop's tables a NULL in a column
    that is always given stops the read.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if verify:
        verify_files(spark, path, schema)
    table = spark.read.schema(schema).parquet(path)
    if not verify or name not in SHOP_TABLES:
        return table
    optional = OPTIONAL_COLUMNS.get(name, set())
    return table.select(*[
        F.col(f.name) if f.name in optional else F.coalesce(
            f.name, F.raise_error(F.lit(f"{path}: a file lacks {f.name} or holds NULL in it")).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


FINISHED, CONTENTS = "finished.json", "name string, added boolean"


def write_change(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
                 added: dict[str, DataFrame]) -> None:
    """Write what a change made of the shop to a new folder: whole new tables, and rows added to tables.

    The list of contents is written last and `Shop.after` starts from it, so
    an unfinished change can't be read: its tables count together or not at all.
    """
    for name, rows in (tables | added).items():
        rows.write.parquet(table_path(folder, name))
    contents = [(name, name in added) for name in (*tables, *added)]
    spark.createDataFrame(contents, CONTENTS).coalesce(1).write.json(f"{folder}/{FINISHED}")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


@dataclass
class Shop:
    """The shop's tables as DataFrames, loaded lazily from one folder or given directly.

    Operators take a `Shop` and read only the tables they need, so a job
    over a folder scans nothing it does not use.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Shop":
        return cls(spark, root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Shop":
        """A shop built from given DataFrames; tables not given are empty."""
        return cls(spark, None, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                self.frames[name] = empty_table(self.spark, name)
            else:
                self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    def after(self, *changes: str) -> "Shop":
        """The shop after changes that `write_change` wrote, given by their folders in the order applied."""
        frames = dict(self.frames)
        for folder in changes:
            for name, added in self.spark.read.schema(CONTENTS).json(f"{folder}/{FINISHED}").collect():
                if name in SCHEMAS:
                    rows = read_table(self.spark, folder, name)
                    before = frames[name] if name in frames else self.table(name)
                    frames[name] = before.unionByName(rows) if added else rows
        return Shop(self.spark, self.root, frames)

    def replace(self, **frames: DataFrame) -> "Shop":
        """A new shop with some tables swapped, e.g. the state after a change."""
        merged = dict(self.frames)
        merged.update(frames)
        return Shop(self.spark, self.root, merged)

    employee = property(lambda self: self.table("employee"))
    category = property(lambda self: self.table("category"))
    product = property(lambda self: self.table("product"))
    store_product = property(lambda self: self.table("store_product"))
    customer_card = property(lambda self: self.table("customer_card"))
    receipt = property(lambda self: self.table("receipt"))
    receipt_item = property(lambda self: self.table("receipt_item"))
    baskets = property(lambda self: self.table("baskets"))
    deliveries = property(lambda self: self.table("deliveries"))
    form_posts = property(lambda self: self.table("form_posts"))


RECEIPT_ITEM_SCAN_SQL = "SELECT id, receipt_number, upc, quantity FROM receipt_item"


# The default manager every new shop database starts with.
DEFAULT_MANAGER = dict(
    id=100, last_name="Адміністратор", first_name="Головний", middle_name=None,
    position="Менеджер", salary=None, start_date=None, birth_date=None, phone="+380000000000",
    city="", street="", postal_code="", password="", email="admin@shop.local")


def init_catalog(spark: SparkSession, root: str, start_date: dt.date, manager: dict | None = None) -> None:
    """Create the seven shop tables under `root` where they are absent, the staff table
    holding one manager (id 100) employed since `start_date`. Tables already present are left as they are."""
    row = dict(DEFAULT_MANAGER if manager is None else manager)
    row["salary"] = row.get("salary") if row.get("salary") is not None else Decimal("0.00")
    row["start_date"] = row.get("start_date") or start_date
    row["birth_date"] = row.get("birth_date") or dt.date(1970, 1, 1)
    for name in SHOP_TABLES:
        schema = SCHEMAS[name]
        rows = [tuple(row.get(f.name) for f in schema.fields)] if name == "employee" else []
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("ignore").parquet(
            table_path(root, name))


def read_baskets_json(spark: SparkSession, path: str) -> DataFrame:
    """Baskets posted as JSON lines {basket_id, employee_id, ts, card_number, items: [{upc,
    quantity}]}; fields beyond these are ignored, missing ones are NULL."""
    return spark.read.schema(BASKETS).json(path)
