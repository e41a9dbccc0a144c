"""Derived columns over whole tables: prices, ages, markdowns, packed
specifications, expiry dates and staff e-mail addresses.

Everything is a native column expression evaluated inside whole-stage
code generation; the only grouping (packing specifications) is per product
and bounded by that product's attribute count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import coerce, prices, text
from shopfloor.functions.validate import completed_years
from shopfloor.sources.tables import Shop

ADULT_AGE = 18


def effective_prices(shop: Shop) -> DataFrame:
    """Selling price of each UPC under the list, promo and promo-or-list rules."""
    return shop.store_product.select(
        "upc",
        prices.list_price().alias("list_price"),
        prices.promo_rule_price().alias("promo_price_rule"),
        prices.promo_or_list_price().alias("promo_or_list"))


def employee_ages(shop: Shop, as_of: str | dt.date) -> DataFrame:
    """Completed age of every employee on a date, and whether it is working age."""
    day = F.to_date(F.lit(str(as_of)))
    age = completed_years("birth_date", day)
    return shop.employee.select("id", age.alias("age"), (age >= ADULT_AGE).alias("adult"))


def promo_candidates(stock: DataFrame, as_of: str | dt.date, days: int = 7,
                     more_than: int = 30) -> Column:
    """Stock due for markdown: expiry on or before as_of + days, and more than
    `more_than` units. Expired stock qualifies; a NULL expiry does not."""
    limit = F.date_add(F.to_date(F.lit(str(as_of))), days)
    return (F.col("expiration_date").isNotNull() & (F.col("expiration_date") <= limit)
            & (F.col("quantity") > F.lit(more_than)))


def stock_markdown(shop: Shop, as_of: str | dt.date, days: int = 7,
                   more_than: int = 30) -> DataFrame:
    """The full stock table with qualifying rows flagged promotional at 80% of price."""
    sp = shop.store_product
    due = promo_candidates(sp, as_of, days, more_than)
    return sp.select(
        "upc", "price", "quantity", "expiration_date",
        F.when(due, F.lit(True)).otherwise(F.col("is_promotional")).alias("is_promotional"),
        F.when(due, prices.markdown_price()).otherwise(F.col("promo_price")).alias("promo_price"),
        "product_id")


def specification_attributes(products: DataFrame) -> DataFrame:
    """(product_id, key, value) for each pair of a flat JSON object with string values.

    Specifications that are NULL, not JSON, not an object, or hold a value
    that is not a string give no rows for that product.
    """
    # Inside brackets, text that is more or less than one JSON value is no array of one element.
    whole = F.try_parse_json(F.concat(F.lit("["), "specifications", F.lit("]")))
    parsed = (products.select(F.col("id").alias("product_id"), whole.alias("_v"))
              .filter(F.try_variant_get("_v", "$[1]", "variant").isNull())
              .select("product_id", F.try_variant_get("_v", "$[0]", "map<string,variant>").alias("_m")))
    flat = parsed.filter(
        F.col("_m").isNotNull()
        & F.forall(F.map_values("_m"), lambda v: F.schema_of_variant(v) == F.lit("STRING")))
    return flat.select("product_id", F.explode("_m").alias("key", "_v")).select(
        "product_id", "key", F.variant_get("_v", "$", "string").alias("value"))


def pack_specifications(attributes: DataFrame) -> DataFrame:
    """One compact JSON object text per product from its (key, value) rows, keys sorted.

    Non-ASCII characters are written as they are. A key given twice keeps
    its largest value, so the object stays a valid map.
    """
    per_key = attributes.groupBy("product_id", "key").agg(F.max("value").alias("value"))
    packed = per_key.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("key", "value"))).alias("_kv"))
    return packed.select(
        "product_id", F.to_json(F.map_from_entries("_kv")).alias("specifications"))


def derive_expiry(batches: DataFrame, date_col: str = "delivered_on",
                  months_col: str = "shelf_life_months") -> DataFrame:
    """Expiry = delivery date plus whole months, clamped to the end of a shorter month
    (31 January plus one month is 28 or 29 February, by the real calendar)."""
    return batches.withColumn(
        "expiration_date", F.add_months(F.col(date_col), F.col(months_col).cast("int")))


def delivered_batches(shop: Shop, delivered_on: str, shelf_life: dict[int, int] | None = None,
                      default: int = 6) -> DataFrame:
    """Each delivery row once, with its delivery day and its shelf life in months.

    `shelf_life` gives the months by category number, `default` those of other categories.
    A known UPC keeps the product it has in stock; a new one takes the delivery's.
    """
    rows = shop.deliveries.dropDuplicates(["seq"]).select(
        "seq", "upc", coerce.parse_long("product_id").alias("_posted"))
    stocked = shop.store_product.select("upc", F.col("product_id").alias("_stocked"))
    products = shop.product.select(F.col("id").alias("_id"), "category_number")
    months = F.lit(default)
    for category, kept in (shelf_life or {}).items():
        months = F.when(F.col("category_number") == category, kept).otherwise(months)
    return (rows.join(stocked, "upc", "left")
            .join(products, F.coalesce("_stocked", "_posted") == F.col("_id"), "left")
            .select("seq", "upc", F.to_date(F.lit(delivered_on)).alias("delivered_on"),
                    months.alias("shelf_life_months")))


# Ukrainian Cyrillic to Latin, after the national transliteration table of
# 2010. Letters with a different form at the start of a word come first.
WORD_START_LETTERS = {"є": "ye", "ї": "yi", "й": "y", "ю": "yu", "я": "ya"}
LETTERS = {
    "а": "a", "б": "b", "в": "v", "г": "h", "ґ": "g", "д": "d", "е": "e", "є": "ie",
    "ж": "zh", "з": "z", "и": "y", "і": "i", "ї": "i", "й": "i", "к": "k", "л": "l",
    "м": "m", "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u",
    "ф": "f", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ь": "", "ю": "iu",
    "я": "ia", "'": "", "’": "", "ʼ": "",
}
# The pair "зг" is written "zgh" so it is not read as "zh".
PAIRS = {"зг": "zgh"}


def transliterate(c: str | Column) -> Column:
    """Lower-case Latin spelling of Ukrainian text; other characters pass through."""
    out = F.lower(F.col(c) if isinstance(c, str) else c)
    for cyr, lat in PAIRS.items():
        out = F.regexp_replace(out, cyr, lat)
    for cyr, lat in WORD_START_LETTERS.items():
        out = F.regexp_replace(out, f"(^|[^\\p{{L}}']){cyr}", f"$1{lat}")
    for cyr, lat in LETTERS.items():
        out = F.regexp_replace(out, cyr, lat)
    return out


def derive_emails(people: DataFrame, domain: str, key: str = "id") -> DataFrame:
    """first.last@domain in lower-case Latin, with spaces and other symbols removed."""
    def part(c: str) -> Column:
        return F.regexp_replace(transliterate(F.trim(F.col(c))), r"[^a-z0-9-]", "")
    return people.select(
        key, "first_name", "last_name",
        F.concat(part("first_name"), F.lit("."), part("last_name"), F.lit("@" + domain))
        .alias("derived_email"))


NAME_STYLES = ("strict", "compact", "given_first", "short")


def format_names(df: DataFrame, style: str, out: str = "full_name",
                 last: str = "last_name", first: str = "first_name",
                 middle: str = "middle_name") -> DataFrame:
    """Add a display name: `strict` (NULL if any part is NULL), `compact` (empty parts
    skipped), `given_first` (first middle last, empty parts skipped) or `short` (last first)."""
    if style == "strict":
        c = text.strict_name(last, first, middle)
    elif style == "compact":
        c = text.compact_join(" ", last, first, middle)
    elif style == "given_first":
        c = text.compact_join(" ", first, middle, last)
    elif style == "short":
        c = text.short_name(last, first)
    else:
        raise ValueError(f"unknown name style {style!r}; expected one of {NAME_STYLES}")
    return df.withColumn(out, c)


def format_addresses(df: DataFrame, skip_empty: bool = True, sep: str = ", ",
                     out: str = "address") -> DataFrame:
    """Add 'city, street, postal code'; with `skip_empty`, empty or NULL parts are left out."""
    parts = ("city", "street", "postal_code")
    c = (text.compact_join(sep, *parts) if skip_empty
         else F.concat_ws(sep, *[F.coalesce(F.col(p), F.lit("")) for p in parts]))
    return df.withColumn(out, c)


EFFECTIVE_PRICES_SQL = """
SELECT upc, price AS list_price,
       CASE WHEN is_promotional AND promo_price IS NOT NULL THEN promo_price ELSE price END
         AS promo_price_rule,
       CASE WHEN is_promotional AND promo_price IS NOT NULL AND promo_price <> 0
            THEN promo_price ELSE price END AS promo_or_list
FROM store_product
"""

EMPLOYEE_AGES_SQL = """
SELECT id,
       CAST(2027 - year(birth_date)
            - CASE WHEN 100 * 1 + 1 < 100 * month(birth_date) + day(birth_date) THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       (2027 - year(birth_date)
            - CASE WHEN 100 * 1 + 1 < 100 * month(birth_date) + day(birth_date) THEN 1 ELSE 0 END)
         >= 18 AS adult
FROM employee
"""

STOCK_MARKDOWN_SQL = """
SELECT upc, price, quantity, expiration_date,
       CASE WHEN expiration_date IS NOT NULL AND expiration_date <= DATE '2027-01-08'
                 AND quantity > 30 THEN true ELSE is_promotional END AS is_promotional,
       CASE WHEN expiration_date IS NOT NULL AND expiration_date <= DATE '2027-01-08'
                 AND quantity > 30 THEN CAST(round(price * 0.8, 2) AS DECIMAL(12,2))
            ELSE promo_price END AS promo_price,
       product_id
FROM store_product
"""

PACK_SPECIFICATIONS_SQL = """
WITH o AS (SELECT id, specifications AS s FROM product
           WHERE json_valid(specifications) AND json_type(specifications) = 'OBJECT'),
kv AS (SELECT o.id, e.key AS k, e.type AS t, e.value ->> '$' AS v
       FROM o, json_each(o.s) e)
SELECT id AS product_id,
       '{' || string_agg(to_json(k)::VARCHAR || ':' || to_json(v)::VARCHAR, ',' ORDER BY k)
         || '}' AS specifications
FROM kv GROUP BY id HAVING bool_and(t = 'VARCHAR')
"""
