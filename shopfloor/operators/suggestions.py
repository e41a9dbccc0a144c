"""Name suggestions for many typed texts at once.

Every stocked name is listed under each of its pieces of one to three letters.
A text needs only the names listed under its own rarest piece, so texts and
names meet in an ordinary join on pieces, and only those pairs are compared.
A text that is a piece itself has its answer in that piece's first names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.tables import Shop

PIECE = 3
WILD = "[%_]+"


def _cut(text: Column, length: int) -> Column:
    """The stretches of `length` letters at every place of a text, or the whole text if it is shorter."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text) - length + 1, F.lit(1)))
    return F.transform(places, lambda place: F.substring(text, place, F.lit(length)))


def _pieces(text: Column) -> Column:
    """The distinct pieces of a name, among them the empty one, which all names share."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *[_cut(text, length) for length in range(1, PIECE + 1)]))


def _first(rows: DataFrame, by: str, k: int) -> DataFrame:
    """The k smallest names of each group, numbered."""
    place = F.row_number().over(Window.partitionBy(by).orderBy("name"))
    return rows.withColumn("place", place).filter(F.col("place") <= k)


def suggest_all(shop: Shop, typed: DataFrame, k: int = 10) -> DataFrame:
    """(typed, place, name): up to k stocked product names, ascending, that contain each text of typed(typed).

    Case doesn't matter; % stands for any letters and _ for one. Equal texts
    count once; null and empty texts get no names.
    """
    stocked = shop.store_product.filter("quantity > 0").select(F.col("product_id").alias("id"))
    names = (shop.product.join(stocked, "id", "left_semi").select("name").distinct()
             .withColumn("folded", F.lower("name")))
    listed = names.select("name", "folded", F.explode(_pieces(F.col("folded"))).alias("piece"))
    sizes = listed.groupBy("piece").agg(F.count("*").alias("names"))

    texts = typed.filter("typed != ''").select("typed").distinct().withColumn("text", F.lower("typed"))
    asked = texts.select("text").distinct().withColumn("wild", F.col("text").rlike(WILD))
    short = asked.filter(~F.col("wild") & (F.char_length("text") <= PIECE))
    answers = _first(listed.join(short.select(F.col("text").alias("piece")), "piece", "left_semi"), "piece", k).select(
        F.col("piece").alias("text"), "place", "name")

    runs = F.filter(F.split("text", WILD), lambda run: run != "")
    own = F.array_distinct(F.flatten(F.transform(runs, lambda run: _cut(run, PIECE))))
    own = F.when(F.size(own) > 0, own).otherwise(F.array(F.lit("")))
    long = asked.join(short, "text", "left_anti").select("text", "wild", F.explode(own).alias("piece"))
    rarest = (long.join(sizes, "piece", "left").groupBy("text", "wild")
              .agg(F.min_by("piece", F.struct(F.coalesce("names", F.lit(0)), "piece")).alias("piece")))
    like = F.expr(r"folded LIKE concat('%', replace(text, '\\', '\\\\'), '%')")
    fits = F.when(F.col("wild"), like).otherwise(F.contains("folded", "text"))
    found = _first(rarest.join(listed, "piece").filter(fits).select("text", "name"), "text", k)
    return (texts.join(answers.unionByName(found.select("text", "place", "name")), "text")
            .select("typed", "place", "name"))
