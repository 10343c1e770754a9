"""One spelling per name in the sales history, and concrete products for recommended items.

Names are conformed through a table of the distinct name combinations, which is
small beside the history.  Only combinations whose names change meet the lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import cut_lineage, stored

# The characters with the Unicode property White_Space
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
               + "".join(map(chr, range(0x2000, 0x200B))))
NAME_COLUMNS = ("brick", "item", "family", "material")


def trimmed(name: Column) -> Column:
    """A name without surrounding white space; null if nothing is left."""
    return F.nullif(F.btrim(name, F.lit(WHITE_SPACE)), F.lit(""))


def most_frequent(df: DataFrame, by: list, value: str, weight: Column | None = None) -> DataFrame:
    """``by`` and the value found most often with it, the smallest among equally frequent ones.

    Values are counted before they are compared, so a group is never gathered.
    """
    counts = df.groupBy(*by, value).agg(F.sum(F.lit(1) if weight is None else weight).alias("n"))
    return counts.groupBy(*by).agg(F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias(value))


def conform_names(lines: DataFrame, columns=NAME_COLUMNS, product: str = "material_code") -> DataFrame:
    """Give every name one spelling and fill missing names in from the same product's lines.

    Names equal but for case and surrounding white space take their most frequent spelling.
    A null, or a name of white space alone, takes the product's most frequent name, and stays
    null where the product has none or is unknown.  ``lines`` is read twice: pass a stored table.
    """
    columns = list(columns)
    variants = cut_lineage(lines.groupBy(product, *columns).agg(F.count(F.lit(1)).alias("lines")))
    conformed = variants
    for c in columns:
        names = variants.select(product, trimmed(F.col(c)).alias("name"), "lines").filter("name is not null")
        standard = most_frequent(names.withColumn("folded", F.lower("name")), ["folded"], "name", F.col("lines"))
        usual = most_frequent(names.filter(F.col(product).isNotNull())
                              .select(product, F.lower("name").alias("folded"), "lines")
                              .join(standard, "folded"), [product], "name", F.col("lines"))
        conformed = (conformed.withColumn("folded", F.lower(trimmed(F.col(c))))
                     .join(standard.withColumnRenamed("name", "standard"), "folded", "left")
                     .join(usual.withColumnRenamed("name", "usual"), product, "left")
                     .withColumn(f"new_{c}", F.coalesce("standard", "usual"))
                     .drop("folded", "standard", "usual"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in columns])
    # Read back from files, its size is known when the join is planned: if it is small,
    # the lines stay where they are instead of being shuffled to meet it.
    changed = stored(conformed.filter(~same).select(
        F.col(product).alias("old_product"), *[F.col(c).alias(f"old_{c}") for c in columns],
        *[f"new_{c}" for c in columns], F.lit(True).alias("changed")), "changed_names")
    match = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in columns]
    match.append(F.col(product).eqNullSafe(F.col("old_product")))
    joined = lines.join(changed, reduce(lambda a, b: a & b, match), "left")
    return joined.select(*[F.when(F.col("changed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in lines.columns])


def latest_prices(bill_lines: DataFrame) -> DataFrame:
    """(material_code, price): the list price on the last day that has one, the highest of that day."""
    priced = bill_lines.filter(F.col("material_code").isNotNull() & F.col("mrp").isNotNull()
                               & F.col("billing_date").isNotNull())
    return priced.groupBy("material_code").agg(F.max(F.struct("billing_date", "mrp"))["mrp"].alias("price"))


def choose_products(recommended: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    """A product for every recommended item: the best seller in the customer's usual store, or
    the best seller anywhere if that store never sold the item.

    ``recommended`` holds customer_id, rank and item, ``lines`` conformed sales lines with
    material_code.  No recommendation is dropped; what is not known is null.
    """
    usual = most_frequent(lines.filter("customer_id is not null and plant is not null"), ["customer_id"], "plant")
    sold = cut_lineage(lines.filter("item is not null and material_code is not null")
                       .groupBy("item", "plant", "material_code").agg(F.count(F.lit(1)).alias("lines")))
    here = most_frequent(sold.filter("plant is not null"), ["item", "plant"], "material_code", F.col("lines"))
    anywhere = most_frequent(sold, ["item"], "material_code", F.col("lines"))
    names = most_frequent(lines.filter("material_code is not null and material is not null"),
                          ["material_code"], "material")
    found = (recommended.select("customer_id", "rank", "item").join(usual, "customer_id", "left")
             .join(here.withColumnRenamed("material_code", "here"), ["item", "plant"], "left")
             .join(anywhere.withColumnRenamed("material_code", "anywhere"), "item", "left")
             .withColumn("material_code", F.coalesce("here", "anywhere")))
    return (found.join(names, "material_code", "left").join(prices, "material_code", "left")
            .select("customer_id", "rank", "item", "plant", "material_code", "material",
                    F.col("here").isNotNull().alias("in_store"), "price"))
