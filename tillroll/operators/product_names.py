"""Product names that differ by one typing slip.

Comparing every name with every other grows with the square of the catalogue. One slip
leaves either the start or the end of a name as it was, so only names that share one of the two
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shared_ends(name: Column) -> Column:
    """The keys under which a name meets those one slip away: a start and an end of nearly half its length.

    A name also takes part as the longer one of a pair, by the length of the shorter. Two
    letters in the middle stay out of both keys, as a swap may touch either side of it.
    """
    keys = []
    for shorter in (F.length(name), F.length(name) - 1):
        half = F.greatest(F.floor((shorter - 2) / 2), F.lit(0)).cast("int")
        keys += [
            F.struct(shorter.alias("length"), F.lit("start").alias("end"), F.substring(name, F.lit(1), half).alias("part")),
            F.struct(shorter.alias("length"), F.lit("end").alias("end"), F.substring(name, F.length(name) - half + 1, half).alias("part")),
        ]
    return F.array(*keys)


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one character added, dropped or changed, or two neighbours swapped, turns one text into the other."""
    differs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(differs, True).cast("int")
    swapped = F.concat(
        F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a))
    )
    return (a != b) & ((F.levenshtein(a, b, 1) == 1) | ((F.length(a) == F.length(b)) & (swapped == b)))


def misspelt_product_names(fact: DataFrame) -> DataFrame:
    """Pairs of product names one slip apart, ignoring case, with the one on more lines as the likely spelling.

    Ties go to the smaller text. Digits have to agree, as sets of 3 and of 6 are different
    products. ``shared_codes`` counts the stock codes sold under both names.
    """
    lines = fact.where("description IS NOT NULL").groupBy("description", "stockcode").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    text = F.lower("description")
    names = lines.groupBy("description").agg(F.sum("lines").alias("lines")).withColumns(
        {"text": text, "digits": F.regexp_replace("description", r"\D", "")}
    )
    keyed = names.withColumn("key", F.explode(F.array_distinct(_shared_ends(F.col("text")))))
    other = keyed.select(*[F.col(c).alias(c if c in ("key", "digits") else f"likely_{c}") for c in keyed.columns])
    better = F.struct(-F.col("likely_lines"), F.col("likely_description")) < F.struct(-F.col("lines"), F.col("description"))
    pairs = (
        keyed.join(other, ["key", "digits"])
        .where(better & one_slip_apart(F.col("text"), F.col("likely_text")))
        .select(
            F.col("description").alias("name"),
            F.col("likely_description").alias("likely_name"),
            F.col("lines").alias("name_lines"),
            "likely_lines",
        )
        .distinct()
    )
    codes = lines.select(F.col("description").alias("name"), "stockcode")
    likely_codes = lines.select(F.col("description").alias("likely_name"), "stockcode")
    both = pairs.join(codes, "name").join(likely_codes, ["likely_name", "stockcode"]).groupBy("name", "likely_name")
    return (
        pairs.join(both.agg(F.count(F.lit(1)).alias("shared")), ["name", "likely_name"], "left")
        .select("name", "likely_name", "name_lines", "likely_lines", F.coalesce("shared", F.lit(0)).alias("shared_codes"))
    )
