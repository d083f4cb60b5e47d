"""One name for all spellings of a value: letter case, white space, accents and swapped letters."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashflow.session import run_folder

# The characters with Unicode's White_Space property.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


@F.pandas_udf(StringType())
def plain_form(texts: pd.Series) -> pd.Series:
    """Upper case without outer white space, accented letters in composed form."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.strip(WHITE_SPACE).upper()), na_action="ignore")


def swapped_letters(forms: DataFrame) -> DataFrame:
    """(form, name) for each form that becomes a more frequent one, its name, by swapping two neighbouring letters.

    ``forms`` holds each form once, with its ``weight``. Among several names
    the most frequent is taken, then the first in code point order.
    """
    swaps = F.expr("""transform(sequence(1, char_length(form) - 1), i -> concat(
        substring(form, 1, i - 1), substring(form, i + 1, 1), substring(form, i, 1), substring(form, i + 2)))""")
    tries = forms.where(F.char_length("form") > 1).select("form", "weight", F.explode(F.array_distinct(swaps)).alias("name"))
    names = forms.select(F.col("form").alias("name"), F.col("weight").alias("name_weight"))
    better = tries.join(names, "name").where("name_weight > weight")
    return better.groupBy("form").agg(F.min_by("name", F.struct(-F.col("name_weight"), "name")).alias("name"))


def follow(links: DataFrame) -> DataFrame:
    """(form, name) links followed until no name has a link of its own.

    Every round doubles the length of the links, and is written to the
    session's shared folder.
    """
    spark, path = links.sparkSession, run_folder(links.sparkSession, "spellings")
    further, step = 1, 0
    while further:
        links.write.parquet(f"{path}/{step}")
        links = spark.read.schema("form string, name string").parquet(f"{path}/{step}")
        onward = links.select(F.col("form").alias("name"), F.col("name").alias("onward"))
        further, step = links.join(onward, "name", "left_semi").count(), step + 1
        last, links = links, links.join(onward, "name", "left").select("form", F.coalesce("onward", "name").alias("name"))
    return last


def unify_spellings(counts: DataFrame, column: str, name: str, count: str = "count") -> DataFrame:
    """Give each distinct text of ``column`` the ``name`` that all its spellings share.

    Spellings differ in letter case, outer white space or the composition of
    accents. A form that two swapped neighbouring letters set apart from a
    more frequent one is taken as its misspelling. Null stays null.
    """
    formed = counts.withColumn("form", plain_form(column))
    forms = formed.where(F.col("form").isNotNull()).groupBy("form").agg(F.sum(count).alias("weight"))
    names = follow(swapped_letters(forms)).withColumnRenamed("name", "__name")
    return formed.join(names, "form", "left").select(column, F.coalesce("__name", "form").alias(name), count)
