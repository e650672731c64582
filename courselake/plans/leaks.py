"""Names and mail addresses of members left in free texts that research copies pass on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters, marks and digits of any script: what a name must not touch on either side.
LETTERS = r"\p{L}\p{M}\p{Nd}"

#: Stands on both sides of every other character and of the whole text. So a text contains a
#: name with its edges only where no letter touches it.
EDGE = "\x01"


def marked(text: Column) -> Column:
    """The text in one case and with single spaces, with its EDGE characters."""
    plain = F.translate(F.lower(F.upper(text)), EDGE, "\x02")
    spaced = F.trim(F.regexp_replace(plain, r"[ \t\r\n]+", " "))
    return F.concat(F.lit(EDGE), F.regexp_replace(spaced, f"([^{LETTERS}])", f"{EDGE}$1{EDGE}"), F.lit(EDGE))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"([{LETTERS}]+)"), 1)


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))


def _signs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"([^{LETTERS}{EDGE} ])"), 1)


def identity_leaks(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``text_id, user_id, by_name, by_email``: members of a text's course whose name or address stands in it.

    ``texts`` has unique ``text_id``, ``course_id`` and ``text``; ``members`` has
    unique ``user_id``, ``course_id``, ``name`` and ``email``. Case and the kind of
    white space don't matter, accents do, and no letter, mark or digit may touch
    the name. Null and blank values stand nowhere.

    A name is looked up by its first two words (its only word, or first sign where it
    has none), so texts meet only members who may stand in them, never a whole course.
    """
    texts = texts.filter("course_id IS NOT NULL").select("text_id", "course_id", marked(F.col("text")).alias("text"))
    kinds = F.explode(F.array(F.struct(F.lit(True).alias("is_name"), F.col("name").alias("value")), F.struct(F.lit(False).alias("is_name"), F.col("email").alias("value"))))
    values = members.filter("course_id IS NOT NULL").select("user_id", "course_id", kinds.alias("v"))
    values = values.select("user_id", "course_id", "v.is_name", marked(F.col("v.value")).alias("value")).filter(F.col("value") != EDGE * 2)
    words = _words(F.col("value"))
    key = F.coalesce(F.get(_pairs(words), F.lit(0)), F.get(words, F.lit(0)), F.get(_signs(F.col("value")), F.lit(0)))
    words = _words(F.col("text"))
    held = F.array_distinct(F.concat(words, _pairs(words), _signs(F.col("text"))))
    candidates = (
        texts.select("text_id", "course_id", F.explode(held).alias("key"))
        .join(values.withColumn("key", key), ["course_id", "key"])
        .select("text_id", "user_id", "is_name", "value")
    )
    return (
        candidates.join(texts.select("text_id", "text"), "text_id").filter(F.contains("text", "value"))
        .groupBy("text_id", "user_id").agg(F.bool_or("is_name").alias("by_name"), F.bool_or(~F.col("is_name")).alias("by_email"))
    )
