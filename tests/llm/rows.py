"""Small made-up documents for the text operators' tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [a + b for a in ("ba", "do", "ki", "lu", "mo", "ne", "pa", "ri", "sa", "tu") for b in
              ("", "ra", "len", "mit", "sor", "tan", "vel", "x", "gon", "pi", "de", "fu", "ho", "lis", "ber", "cu", "wa", "zo")]
# Null, empty and blank texts, a repeated row, a row without an id, and a text far longer than the rest.
ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "one Word"), (904, "one Word"), (None, "a text without an id"),
       (905, "long " + "text of many words " * 5000)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A documents table with extra columns, whose names operators may use inside."""
    names = "doc_id long, text string, lang string, source string, n_chars long, row long, label string, words int, id int"
    return spark.createDataFrame(
        [(i, t, "en", "web", None if t is None else len(t), None, "x", 1, 7) for i, t in rows], names)
