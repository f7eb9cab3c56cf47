"""Licence phrases in texts, found by diagonal voting.

Every two neighbouring words of a text are hashed and joined to the places
where licence templates hold the same two words.  Hits on one diagonal (place in
the text minus place in the template) belong to one occurrence; neighbouring
diagonals are merged, so an inserted or missing word does not break it.  Every
hit is compared word for word with its template.  An occurrence counts when it
holds enough of the template's places; phrases marked exact must be complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import bind
from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.words import lower_ascii

PARTING = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_COVER = 0.8
DRIFT = 2
# Hits that a diagonal needs before it can be part of a changed copy; common word pairs alone have fewer.
MIN_VOTES = 2

# Phrases that are labelled wherever their words stand together.
EXACT_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Sentences of common licences and their usual notices.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-2.0",
    "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "this work is licensed under a creative commons attribution sharealike": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def _pairs(words: Column) -> Column:
    """Hash of each pair of neighbouring words, by place."""
    return bind(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))),
                                             lambda x, i: F.xxhash64(x, F.get(w, i + 1))))


def _with_words(words: Column, at: Column) -> Column:
    return F.concat_ws(" ", F.get(words, at), F.get(words, at + 1))


def scan_licenses(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  exact: dict[str, str] = EXACT_PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Find licence phrases (at least two words each) in every text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of exact phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, from 0; null without any), ``base_labels`` and ``labels``
    (distinct, sorted, comma-joined; '' without any) and ``score`` (best share of
    a template that was found).  Null and empty texts have no words.
    """
    scratch = Scratch(spark, "licences")
    phrases = [(i, phrase.split(), label, phrase in exact) for i, (phrase, label) in enumerate([*exact.items(), *templates.items()])]
    places = (spark.createDataFrame(phrases, "template int, words array<string>, label string, exact boolean")
              .select("template", "label", "exact", (F.size("words") - 1).alias("votes_wanted"), "words", F.posexplode(_pairs(F.col("words"))).alias("place", "pair"))
              .withColumn("both", _with_words(F.col("words"), F.col("place"))).drop("words"))
    words = F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), PARTING), "")
    wanted = [r["pair"] for r in places.select("pair").distinct().collect()]
    # A text's pairs are matched in place first, so only pairs of some template become rows.
    found = bind(words, lambda w: F.struct(F.size(w).alias("n_words"), F.transform(
        F.filter(F.transform(_pairs(w), lambda x, i: F.struct(i.alias("at"), x.alias("pair"))), lambda x: x["pair"].isin(wanted)),
        lambda x: F.struct(x["at"].alias("at"), x["pair"].alias("pair"), _with_words(w, x["at"]).alias("both"))).alias("hits")))
    texts = scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                                     found.alias("found")).select("row", "doc_id", "found.n_words", "found.hits"), "hits")
    hits = (texts.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
            .join(F.broadcast(places), ["pair", "both"]))
    diagonals = hits.groupBy("row", "template", "label", "exact", "votes_wanted", (F.col("at") - F.col("place")).alias("start")).agg(
        F.collect_set("place").alias("places")).where(F.col("exact") | (F.size("places") >= MIN_VOTES))
    # Words put in move what follows to a later diagonal, words left out to an earlier one.
    order = Window.partitionBy("row", "template").orderBy("start")
    joins = ~F.col("exact") & (F.col("start") - F.lag("start").over(order) <= DRIFT)
    merged = (diagonals.withColumn("new", F.when(joins, 0).otherwise(1)).withColumn("span", F.sum("new").over(order))
              .groupBy("row", "template", "label", "exact", "votes_wanted", "span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("votes"), F.min("start").alias("start"))
              .withColumn("cover", F.col("votes") / F.col("votes_wanted")))
    spans = merged.where(F.when(F.col("exact"), F.col("cover") >= 1).otherwise(F.col("cover") >= MIN_COVER))
    base = F.when(F.col("exact"), F.col("start"))
    by_text = spans.groupBy("row").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.least(F.max("cover"), F.lit(1.0)).alias("score"))
    joined = texts.select("row", "doc_id", "n_words").join(by_text, "row", "left")
    return joined.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce(F.array_join("base_labels", ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("labels", ","), F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
