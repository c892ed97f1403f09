"""Find licence notices and licence texts by the Dice coefficient over word bigrams.

Windows of words slide over the whole text, whatever its line breaks, and are
compared with the templates: short notices, file headers and full licence
texts. Texts and templates are normalised alike: lower case, anything but
letters and digits becomes a space. A bigram counts as often as it occurs in
both. Window lengths cover all that can reach the least coefficient: in steps of
a word or about 3 percent for notices, of a sixth for texts of over 100 words.

Only bigrams of templates are looked at, and a template only where a text holds
enough of its bigrams. Each of them adds one to all windows that contain it, so a
running sum over the starts and ends of these ranges counts every window.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sward.sources.tables import table_path

LEAST_DICE = 0.75
#: Template bigrams up to which their table is sent to every task; a larger one is joined by shuffle.
BROADCAST_BIGRAMS = 200_000

#: Common licence notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_GNU_HEADER = ("{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General "
               "Public License as published by the Free Software Foundation{3} either version {4} of the License, or "
               "(at your option) any later version.")
#: Standard headers of source files.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("AGPL-3.0-or-later", _GNU_HEADER.format("This program", ":", "Affero ", ",", "3")),
    ("GPL-2.0-or-later", _GNU_HEADER.format("This program", ";", "", ";", "2")),
    ("GPL-3.0-or-later", _GNU_HEADER.format("This program", ":", "", ",", "3")),
    ("LGPL-2.1-or-later", _GNU_HEADER.format("This library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0-or-later", _GNU_HEADER.format("This library", ":", "Lesser ", ",", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]


def license_templates() -> list[tuple[str, str]]:
    """(license, text) of all notices, file headers and full licence texts."""
    folder = Path(__file__).with_name("license_texts")
    return NOTICES + HEADERS + [(path.stem, path.read_text("utf-8")) for path in sorted(folder.glob("*.txt"))]


def _bigrams(text: Column) -> Column:
    """The word bigrams of a text in order, as hashes."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")
    return F.get(F.transform(F.array(words), lambda w: F.zip_with(
        w, F.slice(w, 2, F.size(w)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))), F.lit(0))


def template_bigrams(templates: DataFrame) -> DataFrame:
    """(template, license, size, bigram, times) of templates (license, text); those without two words are left out."""
    return (templates.where("license is not null and text is not null").distinct()
            .select(F.xxhash64("license", "text").alias("template"), "license", _bigrams(F.col("text")).alias("grams"))
            .select("template", "license", (F.size("grams") - 1).alias("size"), F.explode("grams").alias("bigram"))
            .where("bigram is not null")
            .groupBy("template", "license", "size", "bigram").agg(F.count(F.lit(1)).cast("int").alias("times")))


def _best_apart(found: Column) -> Column:
    """Of sorted windows, those that do not share over half of the shorter one with a better one."""

    def add(kept: Column, new: Column) -> Column:
        shared = lambda old: (2 * (F.least(old["end"], new["end"]) - F.greatest(old["start"], new["start"]))
                              > F.least(old["end"] - old["start"], new["end"] - new["start"]))
        return F.when(F.exists(kept, shared), kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least: float = LEAST_DICE) -> DataFrame:
    """(id_col, licenses, dice): for every id the licences found, sorted by name, and the best coefficient.

    Each passage counts for the template that it matches best. Ids without a
    licence, and null or empty texts, have an empty list and coefficient 0.
    Rows that repeat an id are read as one document. Without templates nothing
    is found.
    """
    grams = template_bigrams(templates)
    if grams.count() <= BROADCAST_BIGRAMS:
        grams = F.broadcast(grams)
    low = least / (2 - least)
    texts = docs.select(F.col(id_col).alias("id"), _bigrams(F.col(text_col)).alias("grams"))
    hits = (texts.select("id", F.xxhash64("grams").alias("passage"), (F.size("grams") - 1).alias("n"),
                         F.posexplode("grams").alias("place", "bigram"))
            .join(grams.select("bigram").distinct(), "bigram", "left_semi").repartition("id", "passage")
            .groupBy("id", "passage", "n", "bigram").agg(F.sort_array(F.collect_set("place")).alias("places")))
    likely = (hits.join(grams, "bigram").groupBy("id", "passage", "n", "template", "license", "size")
              .agg(F.sum(F.least(F.size("places"), "times")).alias("common"),
                   F.collect_list(F.struct("places", "times")).alias("shared"))
              .where(F.col("common") >= low * F.col("size")))
    size = F.col("size")
    step = F.when(size <= 100, 1 + F.floor(size / 32)).otherwise(F.floor(size / 6)).cast("int")
    lengths = F.array_union(F.array(size), F.sequence(F.ceil(low * size).cast("int"), F.floor(size / low).cast("int"), step))
    # A bigram counts in a window unless the window holds it ``times`` times before.
    ranges = F.transform("places", lambda place, i: F.struct(
        F.greatest(place - F.col("length") + 1, F.coalesce(F.get("places", i - F.col("times")) + 1, F.lit(0)), F.lit(0)).alias("at"),
        (place + 1).alias("until")))
    window = ["id", "passage", "template", "license", "size", "length"]
    changes = (likely.withColumn("length", F.explode(F.array_distinct(F.transform(lengths, lambda x: F.least(x, "n")))))
               .select(*window, F.explode("shared").alias("s")).select(*window, "s.places", "s.times")
               .select(*window, F.explode(ranges).alias("r"))
               .select(*window, F.explode(F.array(F.struct(F.col("r.at").alias("at"), F.lit(1).alias("change")),
                                                  F.struct(F.col("r.until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy(*window, "c.at").agg(F.sum("c.change").alias("change")))
    in_order = Window.partitionBy(*window).orderBy("at")
    peaks = (changes.withColumn("common", F.sum("change").over(in_order)).withColumn("next", F.lead("change").over(in_order))
             .where("change >= 0 and next <= 0")
             .withColumn("dice", 2 * F.col("common") / (F.col("length") + F.col("size"))).where(F.col("dice") >= least))
    surplus = 2 * F.col("common") - least * (F.col("length") + F.col("size"))
    found = (peaks.groupBy("id", "passage").agg(F.sort_array(F.collect_list(F.struct(
                 (-surplus).alias("order"), "license", "dice", F.col("at").alias("start"),
                 (F.col("at") + F.col("length")).alias("end")))).alias("found"))
             .select("id", F.explode(_best_apart(F.col("found"))).alias("f"))
             .groupBy("id").agg(F.sort_array(F.collect_set("f.license")).alias("licenses"), F.max("f.dice").alias("dice")))
    ids = docs.select(F.col(id_col).alias("id")).distinct()
    return ids.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("dice", F.lit(0.0)).alias("dice"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts found in every document."""
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.createDataFrame(license_templates(), "license string, text string"))
