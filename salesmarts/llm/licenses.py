"""License notices in documents, found by MinHash over text windows.

A document and every license template are sets of five-word shingles. For
each template length the document is read in overlapping windows of that
length. Windows whose MinHash bands agree with a template's are candidates.
Around each, the window at every single start is compared, and those that
hold enough of the template's shingles are matches. Everything runs as Spark
SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmarts.llm.quality import bound

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Windows at the least similarity of 0.5 that an edge of 0.8 and a shift of an eighth leave, collide with probability 1 - (1 - 0.5) ** 12 > 0.9997.
BANDS = 12

#: Public notices by license identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT (text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD (text)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "ISC (text)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def _shingles(text: Column) -> Column:
    """Five-word shingles of a text in order, over lower-cased letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    run = lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1), lambda i: F.array_join(F.slice(w, i, SHINGLE_WORDS), " ")
    )
    return bound(words, lambda w: F.when(F.size(w) >= SHINGLE_WORDS, run(w)).otherwise(F.array().cast("array<string>")))


def _bands(shingles: Column) -> Column:
    """One MinHash value per band."""
    return F.array(*(F.array_min(F.transform(shingles, lambda s: F.xxhash64(F.lit(band), s))) for band in range(BANDS)))


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Return (doc_id, license, containment, at_word) for every license notice type a document holds.

    ``containment`` is the largest share of the template's shingles in one
    window and ``at_word`` where the first such window starts. Documents
    without a notice, with fewer than five words or with NULL text give no
    row. A document with several licenses gives one row for each.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(sorted(templates.items()), "license string, template string")
    known = known.select("license", _shingles(F.col("template")).alias("wanted")).withColumn("size", F.size("wanted"))
    collected = known.collect()
    anywhere = F.array(*(F.lit(s) for s in sorted({s for row in collected for s in row.wanted})))
    sizes = F.explode(F.array(*(F.lit(n) for n in sorted({row.size for row in collected}))))

    # A window without any template shingle agrees with no template, so it needs no bands.
    read = docs.select("doc_id", _shingles(F.col("text")).alias("shingles")).where(F.arrays_overlap("shingles", anywhere))
    step = F.greatest(F.lit(1), F.floor(F.col("size") / 4)).cast("int")
    last = F.greatest(F.lit(0), F.size("shingles") - F.col("size"))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, step), F.array(last)))
    first = F.greatest(F.lit(0), F.col("at") - step + 1)  # the starts nearer than one step lie from here to ``at + step - 1``
    near = F.slice("shingles", first + 1, F.col("at") - first + F.col("size") + step - 1)
    windows = (
        read.select("doc_id", "shingles", sizes.alias("size"))
        .select("doc_id", "shingles", "size", F.explode(starts).alias("at"))
        .select("doc_id", "size", first.alias("first"), near.alias("near"), F.slice("shingles", F.col("at") + 1, F.col("size")).alias("window"))
        .where(F.arrays_overlap("window", anywhere))
    )
    banded = windows.select("*", F.posexplode(_bands(F.col("window"))).alias("band", "value"))
    retrieved = banded.join(F.broadcast(known.select("*", F.posexplode(_bands(F.col("wanted"))).alias("band", "value"))), ["size", "band", "value"])
    share = lambda i: F.size(F.array_intersect(F.slice("near", i + 1, F.col("size")), "wanted")) / F.size(F.array_distinct("wanted"))
    shifts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("near") - F.col("size")))
    best = F.array_max(F.transform(shifts, lambda i: F.struct(share(i).alias("containment"), (-F.col("first") - i).alias("back"))))
    return (
        retrieved.select("doc_id", "license", best.alias("best"))
        .where(F.col("best.containment") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max("best").alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("at_word"))
    )
