"""Licence scans: which licences do texts name or carry?

The rarest words of each known licence notice are indexed with their positions.
All words of a text are looked up there; words that agree on where the notice
would begin add up to a score, and a notice counts only if one of its mandatory
phrases stands in the text word for word.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.storage import keep

_GNU = (
    "this program is free software you can redistribute it and or modify it under the terms of the {0} as published by "
    "the free software foundation either version {1} of the license or at your option any later version"
)
#: Label, notice, and phrases of which a text must have one.
NOTICES = (
    ("mit", "released under the mit license", ("mit license",)),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the rights "
     "to use copy modify merge publish distribute sublicense and or sell copies of the software",
     ("permission is hereby granted free of charge",)),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction", ("permission is hereby granted free of charge",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies",
     ("distribute this software for any purpose with or without fee",)),
    ("apache-2", "licensed under the apache license version 2 0", ("apache license version 2", "apache license 2")),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    ("gpl-3", _GNU.format("gnu general public license", 3), ("gnu general public license as published by the free software foundation either version 3",)),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    ("gpl-2", _GNU.format("gnu general public license", 2), ("gnu general public license as published by the free software foundation either version 2",)),
    ("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    ("lgpl", _GNU.format("gnu lesser general public license", 3), ("gnu lesser general public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ("redistribution and use in source and binary forms",)),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", ("mozilla public license",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
    # Short names and identifiers, which are their own mandatory phrases.
    *(
        (label, name, (name,))
        for label, names in {
            "apache-2": ["identifier apache 2 0"], "bsd": ["bsd license", "identifier bsd 2 clause", "identifier bsd 3 clause"],
            "cc-by": ["cc by 3 0", "cc by 4 0"], "gpl-2": ["gplv2", "gpl version 2", "gpl 2 0"], "gpl-3": ["gplv3", "gpl version 3", "gpl 3 0"],
            "isc": ["isc license", "identifier isc"], "lgpl": ["lgplv3", "lgpl 2 1", "lgpl 3 0"], "mit": ["identifier mit"], "mpl-2": ["mpl 2 0"],
        }.items()
        for name in names
    ),
)
#: Phrases whose places are counted, and the licence that each names.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
#: Words too common to find a notice by.
COMMON = frozenset("a and any are by in is of or the this to use with without".split())
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower(word: str) -> str:
    """A word with A-Z lower-cased, as SQL; letters beyond ASCII that have an ASCII lower case stay apart."""
    return f"if(octet_length(lower({word})) = octet_length({word}), lower({word}), {word})"


def _places(phrase: str) -> Column:
    """Where a phrase begins, from the places of its rarest word."""
    words = phrase.split()
    anchor = min((w for w in words if w not in COMMON), key=lambda w: (len(w) < 3, "license" in w, words.index(w)))
    at = words.index(anchor)
    stands = " and ".join(
        f"{_lower(f'get(words, f.at + {i - at})')} = '{w}'" for i, w in enumerate(words) if i != at
    ) or "true"
    return F.expr(f"transform(filter(found, f -> f.word = '{anchor}' and {stands}), f -> f.at - {at})")


def scan(documents: DataFrame, notices=NOTICES, phrases=PHRASES, rarest: int = 12, least_score: float = 0.6) -> DataFrame:
    """Scan every whole text of ``documents``; a row for each row, other columns ignored.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased.  Returns doc_id, n_words, n_base (places of all ``phrases``),
    first_word and last_word (the first and last of these places, from 0; null
    without one), base_labels (their licences), labels (with those whose notice
    scores ``least_score`` or more and of which a mandatory phrase occurs) and
    score (the best notice's share of its ``rarest`` words' weight that the text
    has in place; 1 for a text with a counted phrase).  A null text has no words.
    """
    wanted = sorted({w for _, text, keys in notices for x in (text, *keys) for w in x.split()} | {w for p, _ in phrases for w in p.split()})
    wanted = ", ".join(f"'{w}'" for w in wanted if w not in COMMON)
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), "^" + BETWEEN, "")
    rows = documents.select("doc_id", F.split(text, BETWEEN).alias("words")).withColumn(
        "found",
        F.expr(f"filter(transform(words, (w, i) -> if({_lower('w')} in ({wanted}), struct(lower(w) as word, i as at), null)), f -> f is not null)"),
    )
    base = F.flatten(F.array(*(_places(p) for p, _ in phrases)))
    base_labels = F.array(*(F.when(F.size(_places(p)) > 0, F.lit(label)) for p, label in phrases))
    keys = sorted({(label, k) for label, _, ks in notices for k in ks})
    key_labels = F.array(*(F.when(F.size(_places(k)) > 0, F.lit(label)) for label, k in keys))
    some = F.size("found") > 0
    texts = keep(
        rows.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "found",
            (F.size("words") - (F.element_at("words", -1) == "").cast("int")).cast("long").alias("n_words"),
            F.when(some, base).alias("places"), F.when(some, F.array_compact(base_labels)).alias("base"),
            F.when(some, F.array_distinct(F.array_compact(key_labels))).alias("keys"),
        ),
        "licence-words",
    )
    matches = _match_notices(texts, notices, rarest, least_score)
    none = F.array().cast("array<string>")
    base, own = F.array_distinct(F.coalesce("base", none)), F.coalesce("matched", none)
    return texts.join(matches, "row", "left").select(
        "doc_id", "n_words", F.coalesce(F.size("places").cast("long"), F.lit(0)).alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def _match_notices(texts: DataFrame, notices, rarest: int, least_score: float) -> DataFrame:
    """For texts with a mandatory phrase: the labels whose notice matches there, and the best score."""
    spark = texts.sparkSession
    n = texts.count()
    common = texts.select(F.explode(F.array_distinct(F.expr("transform(found, f -> f.word)"))).alias("word"))
    often = {r.word: r.n for r in common.groupBy("word").agg(F.count("*").alias("n")).collect()}  # licence words only
    postings, weights = [], {}
    for number, (label, notice, _) in enumerate(notices):
        words = [(w, i) for i, w in enumerate(notice.split()) if w not in COMMON]
        weights |= {w: math.log((n + 2) / (often.get(w, 0) + 1)) for w, _ in words}
        words = sorted(words, key=lambda x: -weights[x[0]])[:rarest]
        total = sum(weights[w] for w, _ in words)
        postings += [
            {"word": w, "notice": number, "label": label, "place": i, "share": weights[w] / total} for w, i in words
        ]
    index = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(postings)), "array<struct<word: string, notice: int, label: string, place: int, share: double>>"
    )))
    words = texts.where(F.size("keys") > 0).select("row", "keys", F.inline("found"))
    return (
        words.join(F.broadcast(index), "word")
        .groupBy("row", "keys", "notice", "label", (F.col("at") - F.col("place")).alias("begin"))
        .agg(F.least(F.sum("share"), F.lit(1.0)).alias("share"))
        .groupBy("row")
        .agg(
            F.collect_set(F.when((F.col("share") >= least_score) & F.expr("array_contains(keys, label)"), F.col("label"))).alias("matched"),
            F.max(F.when(F.expr("array_contains(keys, label)"), F.col("share"))).alias("score"),
        )
    )
