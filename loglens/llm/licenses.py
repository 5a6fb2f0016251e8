"""License notices in texts: named phrases, and known notices found by aligned word groups.

Every group of three consecutive words of a text is joined to the places
of the same group in known notices.  Matches of one notice line up: text
position minus notice position, the diagonal, stays the same where the
text copies the notice, and shifts a little where words were added or
left out.  Votes are counted per diagonal, neighbouring diagonals are
merged into one span, and the span is accepted if it covers enough of the
notice's words.  Notices of related licenses share most of their wording;
of several at one place, the one that covers most words is meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texts import PLAIN_WORD, ROW, ascii_lower, let, stored, words_of

#: Short, so that notices of a few words still have several groups.
GROUP = 3
#: Diagonals at most so many words apart belong to one copy.
SHIFT = 4

#: Phrases that name a license, by label.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

CC_TERMS = {"by": "Attribution", "nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def creative_commons() -> list[tuple[str, str]]:
    """Short and long notices of every Creative Commons license in every version, and without one."""
    notices = []
    for code in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
        name = "-".join(CC_TERMS[term] for term in code.split("-"))
        notices.append((f"cc-{code}", f"licensed under the Creative Commons {name} License"))
        for version, port in CC_VERSIONS.items():
            own = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            notices.append((f"cc-{code}", f"Licensed under CC {code} {version}"))
            notices += [(f"cc-{code}", f"licensed under {a} Creative Commons {own} {version} {port} License") for a in ("a", "the")]
    return notices


#: Wording of common notices, by label.
NOTICES = [
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    ),
    (
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    *[
        (
            label,
            f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
            General Public License as published by the Free Software Foundation""",
        )
        for label, name in [("lgpl", "Lesser"), ("lgpl", "Library"), ("agpl", "Affero")]
        for work in ["program", "library"]
    ],
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "0bsd",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    (
        "mpl",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
        not use this file except in compliance with the License.""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    (
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions""",
    ),
    (
        "boost",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce,
        display, distribute, execute, and transmit the Software""",
    ),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    (
        "epl",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License""",
    ),
    (
        "cc0",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights
        to this work""",
    ),
    ("cc0", "Licensed under CC0 1.0"),
    ("cc0", "licensed under the Creative Commons CC0 1.0 Universal License"),
    *creative_commons(),
]


def word_groups(words: Column) -> Column:
    """Position and hash of every ``GROUP`` consecutive words; none for shorter arrays."""
    return F.when(
        F.size(words) >= GROUP,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - GROUP),
            lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(words, i + k) for k in range(GROUP)]).alias("group")),
        ),
    )


def notice_groups(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Word groups of the notices: notice number, label, length in words, position and hash."""
    known = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, label string, text string")
    words = known.withColumn("words", words_of(ascii_lower(F.col("text")), PLAIN_WORD))
    return words.select("notice", "label", F.size("words").alias("length"), F.explode(word_groups(F.col("words"))).alias("g")).select(
        "notice", "label", "length", F.col("g.at").alias("notice_at"), "g.group"
    )


def phrase_places(words: Column) -> Column:
    """Where each phrase of ``PHRASES`` stands: structs of label and first word, by label."""

    def places(label: str, phrase: str) -> Column:
        parts = phrase.split()
        starts = F.sequence(F.lit(0), F.size(words) - len(parts))

        def stands(i: Column) -> Column:
            same = F.get(words, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & (F.get(words, i + k) == part)
            return same

        found = F.when(F.size(words) >= len(parts), F.filter(starts, stands)).otherwise(F.array().cast("array<int>"))
        return F.transform(found, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("at")))

    every = F.flatten(F.array(*[places(*p) for p in PHRASES.items()]))
    # All phrases hold the word "license"; most texts do not.
    return F.when(F.array_contains(words, "license"), every).otherwise(F.array().cast("array<struct<label:string,at:bigint>>"))


def license_spans(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: list[tuple[str, str]] = NOTICES,
    coverage: float = 0.8,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``phrases``, ``spans`` and ``best``.

    ``phrases`` holds (label, at) for each named license; ``spans`` holds
    (label, start, end, coverage) for each copy of a notice, in words from
    0, end exclusive; ``best`` is the largest coverage seen, accepted or
    not.  Null and empty texts have no words and no spans.  Repeated ids
    are reported row by row; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    words = words_of(ascii_lower(F.col(text)), PLAIN_WORD)
    # The first element of each text stands for the text itself, so one pass gives texts and matches alike.
    own = "struct<key:%s,n_words:bigint,phrases:array<struct<label:string,at:bigint>>>" % docs.schema[key].dataType.simpleString()

    def rows(w: Column) -> Column:
        itself = F.struct(F.col(key).alias("key"), F.size(w).cast("long").alias("n_words"), phrase_places(w).alias("phrases"))
        first = F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("group"), itself.alias("own"))
        groups = F.transform(
            F.coalesce(word_groups(w), F.array().cast("array<struct<at:int,group:bigint>>")),
            lambda g: F.struct(g["at"].alias("at"), g["group"].alias("group"), F.lit(None).cast(own).alias("own")),
        )
        return F.concat(F.array(first), groups)

    each = docs.select(F.monotonically_increasing_id().alias(ROW), key, text)
    stream = each.select(ROW, F.explode(let(words, rows)).alias("g")).select(ROW, "g.*")
    known = notice_groups(spark, notices)
    if sum(len(t) for _, t in notices) <= 1 << 20:  # so the table of groups stays within a few MB
        known = F.broadcast(known)
    hits = stored(stream.join(known, "group", "left").where("notice is not null or at = -1").drop("group"), "license-hits")

    votes = (
        hits.where("notice is not null")
        .groupBy(ROW, "notice", "label", "length", (F.col("at") - F.col("notice_at")).alias("diagonal"))
        .agg(F.min("at").alias("start"), (F.max("at") + GROUP).alias("end"), F.collect_set("notice_at").alias("places"))
    )
    along = Window.partitionBy(ROW, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(False))
    runs = votes.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
    covered = F.size(
        F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("places")), lambda p: F.sequence(p, p + GROUP - 1))))
    )
    spans = runs.groupBy(ROW, "notice", "label", "length", "run").agg(
        F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"), covered.alias("covered")
    )
    span = F.struct("start", "end", "label", (F.col("covered") / F.col("length")).alias("coverage"), "covered", "notice")
    by_row = spans.groupBy(ROW).agg(F.sort_array(F.collect_list(span)).alias("seen"))
    seen = F.coalesce("seen", F.array().cast("array<struct<start:bigint,end:bigint,label:string,coverage:double,covered:int,notice:int>>"))

    def best_at_place(accepted: Column) -> Column:
        def beats(o: Column, s: Column) -> Column:
            shared = F.least(o["end"], s["end"]) - F.greatest(o["start"], s["start"])
            rank = [F.struct(x["covered"], x["coverage"], x["notice"]) for x in (o, s)]
            return (2 * shared > s["end"] - s["start"]) & (rank[0] > rank[1])

        kept = F.filter(accepted, lambda s: ~F.exists(accepted, lambda o: beats(o, s)))
        return F.transform(kept, lambda s: F.struct(s["label"], s["start"], s["end"], s["coverage"]))

    return (
        hits.where("at = -1")
        .select(ROW, "own.*")
        .join(by_row, ROW, "left")
        .select(
            F.col("key").alias(key),
            "n_words",
            "phrases",
            let(F.filter(seen, lambda s: s["coverage"] >= coverage), best_at_place).alias("spans"),
            F.coalesce(F.array_max(F.transform(seen, lambda s: s["coverage"])), F.lit(0.0)).alias("best"),
        )
    )
