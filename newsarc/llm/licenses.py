"""License notices in documents, found by ordered signature rules.

A rule is a regular expression for the words around one keyword.  Texts without any word that license
notices share are passed over; in the rest, only the words around a keyword are shown to the
rules of that keyword.  Rules have a priority: a license tag says more than a notice, a notice more than a
mention.  A finding that lies within another of the same or a higher priority is suppressed.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII without letters and digits.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A text without any of these strings has no notice: every rule needs one of them.
GATES = ("licen", "domain", "copyright", "rights", "under", "proprietary", "permission", "redistribution", "warrant")
#: Words before and after a keyword that its rules see.
BEFORE, AFTER = 10, 14

#: Phrases that are always reported: keyword, words from the keyword on, label.
PHRASES = (
    ("mit", "mit license", "mit"),
    ("apache", "apache license", "apache"),
    ("general", "general public license", "gpl"),
)

#: Licenses: label, keyword, and the name from the keyword on, in lower-case words parted by one space.
LICENSES = (
    ("0bsd", "0bsd", "0bsd"),
    ("afl", "academic", "academic free"),
    ("agpl", "affero", "affero general public"),
    ("agpl", "agpl", "agpl(?: ?v?3(?: 0)?)?"),
    ("apache", "apache", "apache(?: software)?(?: v(?:ersion)?)?(?: [12](?: [01])?)?"),
    ("apsl", "apsl", "apsl(?: [12] [0-2])?"),
    ("artistic", "artistic", "artistic(?: 2 0)?"),
    ("beerware", "beerware", "beerware"),
    ("bsd", "bsd", "bsd(?: [0234] clause| style| new)?"),
    ("bsl", "bsl", "bsl(?: 1 [01])?"),
    ("boost", "boost", "boost(?: software)?(?: 1 0)?"),
    ("busl", "business", "business source"),
    ("cc-by", "cc", "cc by(?: [1234] [05])?(?! (?:nc|nd|sa)\\b)"),
    ("cc-by-nc", "cc", "cc by nc(?: [1234] [05])?(?! (?:nd|sa)\\b)"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1234] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1234] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1234] [05])?(?! (?:non|no|share))"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?! (?:no|share))"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv\\w*"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv\\w*"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cddl", "common", "common development and distribution"),
    ("cecill", "cecill", "cecill(?: [bc]| 2 [01])?"),
    ("cpal", "cpal", "cpal(?: 1 0)?"),
    ("cpl", "common", "common public"),
    ("ecl", "educational", "educational community"),
    ("efl", "eiffel", "eiffel forum"),
    ("elastic", "elastic", "elastic(?: 2 0)?"),
    ("epl", "eclipse", "eclipse public"),
    ("epl", "epl", "epl(?: [12] 0)?"),
    ("eupl", "eupl", "eupl(?: 1 [012])?"),
    ("eupl", "european", "european union public"),
    ("gfdl", "gfdl", "gfdl(?: 1 [123])?"),
    ("gfdl", "documentation", "(?<=free @)documentation"),
    ("gpl", "general", "(?<!(?:affero|lesser|library) @)general public"),
    ("gpl", "gpl", "gpl(?: ?v?[123](?: 0)?)?"),
    ("isc", "isc", "isc"),
    ("lgpl", "lesser", "lesser general public"),
    ("lgpl", "library", "library general public"),
    ("lgpl", "lgpl", "lgpl(?: ?v?[23](?: [01])?)?"),
    ("lppl", "latex", "latex project public"),
    ("mit", "mit", "mit"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl", "mpl", "mpl(?: [12] [01])?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("ncsa", "ncsa", "ncsa"),
    ("odbl", "database", "(?<=open @)database"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("ofl", "ofl", "ofl(?: 1 [01])?"),
    ("ofl", "font", "(?<=open @)font"),
    ("openssl", "openssl", "openssl"),
    ("osl", "osl", "osl(?: [123] [01])?"),
    ("php", "php", "php(?: 3 01?)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf", "python", "python(?: software foundation)?"),
    ("ruby", "ruby", "ruby"),
    ("sspl", "server", "server side public"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal", "universal permissive"),
    ("vim", "vim", "vim"),
    ("w3c", "w3c", "w3c(?: software)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl", "zope", "zope public"),
)
#: Names that are also ordinary words, places or products: they need the word license beside them, or "licensed under" before.
ORDINARY = {"0bsd", "beerware", "boost", "bsl", "ecl", "elastic", "isc", "mit", "ncsa", "openssl", "php", "postgresql", "psf", "ruby", "upl", "vim", "w3c", "x11", "zlib"}
#: Words that may stand between "under" and a license's name.
LINKS = "(?:(?:the|a|an|terms|conditions|of|and|or|either|both|dual|gnu|new|modified|simplified|standard|permissive|open|source|free|software|licen[cs]es?|same|following) ){0,7}?"
LICENSE = " (?:public )?licen[cs]e"
NUMBER = "(?: v(?:ersion)?)?(?: \\d+)*"
#: Forms in which a license is named: priority (1 is highest), score, whether ordinary words may be the name, and the words around the name.
#: An at sign marks the keyword.
FORMS = (
    (1, 1.0, True, "spdx licen[cs]e identifier (?:[^ ]+ )?@{name}(?: \\d)*(?: only| or later)?"),
    (2, 0.95, True, "licen[cs]ed (?:[^ ]+ )?under {links}@{name}(?:{license})?{number}"),
    (2, 0.95, True, "(?:released|distributed|published|available|provided|covered) (?:[^ ]+ ){{0,2}}under {links}@{name}{license}{number}"),
    (2, 0.9, False, "(?:released|distributed|published|available|provided|covered) (?:[^ ]+ ){{0,2}}under {links}@{name}{number}"),
    (3, 0.9, True, "(?:subject to|terms of|accordance with|conditions of|copy of) (?:[^ ]+ ){{0,3}}?@{name}{license}{number}"),
    (3, 0.85, True, "licen[cs]e (?:is )?(?:the )?@{name}{license}"),
    (3, 0.85, False, "licen[cs]e (?:is )?(?:the )?@{name}"),
    (4, 0.8, True, "@{name}{license}{number}"),
)
#: Sentences of the license texts themselves, which seldom name the license: label, keyword, expression.
TEXTS = (
    ("apache", "compliance", "not use this file except in @compliance with the licen[cs]e"),
    ("bsd", "forms", "redistribution and use in source and binary @forms with or without modification are permitted"),
    ("boost", "organization", "permission is hereby granted free of charge to any person or @organization obtaining a copy"),
    ("cc0", "waives", "@waives abandons and surrenders all of affirmer s copyright"),
    ("gpl", "redistribute", "you can @redistribute it and or modify it under the terms of the gnu general public"),
    ("isc", "fee", "distribute this software for any purpose with or without @fee is hereby granted"),
    ("lgpl", "redistribute", "you can @redistribute it and or modify it under the terms of the gnu lesser general public"),
    ("mit", "charge", "permission is hereby granted free of @charge to any person obtaining a copy"),
    ("mpl", "mozilla", "source code form is subject to the terms of the @mozilla public"),
    ("ofl", "font", "permission is hereby granted free of charge to any person obtaining a copy of the @font software"),
    ("unlicense", "unencumbered", "free and @unencumbered software released into the public domain"),
    ("zlib", "warranty", "provided as is without any express or implied @warranty in no event will the authors"),
)
#: Notices that name no license: label, priority, score, keyword, expression.
NOTICES = (
    ("public-domain", 2, 0.9, "domain", "(?:dedicated to|released into|placed in|in) the public @domain"),
    ("public-domain", 4, 0.6, "domain", "public @domain(?: dedication)?"),
    ("all-rights-reserved", 2, 0.7, "rights", "all @rights reserved"),
    ("copyright", 4, 0.4, "copyright", "@copyright (?:c )?(?:19|20)\\d\\d"),
    ("proprietary", 3, 0.8, "proprietary", "@proprietary (?:and confidential|licen[cs]e|software)"),
)
PRIORITIES = 4

RULE = {"keyword": "string", "rule": "int", "label": "string", "priority": "int", "score": "double", "base": "boolean", "pattern": "string"}


def signature_rules() -> list[tuple]:
    """All rules in order: the phrases that always stay, sentences of license texts, the licenses in each form, and the plain notices."""
    order = count()
    rules = [(key, next(order), label, PRIORITIES, 0.8, True, f"@{words}") for key, words, label in PHRASES]
    rules += [(key, next(order), label, 2, 0.95, False, text) for label, key, text in TEXTS]
    for priority, score, ordinary, form in FORMS:
        for label, key, name in LICENSES:
            if ordinary or label not in ORDINARY:
                rules.append((key, next(order), label, priority, score, False, form.format(name=f"(?:{name})", links=LINKS, license=LICENSE, number=NUMBER)))
    rules += [(key, next(order), label, priority, score, False, text) for label, priority, score, key, text in NOTICES]
    return [(*rule[:-1], f"(?<![^ ]){rule[-1]}(?![^ ])") for rule in rules]


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _words_in(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def license_findings(docs: DataFrame) -> DataFrame:
    """Findings that are not suppressed: doc_id, text_key, label, rule, score, base, first and last (word numbers from 0).

    Rows that repeat a document and its text are scanned as one.
    """
    rules = signature_rules()
    keywords = F.array(*(F.lit(key) for key in sorted({rule[0] for rule in rules})))
    text = F.col("text")
    gate = F.lower(text)
    noticed = docs.where(reduce(or_, (gate.contains(word) for word in GATES)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(WORD), F.lit(0))
    places = F.filter(F.transform("words", lambda word, i: F.struct(word.alias("keyword"), i.alias("at"))), lambda x: F.array_contains(keywords, x["keyword"]))

    def around(place: Column) -> Column:
        before = F.slice("words", F.greatest(place["at"] - BEFORE + 1, F.lit(1)), F.least(place["at"], F.lit(BEFORE)))
        after = F.array_join(F.slice("words", place["at"] + 1, AFTER), " ")
        return F.concat(F.array_join(F.transform(before, lambda word: F.concat(word, F.lit(" "))), ""), F.lit("@"), after)

    seen = F.transform(places, lambda place: F.struct(place["keyword"].alias("keyword"), place["at"].alias("at"), around(place).alias("around")))
    keyed = noticed.select("doc_id", _text_key(text).alias("text_key"), words.alias("words"))
    shown = keyed.select("doc_id", "text_key", F.inline(seen))
    # The rules are a fixed table of a few hundred short rows.
    written = F.lit(json.dumps([dict(zip(RULE, rule)) for rule in rules]))
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(written, f"array<struct<{', '.join(map(' '.join, RULE.items()))}>>")))
    # One fixed expression for each keyword decides whether its rules are tested one by one.
    worth = F.lit(False)
    for key in sorted({rule[0] for rule in rules}):
        together = "|".join(f"(?:{rule[-1]})" for rule in rules if rule[0] == key)
        worth = F.when(F.col("keyword") == key, F.col("around").rlike(together)).otherwise(worth)
    matched = shown.where(worth).join(F.broadcast(table), "keyword").withColumn("match", F.call_function("regexp_extract", F.col("around"), F.col("pattern"), F.lit(0))).where("match <> ''")
    found = matched.select(
        "doc_id", "text_key", "label", "rule", "priority", "score", "base",
        (F.col("at") - _words_in(F.substring_index("match", "@", 1))).cast("long").alias("first"),
        (F.col("at") + _words_in(F.substring_index("match", "@", -1))).cast("long").alias("last"),
    ).distinct()

    earlier = Window.partitionBy("doc_id", "text_key").orderBy("first", F.desc("last"), "priority", "rule").rowsBetween(Window.unboundedPreceding, -1)
    covers = [F.coalesce(F.max(F.when((F.col("priority") <= p) & ~F.col("base"), F.col("last"))).over(earlier), F.lit(-1)) for p in range(1, PRIORITIES + 1)]
    judged = found.withColumn("covered_to", F.element_at(F.array(*covers), F.col("priority")))
    return judged.where("base or covered_to < last").drop("covered_to", "priority")


def licenses(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_words, the fixed phrases' places and labels, all labels, and a score.

    ``score`` is that of the surest finding, 0 without one.  A null or empty text has no words and no labels.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    places = F.when(F.col("base"), F.col("first"))
    found = license_findings(docs).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(
        F.count(places).alias("n_base"), F.min(places).alias("first_word"), F.max(places).alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("score").alias("score"),
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    every = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), n_words.alias("n_words"))
    both = every.join(found, every["doc_id"].eqNullSafe(found["of_doc"]) & (every["text_key"] == found["of_text"]), "left")
    return both.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def license_report(spark, tables_dir: str) -> DataFrame:
    """License notices in every row of ``documents``."""
    return licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
