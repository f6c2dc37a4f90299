"""Authors behind the spellings of their names.

Two names may be one person if one letter differs, if one of them leaves out a middle name, or if one has only the
initial of the first name.  Whether they are is told by where and when they write: how much a shared site, language or time says is
learned from the archive itself, without labels.  What chance alone would give is counted from all names;
expectation maximisation then finds how often true spellings of one author agree, and how many of the pairs are such.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsarc.functions.bylines import people
from newsarc.functions.publishers import site_host
from newsarc.operators.edits import one_edit_apart
from newsarc.operators.graph import connected_components
from newsarc.session import ensure_checkpoint_dir
from newsarc.sources import tables

KINDS = ("initial", "middle", "spelling")
EVIDENCE = ("same_site", "same_language", "same_time")
#: Names are joined if they are one author with at least this chance.
SURE = 0.9
#: Pairs of each kind that the model assumes to have seen beforehand, half of them one author.
ASSUMED = 2.0
ROUNDS = 100


def name_pairs(names: DataFrame) -> DataFrame:
    """``(name, other, kind)``: names of two or more words that may be spellings of each other.

    ``names`` has distinct names in the column ``name``.  A name with an initial stands in ``name``, so does one with a middle name.
    """
    words = F.split(F.replace("name", F.lit("."), F.lit("")), " ")
    parts = names.select("name", words[0].alias("first"), F.element_at(words, -1).alias("last"), F.size(words).alias("size")).where("size > 1")
    plain = parts.where("size = 2 and length(first) > 1").select(F.col("name").alias("other"), F.col("first").alias("other_first"), "last")
    initial = (parts.where("length(first) = 1").join(plain.withColumn("first", F.left("other_first", F.lit(1))), ["first", "last"])
               .select("name", "other", F.lit("initial").alias("kind")))
    middle = (parts.where("size > 2 and length(first) > 1").join(plain.withColumnRenamed("other_first", "first"), ["first", "last"])
              .select("name", "other", F.lit("middle").alias("kind")))
    whole = parts.where("length(first) > 1").select("name")
    spelling = one_edit_apart(whole, whole.withColumnRenamed("name", "other"), "name", "other").where("name < other")
    return initial.unionByName(middle).unionByName(spelling.withColumn("kind", F.lit("spelling"))).dropDuplicates(["name", "other"])


def agreement(pairs: DataFrame, places: DataFrame, value: str) -> DataFrame:
    """Pairs whose two names occur with the same value in ``places`` (distinct ``name`` and ``value``)."""
    own, others = places.select("name", value), places.select(F.col("name").alias("other"), value)
    return pairs.select("name", "other").join(own, "name").join(others, ["other", value]).select("name", "other").distinct()


def chance_agreement(places: DataFrame, value: str) -> float:
    """How likely two names drawn at random share a value."""
    counts = places.groupBy(value).count()
    total = F.sum("count")
    return counts.agg(F.coalesce(F.sum(F.col("count").cast("double") ** 2) / (total * total), F.lit(0.5))).first()[0]


def learn_weights(patterns: list[tuple], chance: dict[str, float]) -> tuple[dict[str, float], dict[str, float]]:
    """How often spellings of one author agree on each piece of evidence, and the share of such pairs by kind.

    ``patterns`` holds kind, one truth value for each piece of evidence, and the number of pairs with these.
    """
    agree, share = {name: 0.9 for name in EVIDENCE}, {kind: 0.5 for kind in KINDS}
    for _ in range(ROUNDS):
        same = [(kind, seen, n, n * same_author(kind, seen, agree, share, chance)) for kind, *seen, n in patterns]
        total = sum(likely for *_, likely in same)
        agree = {name: (sum(likely for _, seen, _, likely in same if seen[i]) + ASSUMED * 0.9) / (total + ASSUMED) for i, name in enumerate(EVIDENCE)}
        share = {kind: (sum(likely for own, *_, likely in same if own == kind) + ASSUMED / 2) / (sum(n for own, _, n, _ in same if own == kind) + ASSUMED) for kind in KINDS}
    return agree, share


def same_author(kind: str, seen: list[bool], agree: dict[str, float], share: dict[str, float], chance: dict[str, float]) -> float:
    """The chance that a pair with this evidence is one author."""
    one, two = share[kind], 1 - share[kind]
    for name, found in zip(EVIDENCE, seen):
        one *= agree[name] if found else 1 - agree[name]
        two *= chance[name] if found else 1 - chance[name]
    return one / (one + two) if one + two else 0.0


def author_identities(articles: DataFrame) -> DataFrame:
    """``(name, author, articles)``: for every name in bylines the author it stands for, and its distinct articles.

    ``author`` is the spelling with most articles (ties to the smaller name).  An initial stands for the likeliest of the authors that it
    fits, so it never makes two authors one.
    """
    ensure_checkpoint_dir(articles.sparkSession)
    signed = articles.select("article_id", site_host("publisher", "requested_url").alias("site"), "language", F.year("crawl_ts").alias("year"),
                             F.explode(people("author")).alias("name"))
    seen = signed.groupBy("name", "site", "language", "year").agg(F.count_distinct("article_id").alias("articles")).checkpoint()
    names = signed.groupBy("name").agg(F.count_distinct("article_id").alias("articles")).checkpoint()

    pairs = name_pairs(names).checkpoint()
    judged, chance = pairs, {}
    for evidence, value in zip(EVIDENCE, ("site", "language", "year")):
        places = seen.where(F.col(value).isNotNull()).select("name", value).distinct()
        chance[evidence] = min(max(chance_agreement(places, value), 1e-6), 1 - 1e-6)
        judged = judged.join(agreement(pairs, places, value).withColumn(evidence, F.lit(True)), ["name", "other"], "left")
    judged = judged.fillna(False, list(EVIDENCE)).checkpoint()
    patterns = [tuple(row) for row in judged.groupBy("kind", *EVIDENCE).count().collect()]  # at most 24 rows
    agree, share = learn_weights(patterns, chance)

    linked = judged.withColumn("sure", chance_column(agree, share, chance)).where(F.col("sure") >= SURE)
    best = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("sure"), "other"))
    linked = linked.withColumn("place", best).where((F.col("kind") != "initial") | (F.col("place") == 1))
    groups = connected_components(linked.select("name", "other")).withColumnRenamed("node", "name")
    grouped = names.join(groups, "name", "left").withColumn("component", F.coalesce("component", "name"))
    chosen = grouped.groupBy("component").agg(F.min(F.struct(-F.col("articles"), "name"))["name"].alias("author"))
    return grouped.join(chosen, "component").select("name", "author", "articles")


def chance_column(agree: dict[str, float], share: dict[str, float], chance: dict[str, float]) -> Column:
    """:func:`same_author` as a column: the weights of all evidence, summed as logarithms."""
    def odds(one: float, two: float) -> Column:
        return F.lit(math.log(max(one, 1e-9) / max(two, 1e-9)))

    weight = F.lit(0.0)
    for kind in KINDS:
        weight = F.when(F.col("kind") == kind, odds(share[kind], 1 - share[kind])).otherwise(weight)
    for name in EVIDENCE:
        weight += F.when(F.col(name), odds(agree[name], chance[name])).otherwise(odds(1 - agree[name], 1 - chance[name]))
    return 1 / (1 + F.exp(-weight))


def author_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_identities(tables.articles(spark, tables_dir))
