"""How text filters overlap, for every order in which they can be applied.

Each filter stores a table of the rows that fail it.  What a filter removes
after others have run are its failing rows without those of the others (a
left-anti join); what they removed before it could are the rows it shares
with them (a left-semi join).  Neither depends on the order of the filters
before it, so every set of earlier filters is worked out once, all of them
in the same join, and the orders are put together from these counts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctguard.llm.tables import stored

def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """The failure conditions that a text and its words decide, by filter name."""
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 3,
        "D": text.rlike(r"[#$%&*|]"),
    }


COPIES = "E"
FILTERS = ("A", "B", "C", "D", COPIES)


def failing_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(filter, row, doc_id, part), one stored table for each filter, and (part, documents).

    ``row`` numbers the rows of ``docs``, so that repeated or null ids stay
    apart.  A row fails ``COPIES`` if its text stands under a smaller doc_id
    anywhere; a null doc_id counts as larger than all others.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("words", words)
    failed = [F.when(test, F.lit(name)) for name, test in text_filters(F.col("text"), F.col("words")).items()]
    judged = stored(
        texts.select("row", "doc_id", "part", F.sha2("text", 256).alias("text_hash"), F.array_compact(F.array(*failed)).alias("filters")),
        "judged-texts",
    )
    # both sides of the join are stored, so that Spark can split the rows of a text that very many share
    firsts = judged.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = stored(firsts, "repeated-texts")
    copies = judged.join(firsts, "text_hash").where("doc_id > first OR (doc_id IS NULL AND first IS NOT NULL)")
    failing = judged.select(F.explode("filters").alias("filter"), "row", "doc_id", "part").unionByName(
        copies.select(F.lit(COPIES).alias("filter"), "row", "doc_id", "part")
    )
    return stored(failing, "failing-rows", by=("filter",)), judged.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))


def removals(failing: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter, earlier, removed, redundant, good_lost, toxic_lost) for each filter and set of earlier ones.

    ``earlier`` is the set as a sum of bits.  Sets without any row are absent.
    """
    good, toxic = (labels.where(F.col(c) == 1).select("doc_id") for c in ("quality", "toxic"))
    rows = failing.withColumn("kind", F.lit("removed"))
    rows = rows.unionByName(failing.join(good, "doc_id", "left_semi").withColumn("kind", F.lit("good_lost"))).unionByName(
        failing.join(toxic, "doc_id", "left_semi").withColumn("kind", F.lit("toxic_lost"))
    )
    bit = F.create_map(*[F.lit(x) for i, f in enumerate(FILTERS) for x in (f, 1 << i)])[F.col("filter")]
    sets = F.filter(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1)), lambda s: s.bitwiseAND(bit) == 0)
    # rows meet by number before they multiply, so that only these few columns travel, once
    late = rows.select("row", "part", "filter", "kind").repartition("row").withColumn("earlier", F.explode(sets))
    others = failing.select(F.col("row").alias("_row"), bit.alias("_bit")).repartition("_row")
    before = (F.col("row") == F.col("_row")) & (F.col("earlier").bitwiseAND(F.col("_bit")) != 0)
    gone = late.where("kind = 'removed'").join(others, before, "left_semi").withColumn("kind", F.lit("redundant"))
    kinds = ("removed", "redundant", "good_lost", "toxic_lost")
    return late.join(others, before, "left_anti").unionByName(gone).groupBy("part", "filter", "earlier").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds]
    )


def filter_orders() -> Column:
    """Every order of the filters, step by step: filter_order, step, filter and the set of ``earlier`` ones."""
    steps = []
    for order in itertools.permutations(FILTERS):
        for i, name in enumerate(order):
            earlier = sum(1 << FILTERS.index(f) for f in order[:i])
            steps.append(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(name).alias("filter"), F.lit(earlier).alias("earlier")))
    return F.array(*steps)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each ``lang``.

    One row per part (a lang; null: empty string), filter_order and step,
    with the documents kept after the step, removed in it, redundant (they
    fail its filter but went earlier), unique_fails (they fail no other
    filter), good_lost and toxic_lost (removed ones that ``labels`` marks with
    quality or toxic 1), and shapley, the filter's removals summed over all
    orders.

    Null texts count as empty.  Each row of ``docs`` is a document of its
    own, whatever its id.  Labels of repeated ids hold if any of them does.
    Without documents there is no row.
    """
    failing, parts = failing_rows(docs)
    counts = removals(failing, labels)
    steps = parts.select("part", "documents", F.inline(filter_orders())).join(counts, ["part", "filter", "earlier"], "left")
    steps = steps.na.fill(0, ["removed", "redundant", "good_lost", "toxic_lost"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    anywhere = Window.partitionBy("part", "filter")
    return steps.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant",
        # a filter removes fewest when it comes last: those that no other filter catches
        F.min("removed").over(anywhere).alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(anywhere).alias("shapley"),
    )
