"""License notices inside documents, found by MinHash over overlapping windows of words.

Text is cut into overlapping windows of word pairs, for each notice about
twice as long as the notice, so that one window holds all of it.  One hash
function makes one band: a window meets the notice in it when their
smallest hashes agree.  Every notice has its own hash functions, taken from
a fixed supply: those that give the notice a very small hash, which few
other pairs undercut, at a pair with a telling word.  Their number follows
from the notice's length, so that notices of every length are met with a
probability above ``RECALL``.  The notice's pairs are then counted in the
text around the window.

A text that has none of the telling words cannot meet a notice, and is not
cut into words at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctguard.llm.license_texts import NOTICES

RECALL = 0.99
#: Bands at least for a notice that may have changed words, each at another pair, so that some stay.
LEAST_BANDS = 4
SUPPLY = 4096


class Template(NamedTuple):
    """A notice's word pairs, those it must have, its window, and (seed, smallest hash, pair, telling word) of its bands."""

    name: str
    needed: list[int]
    must: list[int]
    window: int
    step: int
    bands: list[tuple[int, int, int, str]]


def _words(text: Column) -> Column:
    """Words in lower case, cut at anything but a-z and 0-9; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")


def _shingles(words: str) -> Column:
    """Hashes of every two neighbouring words."""
    one_less = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, one_less), F.slice(words, 2, one_less), lambda a, b: F.xxhash64(a, b))


def _worked_out(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` so that each is worked out once a row, not again wherever a later expression uses it."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def plan_bands(words: list[str], shingles: list[int], window: int, least_contained: float) -> list[tuple[int, int, int, str]]:
    """The hash functions by which a notice is looked up, those at the longest words first.

    A band fails if its pair was changed, or if one of the window's other
    pairs has a smaller hash.
    """
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, SUPPLY)
    hashes = seeds[:, None] ^ np.array(shingles, np.int64)
    smallest, at = hashes.min(axis=1), hashes.argmin(axis=1)
    undercut = smallest / 2.0**64 + 0.5
    best: dict[int, int] = {}
    for k in np.argsort(undercut).tolist():
        best.setdefault(shingles[at[k]], k)
    telling = {x: max(words[i : i + 2], key=len) for i, x in enumerate(shingles)}
    bands, missed = [], 1.0
    may_change = (1 - least_contained) * len(set(shingles)) >= 1
    least, unchanged = (LEAST_BANDS, least_contained) if may_change else (1, 1.0)
    others = window - unchanged * len(set(shingles))
    for x in sorted(best, key=lambda x: (-len(telling[x]), telling[x], x)):
        if len(bands) >= least and missed < 1 - RECALL:
            break
        k = best[x]
        bands.append((int(seeds[k]), int(smallest[k]), x, telling[x]))
        missed *= 1 - unchanged * (1 - undercut[k]) ** others
    return bands


def plan_templates(found: list[tuple[str, list[str], list[int]]], least_contained: float) -> list[Template]:
    """Templates from (name, words, shingles).

    Where a notice is nearly contained in another license's, such as that of
    another version, it must have the pairs that the other lacks.
    """
    templates = []
    for name, words, shingles in found:
        own, must = set(shingles), set()
        for other, _, theirs in found:
            lacking = own - set(theirs)
            if other != name and len(lacking) <= (1 - least_contained) * len(own):
                must |= lacking
        step = max(len(shingles) - 1, 1)
        window = max(2 * step, len(shingles)) if len(shingles) > 2 else len(shingles)
        if shingles:
            bands = plan_bands(words, shingles, window, least_contained)
            templates.append(Template(name, sorted(own), sorted(must), window, step, bands))
    return templates


def _numbers(values: Sequence[int]) -> Column:
    """An array of constants, written as one string so that plans stay small."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast("array<bigint>")


def find_licenses(
    docs: DataFrame, notices: dict[str, str | Sequence[str]] = NOTICES, least_contained: float = 0.9,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, license, contained, n_windows) for each document and license it holds a notice or text of.

    ``contained`` is the largest share of a notice's shingles found in
    one stretch of text; ``n_windows`` counts the windows that show it.
    ``notices`` gives one or several wordings, of two words or more, for
    each license; null and empty texts and documents without a notice give
    no row.
    """
    spark = docs.sparkSession
    wordings = [(name, x) for name, given in notices.items() for x in ([given] if isinstance(given, str) else given)]
    none = spark.createDataFrame([], f"doc_id {docs.schema[key].dataType.simpleString()}, license string, contained double, n_windows long")
    if not wordings:
        return none
    known = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(x).alias("notice")) for n, x in wordings])).alias("x"))
    known = _worked_out(known, F.col("x.name").alias("name"), _words(F.col("x.notice")).alias("w"))
    templates = plan_templates([(r.name, r.w, r.s) for r in known.select("name", "w", _shingles("w").alias("s")).collect()], least_contained)
    if not templates:
        return none

    telling = {word for t in templates for *_, word in t.bands}
    # a word that holds another telling word need not be looked for
    telling = sorted(w for w in telling if not any(v != w and v in w for v in telling))
    lower = _worked_out(docs, F.col(key).alias("doc_id"), F.lower(F.col(text)).alias("text"))
    may_hold = F.lit(False)
    for word in telling:
        may_hold |= F.col("text").contains(word)
    words = _worked_out(lower.where(may_hold), F.col("doc_id"), _words(F.col("text")).alias("w"))
    cut = _worked_out(words, F.col("doc_id"), _shingles("w").alias("s"))

    notice = F.array(*[
        F.struct(
            F.lit(t.name).alias("license"), _numbers(t.needed).alias("needed"), _numbers(t.must).alias("must"),
            F.lit(t.window).alias("window"), F.lit(t.step).alias("step"), _numbers([x for _, _, x, _ in t.bands]).alias("behind"),
            F.arrays_zip(_numbers([b[0] for b in t.bands]).alias("seed"), _numbers([b[1] for b in t.bands]).alias("low")).alias("bands"),
        )
        for t in templates
    ])
    # a window can only meet a notice by the pair behind one of the notice's smallest hashes
    asked = cut.select("doc_id", "s", F.explode(F.filter(notice, lambda t: F.arrays_overlap(t["behind"], F.col("s")))).alias("t"))

    def meets(i: Column) -> Column:
        inside = F.slice("s", i, F.col("t.window"))
        return F.exists("t.bands", lambda b: F.array_min(F.transform(inside, lambda x: x.bitwiseXOR(b["seed"]))) == b["low"])

    length = F.size("t.needed")
    reach = F.col("t.step") + 1
    met = F.filter(F.sequence(F.lit(1), F.size("s"), F.col("t.step")), meets)
    around = F.transform(met, lambda i: F.slice("s", F.greatest(i - reach, F.lit(1)), F.col("t.window") + 2 * reach))
    near = _worked_out(asked, F.col("doc_id"), F.col("t"), around.alias("around")).select("doc_id", "t", F.explode("around").alias("near"))
    return (
        near.where(F.size(F.array_except("t.must", "near")) == 0)
        .select("doc_id", "t.license", (F.size(F.array_intersect("t.needed", "near")) / length).alias("contained"))
        .where(F.col("contained") >= least_contained)
        .groupBy("doc_id", "license")
        .agg(F.max("contained").alias("contained"), F.count(F.lit(1)).alias("n_windows"))
    )
