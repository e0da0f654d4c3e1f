"""Documents whose sets of word shingles are alike: an n-gram Jaccard join.

All shingles have one global order, rare ones first.  Two sets of
Jaccard similarity t share a token within their prefixes, which hold a
little more than a share 1 - t of each set.  Rare tokens are indexed one
by one.  Frequent tokens fall into classes and are indexed in pairs of
one class, for which the prefix reaches one token further per class; a
pair is far rarer than its tokens.  Documents under one signature are
then compared exactly.

With a smallest overlap of |x| - m tokens, a prefix is long enough once
its rare tokens, and each class's frequent tokens but one, number m + 1:
nobody can then differ in m tokens and share no signature.  Classes are as
many as the size of a set asks for, so signatures grow in proportion to it.

Frequencies are counted over all documents, for the shingles whose hash
lies in the lowest ``COUNTED`` share; those come first in the order, and
nearly every prefix ends among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.llm.components import components
from acctguard.llm.tables import BLOCK_BYTES, PACKET, in_blocks, joined, packets, stored, text_bytes, unpack
from acctguard.llm.words import find_words, mix, shingle_sets

COUNTED = 0.25
#: A token of 2 ** 5 documents or more is frequent.
FREQUENT = 6
#: Frequent tokens of a prefix in one class, roughly.
TOKENS_IN_CLASS = 3
#: Shingles compared in one go; larger groups are cut into chunks.
GROUP_SHINGLES = 4_000_000
_PAIR = np.uint64(0xA24BAED4963EE407)


def _least_overlap(size: np.ndarray | int, percent: int):
    """The fewest tokens that a set of ``size`` shares with any set alike to it."""
    return -(-size * percent // 100)


def _signatures(tokens: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set; ``rarity`` has a token's class of frequency, 1 for those of one document.

    Alike sets are of like size: their size levels, powers of 100 /
    ``percent``, are the same or neighbours.  Each set signs for its own
    level and the next, and two sets meet where both do.
    """
    size = len(tokens)
    order = np.lexsort((tokens, rarity))
    tokens, rarity = tokens[order], rarity[order]
    missing = size - int(_least_overlap(size, percent))
    share, own, found = percent / 100, int(np.log(size) / np.log(100 / percent) * (1 - 1e-9)), []
    for level in (own, own + 1):
        typical = share**-level
        classes = max(2, int((1 - share) * typical / TOKENS_IN_CLASS))
        counts = np.ones(size, np.int64)
        frequent = rarity >= FREQUENT
        if share * share * typical <= classes + 1.01:
            frequent[:] = False  # the level's smallest sets are too small for pairs
        kind = np.where(frequent, ((tokens >> np.uint64(8)) % np.uint64(classes)).astype(np.int64), -1)
        counts[np.unique(kind, return_index=True)[1]] = 0
        counts[~frequent] = 1
        end = int(np.searchsorted(np.cumsum(counts), missing + 1)) + 1
        signs = [tokens[:end][(kind[:end] < 0) & (rarity[:end] > 1)]]
        by_class = np.lexsort((tokens[:end], kind[:end]))
        by_class = by_class[kind[by_class] >= 0]
        token, kind, apart = tokens[by_class], kind[by_class], 1
        while (same := kind[apart:] == kind[:-apart]).any():
            signs.append(mix(token[:-apart][same] * _PAIR + token[apart:][same]))
            apart += 1
        found.append(mix(np.concatenate(signs) ^ np.uint64(level)))
    return np.unique(np.concatenate(found))


def _sketch(tokens: np.ndarray) -> bytes:
    """One bit per token or more: whether an odd number of the set's tokens fall on it.

    Each token that only one of two sets has changes one bit at most, so
    their sketches differ in no more bits than the sets differ in tokens.
    """
    bits = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profiles(docs: DataFrame, shingle_words: int, percent: int, block_bytes: int) -> DataFrame:
    """Each document's set size and two hashes of its set; with signatures and the set where it may have a match."""
    blocks = max(1, -(-text_bytes(docs) // block_bytes))
    dealt = in_blocks(docs.select("doc_id", "text"), "doc_id", blocks)
    limit = np.uint64(int(COUNTED * 2**64))

    def sets_of(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """All sets, how many tokens of each are counted, these tokens, and their distinct values."""
        sets = shingle_sets(find_words(table["text"], lower=True), shingle_words)
        counted = np.array([np.searchsorted(s, limit) for s in sets], np.int64)
        tokens = joined([s[:n] for s, n in zip(sets, counted)], np.uint64)
        return sets, counted, tokens, np.unique(tokens)

    def ask(table: pa.Table) -> pa.Table:
        tokens = sets_of(table)[2]
        distinct, times = np.unique(tokens, return_counts=True)
        return packets(table["_block"][0].as_py(), distinct, times.astype(np.uint32), blocks)

    def answer(table: pa.Table) -> pa.Table:
        asked = unpack(table["keys"], np.uint64)
        distinct, place = np.unique(joined(asked, np.uint64), return_inverse=True)
        times = np.bincount(place, joined(unpack(table["vals"], np.uint32), np.uint32), len(distinct))
        rarity = (np.floor(np.log2(np.maximum(times, 1))) + 1).astype(np.uint8)[place]
        cuts = np.cumsum([len(k) for k in asked])[:-1]
        return pa.table({
            "_part": table["_part"], "_block": table["_block"],
            "rarity": pa.array([x.tobytes() for x in np.split(rarity, cuts)], pa.binary()),
        })

    def profile(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets, counted, tokens, distinct = sets_of(table)
        known = joined(unpack(answers.sort_by("_part")["rarity"], np.uint8), np.uint8)
        rarity = known[np.searchsorted(distinct, tokens)]
        size = np.array([len(s) for s in sets], np.int64)
        ends = np.concatenate([[0], np.cumsum(counted)])
        alone = np.diff(np.concatenate([[0], np.cumsum(rarity == 1)])[ends])
        open_ = (size > 0) & (alone <= size - _least_overlap(size, percent))
        signatures: list = [None] * len(sets)
        for i in np.flatnonzero(open_).tolist():
            late = np.full(size[i], 255, np.uint8)
            late[: counted[i]] = rarity[ends[i] : ends[i + 1]]
            signatures[i] = _signatures(sets[i], late, percent).view(np.int64)
        hashes = [(int(mix(s).sum()), int(mix(s * _PAIR).sum())) for s in sets]
        signed = np.array(hashes, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({
            "doc_id": table["doc_id"],
            "n_shingles": pa.array(size),
            "set_a": pa.array(signed[:, 0]),
            "set_b": pa.array(signed[:, 1]),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
            "shingles": pa.array([s.tobytes() if o else None for s, o in zip(sets, open_)], pa.binary()),
            "sketch": pa.array([_sketch(s) if o else None for s, o in zip(sets, open_)], pa.binary()),
        })

    rarity = (
        dealt.groupBy("_block").applyInArrow(ask, PACKET)
        .groupBy("_part").applyInArrow(answer, "_part int, _block int, rarity binary")
    )
    return dealt.groupBy("_block").cogroup(rarity.groupBy("_block")).applyInArrow(
        profile,
        "doc_id long, n_shingles long, set_a long, set_b long, signatures array<long>, shingles binary, sketch binary",
    )


def _gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches ``values[start : start + size]`` one after another."""
    ends = np.cumsum(size)
    return values[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def _links(ids: np.ndarray, sets: list[np.ndarray], signatures: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all alike sets, directly or through others: one per set that is joined to an earlier one.

    From one set the search goes to all alike sets that no earlier one has
    reached, and on from there; only sets with a common signature are
    compared.
    """
    size = np.array([len(s) for s in sets])
    distinct, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(size)])
    signs = np.array([len(s) for s in signatures])
    _, sign = np.unique(np.concatenate(signatures), return_inverse=True)
    sign_at = np.concatenate([[0], np.cumsum(signs)])
    holders = np.repeat(np.arange(len(sets)), signs)[np.argsort(sign, kind="stable")]
    held = np.bincount(sign)
    held_at = np.cumsum(held) - held
    marked, left, found = np.zeros(len(distinct), bool), np.ones(len(sets), bool), []
    for first in range(len(sets)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            x = queue.pop()
            mine = sign[sign_at[x] : sign_at[x + 1]]
            near = _gather(holders, held_at[mine], held[mine])
            near = np.unique(near[left[near]])
            if not len(near):
                continue
            own = tokens[at[x] : at[x + 1]]
            marked[own] = True
            hits = marked[_gather(tokens, at[near], size[near])]
            marked[own] = False
            common = np.add.reduceat(hits, np.cumsum(size[near]) - size[near], dtype=np.int64)
            near = near[100 * common >= percent * (size[x] + size[near] - common)]
            found += [(int(ids[x]), int(ids[y])) for y in near]
            left[near] = False
            queue += near.tolist()
    return found


def _maybe_alike(ids: np.ndarray, size: np.ndarray, sketches: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets whose sketches allow them to be alike; alike sets always end up joined."""
    width = min(map(len, sketches))
    # a longer sketch folds into the shorter one of the same set
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])
    left, found = np.arange(len(ids)), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            apart = np.bitwise_count(bits[left] ^ bits[x]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (size[left] + size[x]) * (100 - percent)
            found += [(int(ids[x]), int(ids[y])) for y in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return found


def _split_places(near: DataFrame, sets: DataFrame, postings: DataFrame, weight: int, percent: int) -> DataFrame:
    """(doc_id, component) again for the documents of ``near``, joined only where their sketches allow a link.

    The more documents there are, the more of them chance signatures
    connect.  Sketches are a small part of a set's size, so they can travel
    once for each signature where whole sets can't.
    """
    signed = postings.select("doc_id", "n_shingles", "signature").join(near.select("doc_id"), "doc_id")
    signed = signed.join(sets.select("doc_id", "sketch"), "doc_id")

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("signature", "ascending"), ("doc_id", "ascending")])
        sign, ids, size = (table[c].to_numpy() for c in ("signature", "doc_id", "n_shingles"))
        sketches = unpack(table["sketch"], np.uint64)
        edges = np.concatenate([[0], np.flatnonzero(sign[1:] != sign[:-1]) + 1, [len(sign)]]).tolist()
        links = {x for a, b in zip(edges, edges[1:]) for x in _maybe_alike(ids[a:b], size[a:b], sketches[a:b], percent)}
        a, b = zip(*sorted(links)) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    tasks = max(1, -(-weight // (GROUP_SHINGLES // 4)))
    links = signed.withColumn("task", F.pmod(F.xxhash64("signature"), F.lit(tasks))).groupBy("task").applyInArrow(meet, "a long, b long")
    return components(links).select(F.col("node").alias("doc_id"), "component")


def _compare(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between alike ``sets`` that share a signature, enough of them to connect each group.

    Sets that signatures connect are compared in one place, so that each
    set travels once.  Where these are too many, their sketches part them
    first.  What is still too much for one place has a place for each
    signature, cut into pairs of chunks if need be.
    """
    sizes = postings.select("doc_id", "n_shingles").distinct()

    def weighed(near: DataFrame) -> tuple[DataFrame, DataFrame]:
        weights = stored(sizes.join(near, "doc_id").groupBy("component").agg(F.sum("n_shingles").alias("weight")), "weights")
        return stored(near.join(weights, "component"), "places"), weights

    near = components(postings.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    near, weights = weighed(near.withColumnRenamed("node", "doc_id"))
    crowded = F.col("weight") > GROUP_SHINGLES
    too_much = weights.where(crowded).agg(F.sum("weight")).first()[0]
    if too_much:
        parted = _split_places(near.where(crowded), sets, postings, too_much, percent)
        near, weights = weighed(near.where(~crowded).select("doc_id", "component").unionByName(parted))
    whole = near.where(~crowded).select("doc_id", F.xxhash64("component").alias("place"))
    whole = whole.join(sets.select("doc_id", "signatures", "shingles"), "doc_id")
    signed = postings.select("doc_id", "n_shingles", "signature").join(near.where(crowded).select("doc_id", "component"), "doc_id")
    met = signed.groupBy("component", "signature").agg(F.sum("n_shingles").alias("sign_weight"), F.count(F.lit(1)).alias("n"))
    cut = (
        signed.join(met.where("n > 1"), ["component", "signature"])
        .withColumn("chunks", F.ceil(F.col("sign_weight") / GROUP_SHINGLES).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(
            "doc_id", F.array("signature").alias("signatures"),
            F.xxhash64("component", "signature", F.least("own", "other"), F.greatest("own", "other")).alias("place"),
        )
        .join(sets.select("doc_id", "shingles"), "doc_id")
    )
    total = weights.agg(F.sum("weight")).first()[0] or 0
    tasks = max(1, -(-total // (GROUP_SHINGLES // 4)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("doc_id", "ascending")])  # a repeated task finds the same links
        place, ids = table["place"].to_numpy(), table["doc_id"].to_numpy()
        sets, signatures = unpack(table["shingles"], np.uint64), table["signatures"].combine_chunks()
        ends, values = signatures.offsets.to_numpy(), signatures.values.to_numpy()
        signs = [values[a:b] for a, b in zip(ends, ends[1:])]
        edges = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1, [len(place)]]).tolist()
        links = [x for a, b in zip(edges, edges[1:]) for x in _links(ids[a:b], sets[a:b], signs[a:b], percent)]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (
        whole.unionByName(cut).withColumn("task", F.pmod("place", F.lit(tasks)))
        .groupBy("task").applyInArrow(compare, "a long, b long")
    )


def group_similar(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of ``docs`` (doc_id, text).

    Words are lower-cased (A-Z).  Documents link when their sets of
    distinct ``shingle_words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 (1 to 99) or more; component_id is the smallest doc_id that
    links lead to, the document's own included.  A text with fewer words
    is one shingle; a null or empty one has none and links with nothing.
    Rows with a null doc_id are returned with a null component_id.
    Documents with one and the same set are compared once.
    """
    profiles = stored(_profiles(docs, shingle_words, percent, block_bytes), "profiles")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")).where("first_id IS NOT NULL"),
        "classes",
    )
    first = classes.select(F.col("first_id").alias("doc_id"), *same)
    open_ = (
        profiles.where("signatures IS NOT NULL").select("doc_id", *same, "signatures")
        .join(first, ["doc_id", *same], "left_semi")
    )
    postings = open_.select("doc_id", "n_shingles", F.explode("signatures").alias("signature"))
    shared = stored(
        postings.groupBy("signature")
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1"),
        "signatures",
    )
    postings = stored(postings.join(shared, "signature").drop("n"), "postings")
    sets = profiles.where("signatures IS NOT NULL").select("doc_id", "n_shingles", "signatures", "shingles", "sketch")
    links = _compare(sets, postings, percent)
    found = components(links)
    groups_of = stored(
        classes.join(found, classes.first_id == found.node, "left")
        .select(*same, F.coalesce("component", "first_id").alias("component_id")),
        "set_components",
    )
    return (
        profiles.select("doc_id", *same).join(groups_of, same, "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are not near copies of a document with a smaller doc_id's group; all columns stay.

    Rows with a null doc_id stay.
    """
    groups = group_similar(docs, shingle_words, percent)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_copies_at_90(docs: DataFrame) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return group_similar(docs, shingle_words=3, percent=90)
