"""Accounts linked through shared IP addresses: connected components.

The graph is bipartite, accounts on one side and addresses on the
other, so an address shared by millions of accounts is one node with
many edges, never a list of account pairs.  An address goes by its
smallest account, its place.  Most accounts have one place or none and
only follow it; the search for components needs no more than the links
between places, which come from accounts with several.  Labels are
account ids, so the final label is the component's smallest user_id.
Intermediate tables are stored in the shared checkpoint folder, which
cuts the lineage and lets a lost executor resume from the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctguard.operators.updates import day_number
from acctguard.session import checkpoint_dir, stored


def addresses_seen(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """(user_id, ip_address) of every export row and upsert message with an address, repeated pairs included."""
    export = raw.select("user_id", "ip_address")
    upserts = updates.where(F.col("op") == "upsert").select("user_id", "ip_address")
    return export.unionByName(upserts).where(F.col("ip_address").isNotNull())


def ip_edges(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct (user_id, ip_address) pairs from the export and from upsert messages."""
    return addresses_seen(raw, updates).distinct()


def account_nodes(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every distinct user_id of the export and of upsert messages."""
    upserts = updates.where(F.col("op") == "upsert").select("user_id")
    return raw.select("user_id").unionByName(upserts).distinct()


def labels_on_offer(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(user_id, ip_address, ip_label): for every edge, the smallest label among the accounts of its address.

    The labels of addresses are stored before they are joined back.  Spark
    can then split an address that a large share of all accounts have, which
    it can't while the join rests on the aggregation's partitions.
    """
    per_ip = edges.join(labels, "user_id").groupBy("ip_address").agg(F.min("label").alias("ip_label"))
    return edges.join(stored(per_ip, "address-labels"), "ip_address")


def _spread_labels(edges: DataFrame) -> DataFrame:
    """(user_id, label): the smallest account that ``edges`` (user_id, ip_address) lead to, for each account in them.

    Each round every account takes the smallest label at its addresses, hands
    it on to the account it was labelled with, and then takes the label of its
    label.  Rounds run until no label changes.  Labels only ever decrease and
    each is an account of the same component, so this always ends, after about
    log2 of the longest chain of shared addresses.
    """
    labels = stored(edges.select("user_id", F.col("user_id").alias("label")).distinct(), "labels")
    while True:
        offered = labels_on_offer(edges, labels).groupBy("user_id").agg(F.min("ip_label").alias("offer"))
        offered = stored(labels.join(offered, "user_id"), "offers")
        handed_on = offered.select(F.col("label").alias("user_id"), "offer")
        least = offered.select("user_id", "offer").unionByName(handed_on).groupBy("user_id").agg(F.min("offer").alias("label"))
        stepped = stored(least, "steps")
        parent = stepped.select(F.col("user_id").alias("label"), F.col("label").alias("grand"))
        jumped = stored(stepped.join(parent, "label").select("user_id", F.least("label", "grand").alias("label")), "labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "user_id").where("label <> old").limit(1).count()
        labels = jumped
        if not changed:
            return labels


def linked_accounts(edges: DataFrame) -> DataFrame:
    """(user_id, cluster_id) for each account that shares an address: the smallest user_id reachable through such addresses.

    ``edges`` (user_id, ip_address) may repeat.  They are read twice rather
    than stored, as most accounts share no address and are dropped at once.
    """
    edges = edges.select("user_id", "ip_address").where("user_id IS NOT NULL")
    shared = edges.groupBy("ip_address").agg(F.min("user_id").alias("place"), F.max("user_id").alias("last")).where("place < last")
    at = edges.join(stored(shared.drop("last"), "places"), "ip_address").select("user_id", "place")
    at = stored(at, "accounts-at-places")
    firsts = stored(at.groupBy("user_id").agg(F.min("place").alias("first"), F.max("place").alias("last")), "first-places")
    # an account's places are linked through the first of them
    links = at.join(firsts.where("first < last"), "user_id").select(F.col("place").alias("user_id"), F.col("first").alias("ip_address"))
    labels = _spread_labels(stored(links.distinct(), "links"))
    return firsts.join(labels.withColumnRenamed("user_id", "first"), "first", "left").select(
        "user_id", F.coalesce("label", "first").alias("cluster_id")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, cluster_id): the smallest user_id reachable through shared addresses."""
    clusters = nodes.join(linked_accounts(edges), "user_id", "left").select("user_id", F.coalesce("cluster_id", "user_id").alias("cluster_id"))
    return stored(clusters, "clusters")


def ip_account_clusters(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """(user_id, cluster_id, cluster_size) for every account of the export and the upserts.

    Accounts on their own are added last, with a fixed size of 1, so a query
    that asks for larger clusters never looks them up.
    """
    linked = stored(linked_accounts(addresses_seen(raw, updates)), "clusters")
    # stored for the same reason as the labels of addresses: one cluster can hold most accounts
    sizes = stored(linked.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster-sizes")
    alone = account_nodes(raw, updates).where("user_id IS NOT NULL").join(linked, "user_id", "left_anti")
    return linked.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size").unionByName(
        alone.select("user_id", F.col("user_id").alias("cluster_id"), F.lit(1).cast("long").alias("cluster_size"))
    )


def cluster_risk_summary(clusters: DataFrame, scored: DataFrame, min_size: int = 2) -> DataFrame:
    """Per cluster of at least ``min_size`` accounts: High accounts, labelled bots and top score."""
    per_account = scored.groupBy("user_id").agg(
        F.max(F.when(F.col("risk_tier") == "High", 1).otherwise(0)).alias("high"),
        F.max(F.when(F.col("is_bot_label") == 1, 1).otherwise(0)).alias("bot"),
        F.max("risk_score").alias("top"),
    )
    members = clusters.where(F.col("cluster_size") >= min_size).join(per_account, "user_id", "left")
    return members.groupBy("cluster_id").agg(
        F.first("cluster_size").alias("cluster_size"),
        F.coalesce(F.sum("high"), F.lit(0)).cast("long").alias("high_risk_accounts"),
        F.coalesce(F.sum("bot"), F.lit(0)).cast("long").alias("labelled_bots"),
        F.max("top").alias("max_risk_score"),
    )


# --- growth by day --------------------------------------------------------------------
#
# Accounts that the export alone links never part again, so each of its clusters is
# one node from then on.  Later links lead from nodes to places: addresses that several
# nodes have, or clusters of the export that others come to.  A node joins the first place
# it comes to and links that place with the others.  So only the links between places have
# a copy for each day, with those known by its end, and one search finds the clusters of
# all days.


def _later_links(raw: DataFrame, exported: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (node, day, accounts) and links (node, address, day), each with the day from which it exists.

    Day 0 is the export.  A node is a cluster of the export, named after its
    smallest account, or an account created later.  An address of the export
    goes by the name of its cluster.
    """
    upserts = updates.where(F.col("op") == "upsert").select("user_id", "ip_address", "day")
    seen = upserts.groupBy("user_id", "ip_address").agg(F.min("day").alias("day")).join(exported, "user_id", "left")
    seen = stored(seen.withColumn("node", F.coalesce("cluster_id", "user_id")), "seen")
    created = seen.where("cluster_id IS NULL").groupBy("node").agg(F.min("day").alias("day"), F.lit(1).cast("long").alias("accounts"))
    nodes = exported.groupBy(F.col("cluster_id").alias("node")).agg(F.lit(0).alias("day"), F.count(F.lit(1)).alias("accounts"))
    places = raw.where("ip_address IS NOT NULL").select("user_id", "ip_address").join(exported, "user_id")
    places = stored(places.groupBy("ip_address").agg(F.min("cluster_id").alias("place")), "exported-places")
    # no account id begins like this
    address = F.coalesce("place", F.concat(F.lit("\uffffaddress "), F.col("ip_address")))
    links = seen.where("ip_address IS NOT NULL").join(places, "ip_address", "left").select("node", address.alias("address"), "day")
    links = links.where("node <> address").groupBy("node", "address").agg(F.min("day").alias("day"))
    return stored(nodes.unionByName(created), "nodes"), stored(links, "later-links")


def cluster_growth_by_day(
    raw: DataFrame, updates: DataFrame, first_day: dt.date = dt.date(2026, 3, 1), days: int = 31
) -> DataFrame:
    """(day, cluster_id, cluster_size, size_before): every cluster of two or more accounts at the end of each day.

    Accounts link as in ``ip_account_clusters``, from the day of the first
    message that shows them at a shared address; links never lapse.
    size_before is the size of the largest cluster of the day before whose
    accounts the cluster contains, 0 if all of them are new.  Messages before
    ``first_day`` act on the first day.
    """
    spark = raw.sparkSession
    checkpoint_dir(spark)
    day = F.greatest(day_number(F.col("updated_at"), first_day) + 1, F.lit(1))
    updates = updates.withColumn("day", day).where(F.col("day") <= days)
    exported = connected_components(raw.select("user_id").distinct(), addresses_seen(raw, updates.limit(0)))
    nodes, links = _later_links(raw, exported, updates)
    visited = links.groupBy("address").agg(F.count(F.lit(1)).alias("visitors"))
    own = nodes.select(F.col("node").alias("address"), F.lit(True).alias("own"))
    # an address that one node alone has links nothing
    places = stored(visited.join(own, "address", "left").where("own OR visitors > 1").select("address"), "later-places")
    place_nodes = places.withColumnRenamed("address", "node")
    links = stored(links.join(places, "address").select("node", "address", "day"), "links-to-places")

    visits = links.join(place_nodes, "node", "left_anti")
    first = visits.groupBy("node").agg(F.min(F.struct("day", "address")).alias("first"))
    first = stored(first.select("node", F.col("first.address").alias("place"), F.col("first.day").alias("joined")), "first-visits")
    onward = visits.join(first, "node").where("address <> place").select(F.col("place").alias("node"), "address", "day")
    between = onward.unionByName(links.join(place_nodes, "node", "left_semi"))
    between = stored(between.groupBy("node", "address").agg(F.min("day").alias("day")), "links-between-places")

    named = [F.format_string("%04d %s", "day", c) for c in ("node", "address")]
    copies = between.withColumn("day", F.explode(F.sequence("day", F.lit(days)))).select(
        F.inline(F.array(*[F.struct(n.alias("user_id"), named[1].alias("ip_address")) for n in named]))
    ).distinct()
    copies = stored(copies, "links-by-day")
    roots = connected_components(copies.select("user_id").distinct(), copies).select(
        F.substring("user_id", 1, 4).cast("int").alias("day"), F.expr("substring(user_id, 6)").alias("place"),
        F.expr("substring(cluster_id, 6)").alias("root"),
    )

    # who came to each place on which day; ``was`` is the largest cluster that came as a whole
    nodes = nodes.withColumnRenamed("day", "since")
    came = nodes.join(first, "node").select(
        "place", F.col("joined").alias("day"), "node", "accounts", F.when(F.col("since") < F.col("joined"), F.col("accounts")).alias("was")
    )
    stay = nodes.join(place_nodes, "node").select(
        F.col("node").alias("place"), F.lit(0).alias("day"), "node", "accounts", F.lit(None).cast("long").alias("was")
    )
    arrivals = came.unionByName(stay).groupBy("place", "day").agg(
        F.sum("accounts").alias("accounts"), F.min("node").alias("smallest"), F.max("was").alias("was")
    )
    so_far = Window.partitionBy("place").orderBy("day")
    spans = arrivals.select(
        "place", F.col("day").alias("since"), F.coalesce(F.lead("day").over(so_far) - 1, F.lit(days)).alias("until"),
        F.sum("accounts").over(so_far).alias("accounts"), F.min("smallest").over(so_far).alias("smallest"), "was",
    )
    daily = spans.withColumn("day", F.explode(F.sequence("since", "until"))).withColumn("was", F.when(F.col("day") == F.col("since"), F.col("was")))
    members = stored(
        daily.join(roots, ["day", "place"], "left")
        .select("day", "place", F.coalesce("root", "place").alias("root"), "accounts", "smallest", "was"),
        "places-by-day",
    )
    sizes = members.groupBy("day", "root").agg(F.sum("accounts").alias("cluster_size"), F.min("smallest").alias("cluster_id"))
    sizes = stored(sizes, "sizes-by-day")
    earlier = members.join(sizes, ["day", "root"]).select((F.col("day") + 1).alias("day"), "place", F.col("cluster_size").alias("earlier"))
    before = members.join(earlier, ["day", "place"], "left").groupBy("day", "root").agg(
        F.coalesce(F.greatest(F.max("was"), F.max("earlier")), F.lit(0)).cast("long").alias("size_before")
    )
    grown = sizes.where("day > 0 AND cluster_size > 1").join(before, ["day", "root"])

    # clusters of the export stay as they are until they come to a place; single accounts are no clusters
    apart = nodes.where("accounts > 1").join(place_nodes, "node", "left_anti").join(first, "node", "left")
    apart = apart.withColumn("until", F.coalesce(F.col("joined") - 1, F.lit(days))).where("until > 0").select(
        F.explode(F.sequence(F.lit(1), "until")).alias("day"), F.col("node").alias("cluster_id"),
        F.col("accounts").alias("cluster_size"), F.col("accounts").alias("size_before"),
    )
    found = apart.unionByName(grown.select("day", "cluster_id", "cluster_size", "size_before"))
    return found.withColumn("day", F.date_add(F.lit(first_day), F.col("day") - 1))
