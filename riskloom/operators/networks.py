"""Cross-client risk analysis: shared identities, transfer networks, rings and fund tracing."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.money import money_sum
from riskloom.functions.names import normalize_email, name_key
from riskloom.operators.activity import is_large, filter_transfers
from riskloom.operators.communities import describe_communities, louvain_communities
from riskloom.operators.graphs import (
    with_reverse_edges,
    connected_components,
    strong_components,
    with_endpoint_values,
)
from riskloom.operators.joins import hot_keys, lookup
from riskloom.operators.outcomes import confirmed_clients
from riskloom.sources.scratch import materialize, materialize_if_needed

_CHECKPOINT_INTERVAL = 5


def flows(transfers: DataFrame) -> DataFrame:
    """Aggregate transfers into one edge per ``src`` and ``dst``, with the total ``amount``."""
    pairs = transfers.groupBy(
        F.col("client_id").alias("src"), F.col("counterparty_id").alias("dst")
    )
    return materialize_if_needed(
        pairs.agg(money_sum(F.col("transaction_amount")).alias("amount"))
    )


def flows_between(clients: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the :func:`flows` whose sender and recipient are both in ``clients``."""
    nodes = clients.select(F.col("client_id").alias("node"), F.lit(True).alias("known"))
    return materialize_if_needed(
        with_endpoint_values(
            flows(filter_transfers(transactions)), nodes, "known"
        ).select("src", "dst", "amount")
    )


def related_groups(clients: DataFrame) -> DataFrame:
    """Group client records that are transitively linked by email address or by name and birth date.

    Records that share a match key are linked to the minimum id with that key, rather than pairwise.
    """
    name = F.col("name_key")
    birth_date = F.col("date_of_birth").cast("string")
    # The two kinds of match key cannot collide, because only an email address contains "@".
    match_keys = F.array(
        normalize_email(F.col("email")),
        F.when(name != "", F.concat(birth_date, F.lit(" "), name)),
    )
    client_keys = clients.withColumn("name_key", name_key(F.col("name"))).select(
        F.col("client_id").alias("src"), F.explode(match_keys).alias("value")
    )
    client_keys = materialize(client_keys.where(F.col("value").isNotNull()))
    shared_keys = (
        client_keys.groupBy("value")
        .agg(F.min("src").alias("dst"), F.count("*").alias("count"))
        .where("count > 1")
    )
    edges = lookup(client_keys, shared_keys, ["value"], "inner").where(
        F.col("src") != F.col("dst")
    )
    groups = connected_components(edges).withColumnRenamed("node", "client_id")
    return clients.join(groups, "client_id", "left").select(
        "client_id",
        F.coalesce("component", "client_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def transfer_networks(transactions: DataFrame, investigations: DataFrame) -> DataFrame:
    """Return each id's large-transfer network, its direct partner count and the network's confirmed offender count."""
    endpoints = "client_id", "counterparty_id"
    large_transfers = filter_transfers(transactions).where(is_large())
    edges = materialize(
        large_transfers.select(
            F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
        ).distinct()
    )
    partner_counts = (
        with_reverse_edges(edges)
        .groupBy(F.col("src").alias("client_id"))
        .agg(F.count("*").alias("partner_count"))
    )
    members = materialize_if_needed(
        connected_components(edges).toDF("client_id", "network_id", "network_size")
    )
    offender_counts = (
        members.join(confirmed_clients(investigations), "client_id", "left_semi")
        .groupBy("network_id")
        .agg(F.count("*").alias("confirmed_members"))
    )
    return (
        lookup(members, offender_counts, ["network_id"])
        .join(partner_counts, "client_id")
        .select(*members.columns, "partner_count", "confirmed_members")
        .fillna(0, "confirmed_members")
    )


def rings(transactions: DataFrame) -> DataFrame:
    """Return the members of each ring, a strongly connected component of the large-transfer graph."""
    edges = materialize(flows(filter_transfers(transactions).where(is_large())))
    members = materialize_if_needed(strong_components(edges))
    sent_amounts = (
        with_endpoint_values(edges, members, "component")
        .where(F.col("src_component") == F.col("dst_component"))
        .groupBy(F.col("src").alias("node"))
        .agg(money_sum(F.col("amount")))
    )
    return members.join(sent_amounts, "node").toDF(
        "client_id", "ring_id", "ring_size", "sent_in_ring"
    )


def trace_funds(transactions: DataFrame, investigations: DataFrame) -> DataFrame:
    """Return ids reachable from confirmed offenders by large transfers, with the earliest date and fewest hops.

    After each hop, every id holds its earliest arrival date over paths of at most that length.
    Only ids whose date just improved can improve others, so they form the frontier for the next hop.
    """
    large_transfers = filter_transfers(transactions).where(is_large())
    edges = materialize(
        large_transfers.select(
            "client_id", "counterparty_id", "transaction_date"
        ).distinct()
    )
    hot_senders = hot_keys(edges, ["client_id"])
    # Sources have zero hops and a null date: they can send at any time and are never updated.
    initial_state = {
        "first_reached_on": F.lit(None).cast("date"),
        "hops": F.lit(0),
        "improved": F.lit(True),
    }
    reached = materialize(confirmed_clients(investigations).withColumns(initial_state))
    for hop in itertools.count(1):
        frontier = reached.where("improved").select("client_id", "first_reached_on")
        arrivals = (
            lookup(edges, frontier, ["client_id"], "inner", hot_senders)
            .where(
                F.col("first_reached_on").isNull()
                | (F.col("transaction_date") > F.col("first_reached_on"))
            )
            .select(
                F.col("counterparty_id").alias("client_id"),
                F.col("transaction_date").alias("arrival"),
            )
        )
        previous_arrival = F.min("first_reached_on")
        arrival = F.min("arrival")
        hops = F.min("hops")
        updated = (
            reached.unionByName(arrivals, allowMissingColumns=True)
            .groupBy("client_id")
            .agg(
                F.when(~hops.eqNullSafe(0), F.least(previous_arrival, arrival)).alias(
                    "first_reached_on"
                ),
                F.coalesce(hops, F.lit(hop)).alias("hops"),
                F.coalesce(arrival < previous_arrival, hops.isNull()).alias("improved"),
            )
        )
        reached = materialize(updated)
        if reached.where("improved").isEmpty():
            return reached.where(F.col("hops") > 0).drop("improved")


def propagate_risk(
    scores: DataFrame,
    transactions: DataFrame,
    iterations: int = 20,
    damping: float = 0.5,
) -> DataFrame:
    """Compute each client's network risk by iteratively propagating risk from senders to recipients.

    Args:
        scores: ``client_id`` and ``own_score`` of every client.
        damping: Fraction of a client's risk that comes from the amount-weighted mean risk of its senders.
    """
    scores = materialize(scores)
    edges = flows_between(scores, transactions)
    inflows = edges.groupBy("dst").agg(
        F.sum("amount").alias("received"), F.count("*").alias("sender_count")
    )
    inflows = materialize_if_needed(inflows)
    weight = damping * F.col("amount") / F.col("received")
    weights = materialize(
        lookup(edges, inflows, ["dst"]).select("src", "dst", weight.alias("share"))
    )
    clients = scores.join(
        inflows.withColumnRenamed("dst", "client_id"), "client_id", "left"
    )
    clients = materialize(
        clients.select("client_id", "own_score", "sender_count").fillna(
            0, "sender_count"
        )
    )

    base_risk = F.when(F.col("sender_count") > 0, 1 - damping).otherwise(1.0) * F.col(
        "own_score"
    )
    base_risks = clients.select(
        F.col("client_id").alias("src"), base_risk.alias("risk")
    )
    risks = clients.select(
        F.col("client_id").alias("src"), F.col("own_score").alias("risk")
    )
    hot_senders = hot_keys(weights, ["src"])
    for iteration in range(1, iterations + 1):
        contributions = lookup(
            weights, risks, ["src"], "inner", hot_senders
        ).selectExpr("dst as src", "share * risk as risk")
        risks = (
            base_risks.unionByName(contributions)
            .groupBy("src")
            .agg(F.sum("risk").alias("risk"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            risks = materialize(risks)
    return clients.join(risks.toDF("client_id", "network_risk"), "client_id")


def transfer_communities(
    transactions: DataFrame, investigations: DataFrame
) -> DataFrame:
    """Return each id's Louvain community in the graph of all transfers, with edges weighted by transfer count."""
    endpoints = "client_id", "counterparty_id"
    pairs = filter_transfers(transactions).groupBy(
        F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
    )
    edges = materialize(pairs.agg(F.count("*").alias("weight")))
    members = describe_communities(edges, louvain_communities(edges))
    offender_counts = (
        members.join(confirmed_clients(investigations).toDF("node"), "node")
        .groupBy("community")
        .count()
    )
    return lookup(members, materialize(offender_counts), ["community"]).select(
        F.col("node").alias("client_id"),
        F.col("community").alias("community_id"),
        F.col("size").alias("community_size"),
        F.col("degree").alias("transfer_count"),
        F.col("internal").alias("internal_transfers"),
        F.coalesce("count", F.lit(0)).alias("confirmed_members"),
        "modularity",
    )
