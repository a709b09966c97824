"""A graph neural network over clients and their transfers.

Follows SIGN (Frasca et al., 2020): message passing is precomputed once with joins and aggregations,
and a neural network is then trained on each client's own features concatenated with its one-hop and
two-hop aggregates in both directions. Training never touches the graph, so it needs no neighbour
sampling and the cost of a high-degree node is linear in its edge count.
"""

import math
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.flags import to_flag, is_verified
from riskloom.models.supervised import fit_classifier
from riskloom.operators import activity
from riskloom.operators.enrichment import rate_clients, with_activity
from riskloom.operators.graphs import with_reverse_edges
from riskloom.operators.joins import hot_keys, lookup
from riskloom.operators.networks import flows_between
from riskloom.sources.scratch import materialize, materialize_with_count, short_lived

HOPS = 2
HIDDEN_UNITS = 8

# The network has no weight decay, so early stopping prevents overfitting. These set the validation
# split (one example in N), the iterations between checks, and the minimum loss improvement to continue.
_VALIDATION_ONE_IN = 5
_STEPS_PER_CHECK = 10
_LEAST_GAIN = 1e-3

_EXAMPLES_PER_TASK = 100_000


def _node_features() -> list[Column]:
    return [
        to_flag(~is_verified()),
        to_flag(F.col("client_country_risk_level") == "High"),
        F.log1p("transactions"),
        *(
            F.sqrt(F.col(name) / (F.col("transactions") + 1))
            for name in activity.signal_conditions()
        ),
    ]


def _input_dim() -> int:
    """Return the input size: node features, their aggregates per hop and direction, and in- and out-degree."""
    return len(_node_features()) * (1 + 2 * HOPS) + 2


def build_node_inputs(
    clients: DataFrame, rated_transactions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each client's ``sender_count``, ``receiver_count`` and network ``inputs``.

    A message is the mean of the neighbours' states, weighted by the amounts transferred.
    """
    signal_counts = activity.counts(activity.signal_conditions())
    client_activity = activity.aggregate_by_client(
        rated_transactions, F.count("*").alias("transactions"), *signal_counts
    )
    features = _node_features()
    enriched_clients = with_activity(rate_clients(clients, ratings), client_activity)
    nodes = materialize(
        enriched_clients.select(
            "client_id", F.array(*features).cast("array<double>").alias("state")
        )
    )
    edges = with_reverse_edges(flows_between(clients, rated_transactions))
    skewed_keys = hot_keys(edges, ["src", "forward"])

    weighted_mean = F.array(
        *(
            F.sum(F.col("state")[i] * F.col("amount")) / F.sum("amount")
            for i in range(len(features))
        )
    )
    states = nodes.withColumn("forward", F.explode(F.lit([True, False])))
    all_states = nodes.withColumn("hop", F.lit(0))
    for hop in range(1, HOPS + 1):
        states = materialize(
            lookup(
                edges,
                states.withColumnRenamed("client_id", "src"),
                ["src", "forward"],
                "inner",
                skewed_keys,
            )
            .groupBy(F.col("dst").alias("client_id"), "forward")
            .agg(weighted_mean.alias("state"), F.count("*").alias("degree"))
        )
        all_states = all_states.unionByName(
            states.withColumn("hop", F.lit(hop)), allowMissingColumns=True
        )

    def get_hop_value(
        name: str, hop: int, forward: bool | None, default: Column
    ) -> Column:
        is_source = (F.col("hop") == hop) & F.col("forward").eqNullSafe(forward)
        return F.coalesce(F.max(F.when(is_source, F.col(name))), default)

    sources = [
        (0, None),
        *((hop, forward) for hop in range(1, HOPS + 1) for forward in (True, False)),
    ]
    messages = (
        get_hop_value("state", *source, F.array_repeat(F.lit(0.0), len(features)))
        for source in sources
    )
    in_degree, out_degree = (
        get_hop_value("degree", 1, forward, F.lit(0)) for forward in (True, False)
    )
    return all_states.groupBy("client_id").agg(
        in_degree.alias("sender_count"),
        out_degree.alias("receiver_count"),
        F.concat(*messages, F.array(F.log1p(in_degree), F.log1p(out_degree))).alias(
            "inputs"
        ),
    )


def _train(examples: DataFrame, seed: int) -> list[Transformer]:
    """Train with early stopping and return the fitted scaler and the best network by validation loss."""
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(
        examples
    )
    is_validation = (
        F.pmod(F.xxhash64("client_id", F.lit(seed)), F.lit(_VALIDATION_ONE_IN)) == 0
    )
    classifier = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        layers=[_input_dim(), HIDDEN_UNITS, 2],
        maxIter=_STEPS_PER_CHECK,
        seed=seed,
    )
    log_loss = -F.log(
        F.greatest(
            vector_to_array("probability")[F.col("label").cast("int")], F.lit(1e-15)
        )
    )
    with short_lived(examples.sparkSession):
        scaled_df = scaler.transform(examples).select("client_id", "scaled", "label")
        scaled_df, train_count = materialize_with_count(scaled_df, ~is_validation)
        train_df = scaled_df.where(~is_validation) if train_count else scaled_df
        # Row blocks are weighted equally regardless of size, so partition and sort by id for a deterministic layout.
        train_df = train_df.repartition(
            train_count // _EXAMPLES_PER_TASK + 1, "client_id"
        ).sortWithinPartitions("client_id")
        best_model, best_loss = None, math.inf
        while True:
            model = classifier.fit(train_df)
            loss = (
                model.transform(scaled_df.where(is_validation))
                .agg(F.avg(log_loss))
                .first()[0]
                or 0.0
            )
            if loss > best_loss - _LEAST_GAIN:
                return [scaler, best_model]
            best_model, best_loss = model, loss
            classifier.setInitialWeights(model.weights)


def fit(examples: DataFrame, seed: int) -> PipelineModel:
    """Train the network on labelled clients with their ``inputs``."""
    return fit_classifier(partial(_train, seed=seed), examples)
