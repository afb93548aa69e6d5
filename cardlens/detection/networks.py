"""Graph analysis of cards, customers and merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_date,
    when,
)

from cardlens.functions.exact import money_sum
from cardlens.functions.risk import fraud_count, fraud_loss, is_fraud
from cardlens.functions.row_rules import all_present
from cardlens.operators.components import with_connected_component
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.operators.spelling import canonicalize_key
from cardlens.schema import CUSTOMER_KEY
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star

_CHECKPOINT_INTERVAL = 10


def cardholder_identities(staging: DataFrame) -> DataFrame:
    """Return one row per card with its identity, a connected component of the card-customer graph.

    ``identity_id`` is the smallest card number in the component. A card that never appears with a complete
    customer key forms its own identity.
    """
    pairs = materialize(
        staging.filter(all_present("cc_num")).select("cc_num", *CUSTOMER_KEY).distinct()
    )
    edges = with_connected_component(
        materialize(canonicalize_key(pairs, CUSTOMER_KEY)), "cc_num", CUSTOMER_KEY
    )
    identities = edges.groupBy("component").agg(
        F.min("cc_num").alias("identity_id"),
        count_distinct("cc_num").alias("cards"),
        count_distinct(*CUSTOMER_KEY).alias("customer_keys"),
    )
    cards = edges.select("cc_num", "component").distinct()
    return skew_aware_join(
        cards, identities, "component", hot=HotKeys(edges, "cc_num")
    ).drop("component")


def fraud_rings(star: Star) -> DataFrame:
    """Return one row per victim in a ring of two or more, linked by fraud at the same merchant on the same day.

    ``ring_id`` is the smallest customer id in the ring.
    """
    daily_frauds = materialize(
        star.dated_facts()
        .filter(is_fraud() & all_present("customer_id", "merchant_id"))
        .groupBy("customer_id", "merchant_id", to_date("full_date").alias("day"))
        .agg(fraud_count(), fraud_loss())
    )
    edges = with_connected_component(
        daily_frauds, "customer_id", ["merchant_id", "day"]
    )
    components = edges.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        count_distinct("customer_id").alias("ring_customers"),
        F.sum("frauds").alias("ring_frauds"),
        money_sum("fraud_loss").alias("ring_loss"),
    )
    victims = edges.select("customer_id", "component").distinct()
    rings = components.filter(col("ring_customers") >= 2)
    return skew_aware_join(
        victims, rings, "component", hot=HotKeys(edges, "customer_id")
    ).drop("component")


def merchant_risk(
    facts: DataFrame, steps: int = 10, reset_probability: float = 0.15
) -> DataFrame:
    """Score merchants by personalized PageRank on the customer-merchant graph, seeded from fraud victims.

    The personalization vector is uniform over the victims and sums to 1. In each step, a node's score is
    ``reset_probability`` times its personalization value plus the damped contributions of its neighbors, each of
    which splits its score evenly across its edges. The graph is bipartite, so each step computes only the side
    that the final merchant scores depend on.
    """
    edges = materialize(
        facts.filter(all_present("customer_id", "merchant_id"))
        .groupBy("customer_id", "merchant_id")
        .agg(bool_or(is_fraud()).alias("defrauded"))
    )
    victim_count = edges.filter("defrauded").select("customer_id").distinct().count()
    personalization = {
        "customer_id": when(bool_or("defrauded"), 1 / max(victim_count, 1)).otherwise(
            0.0
        ),
        "merchant_id": lit(0.0),
    }
    degree = count("*").alias("degree")
    hot_keys = HotKeys(edges, spread_by=struct("customer_id", "merchant_id"))

    src_col, dst_col = (
        ("customer_id", "merchant_id") if steps % 2 else ("merchant_id", "customer_id")
    )
    scores = edges.groupBy(src_col).agg(degree, personalization[src_col].alias("score"))
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contribs = scores.select(src_col, (col("score") / col("degree")).alias("share"))
        score = reset_probability * personalization[dst_col] + (
            1 - reset_probability
        ) * F.sum("share")
        scores = (
            skew_aware_join(edges, contribs, src_col, hot=hot_keys)
            .groupBy(dst_col)
            .agg(degree, score.alias("score"))
        )
        src_col, dst_col = dst_col, src_col
    return scores.withColumnsRenamed({"degree": "customers", "score": "risk_score"})
