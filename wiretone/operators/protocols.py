"""A classifier that predicts a packet's protocol stack from its transport, ports and size.

The model is a lookup table of majority votes per context (feature combination). Prediction uses the most specific
context with enough training samples, so unseen ports and missing fields fall back to broader contexts and finally to
the most common stack.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    log2,
    posexplode,
    when,
    xxhash64,
)

from wiretone.plans.lookups import lookup_join
from wiretone.plans.ranking import top_per_key
from wiretone.plans.workspace import materialize
from wiretone.schemas import PACKET_IDENTITY_COLUMNS

# Ordered from most to least specific.
CONTEXTS = (
    ("transport", "service", "size"),
    ("transport", "service", "size_class"),
    ("transport", "service"),
    ("service",),
    ("transport", "size_class"),
    ("transport",),
    (),
)
BROADEST_CONTEXT_LEVEL = len(CONTEXTS) - 1
MIN_VOTES = 2
# Frames below this length are mostly header-only, so their exact length distinguishes protocols.
HEADER_BYTES = 128


def train_protocol_model(packets: DataFrame) -> DataFrame:
    """Return the most frequent `protocol` per `context` among labeled packets."""
    counts = (
        packets.filter(col("protocol").isNotNull())
        .groupBy("protocol", *_features())
        .count()
    )
    contexts = posexplode(
        array(*(_context_key(level) for level in range(len(CONTEXTS))))
    ).alias("level", "context")
    votes = (
        counts.select("protocol", "count", contexts)
        .groupBy("level", "context", "protocol")
        .sum("count")
    )
    candidates = votes.filter(
        (col("sum(count)") >= MIN_VOTES) | (col("level") == BROADEST_CONTEXT_LEVEL)
    )
    top_protocols = top_per_key(
        candidates, ["context"], [desc("sum(count)"), "protocol"], 1
    )
    return materialize(top_protocols.select("context", "protocol"), "protocol-model")


def predict_protocols(packets: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_protocol`, null only if the model is empty. Each distinct feature combination is scored once."""
    features = packets.select(_features()).distinct()
    for level in range(BROADEST_CONTEXT_LEVEL):
        votes = model.withColumnRenamed("protocol", f"vote_{level}")
        features = lookup_join(
            features.withColumn("context", _context_key(level)),
            votes,
            ["context"],
            CONTEXTS[0],
            salts=4,
        )
    fallback = (
        model.filter(col("context") == _context_key(BROADEST_CONTEXT_LEVEL))
        .select("protocol")
        .scalar()
    )
    prediction = coalesce(
        *(f"vote_{level}" for level in range(BROADEST_CONTEXT_LEVEL)), fallback
    ).alias("predicted_protocol")
    predictions = materialize(
        features.select(_context_key(0).alias("_kind"), prediction),
        "protocol-predictions",
    )
    keyed = packets.select("*", *_features()).select(
        *packets.columns, _context_key(0).alias("_kind")
    )
    return lookup_join(
        keyed, predictions, ["_kind"], spread_by=PACKET_IDENTITY_COLUMNS
    ).drop("_kind")


def _features() -> list[Column]:
    frame_len = col("frame_len")
    # The lower port identifies the service; the other is the client's ephemeral port.
    service_port = least(
        col("source_port").try_cast("int"), col("dest_port").try_cast("int")
    )
    size_class = floor(log2(frame_len) * 4)
    return [
        col("ip_proto").alias("transport"),
        service_port.alias("service"),
        when(frame_len < HEADER_BYTES, frame_len)
        .otherwise(HEADER_BYTES + size_class)
        .alias("size"),
        size_class.alias("size_class"),
    ]


def _context_key(level: int) -> Column:
    # xxhash64 skips nulls, so prefix each value with its column name to avoid collisions.
    return xxhash64(
        lit(level),
        *(part for name in CONTEXTS[level] for part in (lit(name), col(name))),
    )
