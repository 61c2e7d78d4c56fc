"""Clustering and similarity search for audio clips, and clustering of subscribers by usage pattern."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, try_divide, when

from wiretone.functions.matrices import to_matrix, unit_matrix
from wiretone.functions.times import utc_hour
from wiretone.functions.vectors import is_finite_nonzero
from wiretone.plans.kmeans import fit_kmeans
from wiretone.plans.neighbours import Probes, nearest_neighbours
from wiretone.plans.workspace import materialize
from wiretone.schemas import AUDIO_DIM

# Time-of-day buckets, as inclusive (start, end) UTC hours.
DAY_PARTS = ((0, 5), (6, 11), (12, 17), (18, 23))


def cluster_clips(
    corpus: DataFrame, num_clusters: int = 16, dim: int = AUDIO_DIM
) -> DataFrame:
    """Run k-means on the clips' L2-normalized audio embeddings. `distance` is the squared distance to the centroid."""
    embeddings = _valid_audio_embeddings(corpus, dim)
    assignments = fit_kmeans(
        embeddings, num_clusters, partial(unit_matrix, dim=dim)
    ).assign(embeddings)
    return assignments.select(col("id").alias("doc_id"), "cluster_id", "distance")


def similar_clips(
    corpus: DataFrame,
    top_k: int = 10,
    dim: int = AUDIO_DIM,
    probes: Probes | None = Probes(),
) -> DataFrame:
    """Return each clip's nearest neighbours and their cosine similarity. Approximate unless `probes` is None."""
    return nearest_neighbours(
        _valid_audio_embeddings(corpus, dim), dim, top_k, probes
    ).withColumnRenamed("id", "doc_id")


def cluster_usage_patterns(stats: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster subscribers with a positive byte total by their `shares` of bytes in each time-of-day bucket."""
    hour = utc_hour("record_timestamp")
    total = F.sum("bytes")
    shares = [
        try_divide(
            F.sum(when(hour.between(start_hour, end_hour), col("bytes")).otherwise(0)),
            total,
        )
        for start_hour, end_hour in DAY_PARTS
    ]
    features = stats.groupBy(col("subscriber").alias("id")).agg(
        when(total > 0, array(*shares)).alias("vector")
    )
    features = materialize(features.filter(col("vector").isNotNull()), "habits")
    assignments = fit_kmeans(
        features, num_clusters, partial(to_matrix, dim=len(DAY_PARTS))
    ).assign(features)
    return assignments.withColumnsRenamed({"id": "subscriber", "vector": "shares"})


def _valid_audio_embeddings(corpus: DataFrame, dim: int) -> DataFrame:
    embeddings = corpus.select(
        col("doc_id").alias("id"), col("audio_embedding").alias("vector")
    )
    return embeddings.filter(is_finite_nonzero(col("vector"), dim))
