"""A persistent inverted index for keyword search over clip transcripts.

No model is required. Hits are ranked by BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework"). A build
consists of four Parquet tables: `clips` (display fields), `postings` (one row per term and clip), `words` (document
frequencies) and `totals` (one row of corpus statistics). `postings` and `words` are hash-partitioned by term, so a
search reads only the shards for its query terms. Later clips are added as a new *segment* with the same four tables.
Searches sum the counts across all segments, so scores match those of a full rebuild.
"""

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    pmod,
    size,
    sort_array,
    transform,
)

from wiretone.functions.binding import let
from wiretone.functions.text import tokenize_words
from wiretone.operators import search
from wiretone.plans.lookups import lookup_join
from wiretone.plans.sizing import estimated_bytes, repartition_if_small
from wiretone.plans.workspace import materialize, run_concurrently, staged
from wiretone.schemas import CLIP_DETAILS, DOUBLE, INT, LONG, TEXT, struct
from wiretone.sources.files import Folder

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75
# Bytes of stored clips per index shard, used to choose the shard count.
BYTES_PER_SHARD = 1024**3
# Maximum query terms per request batch to push down to the scans, where they skip pages of the sorted files.
MAX_PUSHDOWN_TERMS = 10_000

_BUILD, _ADDITION = "build-", "added-"
_TABLE_SCHEMAS = {
    "clips": struct(
        **{
            name: CLIP_DETAILS[name].dataType
            for name in ("doc_id", *search.HIT_DETAILS)
        }
    ),
    "postings": struct(
        word=TEXT, doc_id=TEXT, occurrences=INT, length=INT, place=INT, shard=INT
    ),
    "words": struct(word=TEXT, holders=LONG, shard=INT),
    "totals": struct(clips=LONG, mean_length=DOUBLE, shards=INT),
}


class KeywordIndex:
    """A keyword index in one directory. Each build is committed atomically as a subdirectory; searches use the latest.

    Added segments are also committed atomically, so searches can run during writes, and an interrupted build or
    addition can simply be rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def build(self, corpus: DataFrame, bytes_per_shard: int = BYTES_PER_SHARD) -> None:
        """Index the full transcripts. Clips with no terms never match and are excluded from the corpus statistics.

        Term frequencies are computed map-side, so the postings are shuffled only once. That shuffle splits shards
        skewed by very frequent terms across multiple tasks.
        """
        staging_dir = self._draft(corpus, bytes_per_shard)
        builds = self._folder.numbered(_BUILD)
        self._folder.rename(
            staging_dir,
            f"{_BUILD}{int(builds[-1].removeprefix(_BUILD)) + 1 if builds else 1}",
        )

    def add(self, corpus: DataFrame, bytes_per_shard: int = BYTES_PER_SHARD) -> None:
        """Index only clips with new ids, so any batch or the whole corpus can be resubmitted.

        Existing clips are matched by id only. If two additions run concurrently, one fails and can be retried.
        Searches read every segment, so run `build` again once many have accumulated.
        """
        if not (segments := self._parts()):
            self.build(corpus, bytes_per_shard)
            return
        indexed_clips = self._read_all(segments, "clips")
        with staged(
            corpus.select("doc_id").join(indexed_clips, "doc_id", "left_anti"),
            "new-clips",
        ) as new_ids:
            if not new_ids.isEmpty():
                staging_dir = self._draft(
                    corpus.join(new_ids, "doc_id", "left_semi"), bytes_per_shard
                )
                self._folder.rename(
                    staging_dir, f"{segments[0]}/{_ADDITION}{len(segments)}"
                )

    def search(self, requests: DataFrame) -> DataFrame:
        """Return the `top_k` clips for each request's `query_text`, with the `total` number matching any query term.

        Term order and repeated terms are ignored. A request with no indexed terms returns no hits.
        """
        if not (segments := self._parts()):
            raise FileNotFoundError(
                f"No keyword index has been built in {self._folder.path}"
            )
        totals = {
            segment: self._read(segment, "totals").first() for segment in segments
        }
        num_clips = sum(total.clips for total in totals.values())
        mean_length = (
            sum(round(t.clips * t.mean_length) for t in totals.values() if t.clips)
            / num_clips
            if num_clips
            else None
        )
        requests = requests.select(
            "request_id", search.requested_top_k(), "query_text"
        ).filter(col("top_k") > 0)
        query_terms = requests.withColumn(
            "word", explode(array_distinct(tokenize_words("query_text")))
        ).drop("query_text")
        pushdown_filters = {
            num_shards: _build_pushdown_filter(query_terms, num_shards)
            for num_shards in {total.shards for total in totals.values()}
        }

        def read_pruned(table: str) -> DataFrame:
            scans = (
                self._read(segment, table).filter(
                    pushdown_filters[totals[segment].shards]
                )
                for segment in segments
            )
            return reduce(DataFrame.union, scans).drop("shard")

        doc_frequencies = read_pruned("words")
        postings = read_pruned("postings")
        if len(segments) > 1:
            doc_frequencies = doc_frequencies.groupBy("word").agg(
                F.sum("holders").alias("holders")
            )
        matched_terms = lookup_join(
            query_terms, doc_frequencies, ["word"], spread_by=["request_id"], salts=1
        ).filter(col("holders").isNotNull())
        idf = log(1 + (num_clips - col("holders") + 0.5) / (col("holders") + 0.5))
        terms = materialize(matched_terms.withColumn("rarity", idf), "search-terms")
        matches = lookup_join(postings, terms, ["word"], spread_by=["doc_id"]).filter(
            col("rarity").isNotNull()
        )
        hits = search.merge_top_k_hits(_scores(matches, mean_length))
        if (requests.agg(F.sum("top_k")).first()[0] or 0) <= search.MAX_BROADCAST_HITS:
            hits = broadcast(hits)
        return search.with_details(hits, self._read_all(segments, "clips"))

    def _parts(self) -> list[str]:
        """List the segment directories: the latest build followed by its additions."""
        builds = self._folder.numbered(_BUILD)
        return (
            [builds[-1], *self._folder.numbered(f"{builds[-1]}/{_ADDITION}")]
            if builds
            else []
        )

    def _draft(self, corpus: DataFrame, bytes_per_shard: int) -> str:
        staging_dir = f"_drafts/{uuid4().hex}"
        write = partial(self._write, staging_dir)
        write(
            "clips",
            repartition_if_small(
                corpus.select(_TABLE_SCHEMAS["clips"].names), "doc_id"
            ),
        )
        clips = self._read(staging_dir, "clips")
        num_shards = estimated_bytes(clips) // bytes_per_shard + 1
        term_counts = clips.select(
            "doc_id", inline(_term_frequencies("transcription"))
        ).withColumn("shard", _shard_id(num_shards))
        write("postings", term_counts)

        postings = self._read(staging_dir, "postings")
        doc_frequencies = postings.groupBy("shard", "word").agg(
            count("*").alias("holders")
        )
        totals = postings.filter(col("place") == 0).agg(
            count("*").alias("clips"),
            avg("length").alias("mean_length"),
            lit(num_shards).alias("shards"),
        )
        run_concurrently(
            self.spark,
            partial(write, "words", doc_frequencies),
            partial(write, "totals", totals),
        )
        return staging_dir

    def _read_all(self, segments: list[str], table: str) -> DataFrame:
        return reduce(
            DataFrame.union, (self._read(segment, table) for segment in segments)
        )

    def _read(self, segment: str, table: str) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{self._folder.path}/{segment}/{table}"
        )

    def _write(self, segment: str, table: str, rows: DataFrame) -> None:
        rows = rows.select(_TABLE_SCHEMAS[table].names)
        path = f"{self._folder.path}/{segment}/{table}"
        if "shard" in rows.columns:
            sorted_rows = rows.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "word"
            )
            sorted_rows.write.parquet(path, partitionBy="shard")
        else:
            rows.write.parquet(path)


def index_and_search(corpus: DataFrame, path: str, requests: DataFrame) -> DataFrame:
    """Build a reusable index of the corpus at `path` and run the requests against it."""
    index = KeywordIndex(corpus.sparkSession, path)
    index.build(corpus)
    return index.search(requests)


def _shard_id(num_shards: int) -> Column:
    return pmod(F.hash("word"), lit(num_shards))


def _build_pushdown_filter(query_terms: DataFrame, num_shards: int) -> Column:
    """Build a predicate that matches all rows for the query terms and lets the scan skip most others."""
    shard_by_term = dict(
        query_terms.select("word", _shard_id(num_shards))
        .distinct()
        .limit(MAX_PUSHDOWN_TERMS + 1)
        .collect()
    )
    if len(shard_by_term) > MAX_PUSHDOWN_TERMS:
        return col("shard").isin(
            query_terms.agg(collect_set(_shard_id(num_shards))).first()[0]
        )
    return col("shard").isin(set(shard_by_term.values())) & col("word").isin(
        set(shard_by_term)
    )


def _term_frequencies(text_col: str) -> Column:
    """Return a struct per distinct `word`: its index (`place`), its `occurrences` and the text's `length` in tokens."""

    def run_length_encode(tokens: Column) -> Column:
        positions = transform(tokens, lambda _, position: position)
        run_ends = F.filter(
            positions, lambda i: ~get(tokens, i).eqNullSafe(get(tokens, i + 1))
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, run_index: build_posting(tokens, ends, end, run_index)
            ),
        )

    def build_posting(
        tokens: Column, ends: Column, end: Column, run_index: Column
    ) -> Column:
        return F.struct(
            get(tokens, end).alias("word"),
            run_index.alias("place"),
            (end - coalesce(get(ends, run_index - 1), lit(-1))).alias("occurrences"),
            size(tokens).alias("length"),
        )

    return let(sort_array(tokenize_words(text_col)), run_length_encode)


def _scores(matches: DataFrame, mean_length: float | None) -> DataFrame:
    """Sum BM25 term scores per request and clip, partitioned so that `merge_top_k_hits` shares the same shuffle."""
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(mean_length))
    weight = col("rarity") * col("occurrences") / (col("occurrences") + length_norm)
    weighted = matches.select(
        "request_id", search.merge_group(), "doc_id", "top_k", weight.alias("weight")
    )
    by_clip = weighted.repartition("request_id", "group").groupBy(
        "request_id", "group", "doc_id", "top_k"
    )
    return by_clip.agg(
        F.round(F.sum("weight"), 6).alias("score"), lit(1).alias("scored")
    )
