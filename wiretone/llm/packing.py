"""Sequence packing: pack documents into fixed-capacity training sequences, splitting only oversized documents.

    sequences = assemble_sequences(pack_chunks(tokenize_into_chunks(docs, "tokenizer.json")))

Token ids are stored in `tokens` as little-endian uint32 bytes, the layout that trainers memory-map.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from wiretone.llm.best_fit import Placement, plan_best_fit
from wiretone.llm.blocks import TextBlock, binary_array, map_blocks, lengths_to_offsets
from wiretone.llm.frames import unused_name, with_struct_fields
from wiretone.llm.token_ids import TOKEN, BlockEncoder
from wiretone.plans.ordered import running_sums
from wiretone.plans.workspace import materialize

CAPACITY = 2_048

_BLOCK_BYTES = 4 * 1024**2
_CHUNKS_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, tokens: binary>>"
)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_token: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with one row per chunk: 0-based index `piece`, token offset `start`, `length` and `tokens`.

    Each text is encoded in full using the `tokenizers` file, without added special tokens, and `end_token` is appended.
    Only documents longer than `capacity` tokens are split: the first chunk may be shorter, and the rest are full. All
    other columns are copied to every chunk.

    A null or empty text yields one chunk containing only the end token. Duplicate rows are chunked independently, and
    empty input gives empty output. Texts of any length are encoded whole, using tens of bytes of memory per input byte.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    # Workers cache broadcast variables across tasks, so the encoder's loaded vocabulary is reused.
    encoder = docs.sparkSession.sparkContext.broadcast(
        BlockEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    chunker = partial(
        _chunk_block, encoder=encoder, capacity=capacity, end_token=end_token
    )
    chunk_col = unused_name("piece")
    encoded = docs.withColumn(
        chunk_col,
        map_blocks(text_column, chunker, _CHUNKS_SCHEMA, _BLOCK_BYTES)["pieces"],
    ).drop(text_column)
    return with_struct_fields(
        encoded.withColumn(chunk_col, explode(chunk_col)), col(chunk_col)
    ).drop(chunk_col)


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, length_column: str = "length"
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, both 0-based and gapless, by best-fit decreasing bin packing.

    The result matches a single sequential pass over all chunks. Only the chunk count per length is collected to the
    driver, and the size of the broadcast plan is bounded by `capacity`. Each chunk looks up its placement by its rank
    among chunks of the same length. Ranks are computed in ranges, so a skewed length cannot overload a single task.

    Chunks of equal length, including duplicate rows, are placed in input order. Chunks whose length is null or outside
    1 to `capacity` cannot be packed and get nulls. Empty input gives empty output.
    """
    row_col, size_col, rank_col = (
        unused_name(name) for name in ("row", "size", "item")
    )
    size = (
        when(col(length_column).between(1, capacity), col(length_column))
        .otherwise(0)
        .cast("long")
    )
    row_columns = (
        struct("*").alias("piece"),
        monotonically_increasing_id().alias(row_col),
        size.alias(size_col),
    )
    materialized = materialize(chunks.select(*row_columns), "pieces")
    counts = dict(materialized.groupBy(size_col).count().collect())
    ranked = running_sums(
        materialized,
        [size_col],
        [col(row_col)],
        {rank_col: lit(1)},
        sum(counts.values()),
    )

    placements = plan_best_fit(
        {length: count for length, count in counts.items() if length}, capacity
    )
    plan_columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(plan_columns), names=Placement._fields)
    )
    index = col(rank_col) - 1 - col("first_item")
    join_condition = (col(size_col) == col("length")) & index.between(
        0, col("last_item") - col("first_item")
    )
    assignment = struct(
        (col("first_bin") + call_function("div", index, col("per_bin"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + index % col("per_bin") * col("length")).alias("offset"),
    )
    packed = ranked.join(broadcast(plan), join_condition, "left").select(
        "piece.*", assignment.alias(row_col)
    )
    return with_struct_fields(packed, col(row_col)).drop(row_col)


def assemble_sequences(
    packed: DataFrame,
    capacity: int = CAPACITY,
    pad_token: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per `sequence_id` with `tokens` padded to `capacity`, the unpadded `length`, and `pieces`.

    `pieces` lists the chunks in `offset` order, which trainers need to mask attention across documents.
    Chunks that were not assigned to a sequence are dropped.
    """
    chunk = struct("offset", "length", id_column, "piece", "tokens")
    by_sequence = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    sequences = by_sequence.agg(
        F.sum("length").alias("length"), sort_array(collect_list(chunk)).alias("pieces")
    )
    concatenated = array_join(col("pieces.tokens").cast("array<string>"), "").cast(
        "binary"
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN.itemsize,
        lit(np.array(pad_token, TOKEN).tobytes()),
    )
    return sequences.withColumns(
        {
            "tokens": padded,
            "pieces": transform("pieces", lambda x: x.dropFields("tokens")),
        }
    )


def _chunk_block(
    block: TextBlock, encoder: Broadcast, capacity: int, end_token: int
) -> dict[str, pa.Array]:
    token_ids, offsets = encoder.value.encode(block)
    token_ids = np.insert(token_ids, offsets[1:], end_token)
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = np.arange(chunk_offsets[-1]) - np.repeat(
        chunk_offsets[:-1], chunk_counts
    )
    ends = (
        np.repeat(token_counts - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    tokens = binary_array(
        token_ids.view(np.uint8), lengths_to_offsets(lengths) * TOKEN.itemsize
    )
    fields = {
        "piece": chunk_indices,
        "start": ends - lengths,
        "length": lengths,
        "tokens": tokens,
    }
    return {
        "pieces": pa.ListArray.from_arrays(
            chunk_offsets, pa.record_batch(fields).to_struct_array()
        )
    }
