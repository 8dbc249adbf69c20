"""Pack documents into context windows that each hold a target mixture of sources.

Every source is a queue of tokens, and each window is one round of deficit round-robin (Shreedhar
and Varghese, 1996). A queue is credited with its share of the remaining capacity, emits that many
tokens rounded down, and carries the remainder as its deficit. The last queue gets all remaining
capacity, so only the final window is partial. An empty queue's share is redistributed pro rata.

A queue's cumulative token count at any window, and hence its deficit, has a closed form. Each task
can therefore compute the scheduler state without waiting for earlier windows. The result does not
depend on how the documents are partitioned, unless a row has so many duplicates that its sort key
has to be salted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tripmill.frames import aggregate, create_literal_df
from tripmill.llm.arrays import sizes_to_offsets, concat_ranges
from tripmill.llm.documents import (
    Columns,
    map_texts,
    in_small_batches,
    map_batches,
    chunk_batches,
)
from tripmill.llm.joins import find_hot_keys
from tripmill.llm.tokenizing import Encoder
from tripmill.runtime import materialize

_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)

# Shares are integer multiples of 1 / 65,536, which keeps the arithmetic exact up to 10^14 tokens.
_WEIGHT_UNITS = 1 << 16
_TOKENS_PER_BUCKET = 1 << 25
_BUCKETS_PER_PARTITION = 8
# Past this limit buckets get larger instead, so the bucket offset table stays under 6 MB.
_MAX_BUCKETS = 1 << 18
_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class RoundRobinScheduler:
    """Schedules queues with the given `weights` and `sizes`, in order, within every `window`.

    Counts are cumulative: the first queue is offered every slot, and each later queue is offered
    the slots that earlier queues left unused.
    """

    weights: Sequence[int]
    sizes: Sequence[int]
    window: int

    def turns(
        self, queue: int, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queue's cumulative tokens before and after each window, and its offset in it."""
        slots = np.minimum(
            np.stack([window_ids, window_ids + 1]) * self.window, sum(self.sizes)
        )
        offered = slots
        for prev_queue in range(queue):
            offered = offered - self._sent(prev_queue, offered)
        sent_before, sent_after = self._sent(queue, offered)
        return (
            sent_before,
            sent_after,
            (slots[1] - slots[0]) - (offered[1] - offered[0]),
        )

    def window_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the window index for each token position in `queue`. Both are zero-based."""
        weight, remaining_weight, later_tokens = self._terms(queue)
        offered = positions + 1 + later_tokens
        if weight:
            offered = np.minimum(
                offered, -(-(positions + 1) * remaining_weight // weight)
            )
        for prev_queue in reversed(range(queue)):
            weight, remaining_weight, _ = self._terms(prev_queue)
            unused = offered
            offered = offered + self.sizes[prev_queue]
            if remaining_weight > weight:
                offered = np.minimum(
                    offered,
                    (unused - 1) * remaining_weight // (remaining_weight - weight) + 1,
                )
        return (offered - 1) // self.window

    def _sent(self, queue: int, offered: np.ndarray) -> np.ndarray:
        """Return the queue's token quota, capped at its size and raised if later queues fall short."""
        weight, remaining_weight, later_tokens = self._terms(queue)
        return np.clip(
            offered * weight // remaining_weight,
            offered - later_tokens,
            self.sizes[queue],
        )

    def _terms(self, queue: int) -> tuple[int, int, int]:
        """Return the queue's weight, the total weight from it onward, and later queues' total size."""
        return (
            self.weights[queue],
            max(sum(self.weights[queue:]), 1),
            sum(self.sizes[queue + 1 :]),
        )


@in_small_batches
def pack_by_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    shares: Mapping[str | None, float] | None = None,
    min_turn: int = 16,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Split `docs`, which need a `source` column, into pieces filling sequences of `window` tokens.

    Each piece has `doc_id`, `source`, its `start` and `length` within the `doc_tokens`, its
    `sequence_id` and `offset`, and its `ids` as little-endian 32-bit integers. `end_id` is appended
    to every document, and each token belongs to exactly one piece. `seed` shuffles the queues.

    `shares` are the target proportions of the sources. A share below one token per window is raised
    to that minimum, and sources without a share are packed once all others are exhausted. By
    default every source gets its share of the corpus, and sources under `min_turn` tokens per
    window are merged into one queue.

    A null or empty text yields only `end_id`, and null is treated as a regular source. Duplicate
    rows are each packed, null ids pass through, other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 < window <= _WEIGHT_UNITS or min_turn < 1:
        raise ValueError(
            f"window must be from 1 to {_WEIGHT_UNITS}, and min_turn at least 1"
        )
    encoder = Encoder(docs.sparkSession, tokenizer_file)
    id_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4")

    def tokenize(texts: list[bytes]) -> Columns:
        end_bytes = np.array(end_id, id_dtype).tobytes()
        encoded = (encoder(text.decode(errors="replace")) for text in texts)
        ids = [
            token_ids.astype(id_dtype).tobytes() + end_bytes for token_ids in encoded
        ]
        return {
            "ids": ids,
            "doc_tokens": [len(id_bytes) // id_dtype.itemsize for id_bytes in ids],
        }

    sort_key = _queue_sort_key(lit(seed), "doc_id", "text").alias("ticket")
    passthrough_cols = (
        col("doc_id").cast("long"),
        col("source").cast("string"),
        sort_key,
    )
    tokenized_df = map_texts(
        docs, tokenize, "ids binary, doc_tokens long", *passthrough_cols
    )
    numbered_df = tokenized_df.withColumn("row", monotonically_increasing_id())
    tokenized_df = _salt_hot_keys(materialize(numbered_df, compression="zstd"))
    queue_col, scheduler = _assign_queues(tokenized_df, window, shares, min_turn)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, "ids", _CHUNK_BYTES):
            queues = chunk["queue"].to_numpy()
            for queue in np.unique(queues):
                yield _split_into_pieces(
                    chunk.filter(queues == queue), scheduler, queue, id_dtype
                )

    offsets_df = _add_token_offsets(
        tokenized_df.withColumn("queue", queue_col), scheduler
    )
    return map_batches(offsets_df, split_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return `n_tokens`, `piece_offsets` (for attention masks) and `ids` for each `sequence_id`.

    The ids are padded to `window`, unless the token count is a power of two.
    """
    sorted_sql = "sort_array(collect_list(struct(offset, ids)))"
    grouped_df = aggregate(
        pieces_df, ["sequence_id"], n_tokens="sum(length)", pieces=sorted_sql
    )
    concat_sql = "aggregate(pieces.ids, X'', (all_ids, own) -> concat(all_ids, own))"
    padded_sql = (
        f"rpad({concat_sql}, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS piece_offsets",
        f"if(bit_count(n_tokens) = 1, {concat_sql}, {padded_sql}) AS ids",
    )


def _queue_sort_key(*columns: Column | str) -> Column:
    """Hash `columns` to a sort key below 2^62 that orders rows within a queue."""
    return shiftrightunsigned(xxhash64(*columns), 2)


def _salt_hot_keys(tokenized_df: DataFrame) -> DataFrame:
    """Salt hot sort keys with the materialized `row` id so duplicates don't overload one task."""
    is_hot_key = xxhash64("ticket").isin(
        [key for key, _ in find_hot_keys(tokenized_df, ["ticket"])]
    )
    sort_key = when(is_hot_key, _queue_sort_key("ticket", "row")).otherwise(
        col("ticket")
    )
    return tokenized_df.withColumn("ticket", sort_key).drop("row")


def _assign_queues(
    tokenized_df: DataFrame,
    window: int,
    shares: Mapping[str | None, float] | None,
    min_turn: int,
) -> tuple[Column, RoundRobinScheduler]:
    """Return the queue index column and the scheduler, with queues ordered by how soon they drain."""
    source_totals_df = aggregate(tokenized_df, ["source"], tokens="sum(doc_tokens)")
    total_tokens = tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0
    if shares is None:
        sizes = dict(
            source_totals_df.filter(
                col("tokens") >= total_tokens * min_turn / window
            ).collect()
        )
        shares, other_share = sizes, total_tokens - sum(sizes.values())
    else:
        shares, other_share = {
            source: share for source, share in shares.items() if share > 0
        }, 0
        has_share = col("source").isin(*shares) | (
            col("source").isNull() & lit(None in shares)
        )
        sizes = dict(source_totals_df.filter(has_share).collect())

    def share_to_weight(share: float) -> int:
        if not share:
            return 0
        units = _WEIGHT_UNITS * share / (sum(shares.values()) + other_share)
        return max(round(units), math.ceil(_WEIGHT_UNITS / window))

    sources = sorted(sizes, key=repr)
    weights = [
        share_to_weight(share) for share in (*map(shares.get, sources), other_share)
    ]
    queue_sizes = [*map(sizes.get, sources), total_tokens - sum(sizes.values())]
    drain_times = [
        size / weight if weight else math.inf
        for size, weight in zip(queue_sizes, weights)
    ]
    order = sorted(range(len(queue_sizes)), key=drain_times.__getitem__)
    queue_cases = [
        when(col("source").eqNullSafe(source), order.index(i))
        for i, source in enumerate(sources)
    ]
    scheduler = RoundRobinScheduler(
        [weights[i] for i in order], [queue_sizes[i] for i in order], window
    )
    return coalesce(*queue_cases, lit(order.index(len(sources)))), scheduler


def _add_token_offsets(
    queued_df: DataFrame, scheduler: RoundRobinScheduler
) -> DataFrame:
    """Add `ahead`, each document's token offset within its queue when sorted by `ticket`.

    Each queue is range-partitioned into buckets of similar size, so a skewed source is spread over
    many tasks. Only the bucket totals, which are bounded in number, are summed sequentially.
    """
    total_tokens = max(sum(scheduler.sizes), 1)
    n_partitions = int(queued_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        _BUCKETS_PER_PARTITION * n_partitions, total_tokens // _TOKENS_PER_BUCKET
    )
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    widths = [
        (1 << 62) // (n_buckets * size // total_tokens + 1) + 1
        for size in scheduler.sizes
    ]
    width = lit(widths).cast("array<long>")[col("queue")]
    queued_df = queued_df.withColumn(
        "stretch", call_function("div", col("ticket"), width)
    )

    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "ticket", "doc_id", "source"
    )
    running_total = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    token_offset = col("base") + running_total - col("doc_tokens")
    return queued_df.join(
        broadcast(_compute_bucket_offsets(queued_df)), ["queue", "stretch"]
    ).select(
        "doc_id", "source", "doc_tokens", "ids", "queue", token_offset.alias("ahead")
    )


def _compute_bucket_offsets(queued_df: DataFrame) -> DataFrame:
    """Return the starting token offset (`base`) of each bucket (`stretch`) within its `queue`."""
    totals_df = aggregate(queued_df, ["queue", "stretch"], tokens="sum(doc_tokens)")
    running_totals: Counter[int] = Counter()
    offsets = []
    for queue, bucket, n_tokens in sorted(totals_df.collect()):
        offsets.append((queue, bucket, running_totals[queue]))
        running_totals[queue] += n_tokens
    schema = {"queue": "int", "stretch": "bigint", "base": "bigint"}
    return create_literal_df(queued_df.sparkSession, offsets, schema)


def _split_into_pieces(
    batch: pa.RecordBatch,
    scheduler: RoundRobinScheduler,
    queue: int,
    id_dtype: np.dtype,
) -> Columns:
    """Split one queue's documents wherever its allocation in a window ends."""
    doc_offsets = batch["ahead"].to_numpy()
    sizes = batch["doc_tokens"].to_numpy()
    first_window, last_window = scheduler.window_of(
        queue, np.stack([doc_offsets, doc_offsets + sizes - 1])
    )
    window_ids = concat_ranges(first_window, last_window - first_window + 1)
    doc_idx = np.repeat(np.arange(len(doc_offsets)), last_window - first_window + 1)
    sent_before, sent_after, offset = scheduler.turns(queue, window_ids)
    start = np.maximum(sent_before, doc_offsets[doc_idx])
    end = np.minimum(sent_after, (doc_offsets + sizes)[doc_idx])
    non_empty = end > start

    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype).astype("<u4")
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets((end - start)[non_empty])),
        pa.py_buffer(ids),
    ]
    return {
        **{
            name: batch[name].take(doc_idx[non_empty])
            for name in ("doc_id", "source", "doc_tokens")
        },
        "start": (start - doc_offsets[doc_idx])[non_empty],
        "length": (end - start)[non_empty],
        "sequence_id": window_ids[non_empty],
        "offset": (offset + start - sent_before)[non_empty],
        "ids": pa.Array.from_buffers(pa.large_binary(), non_empty.sum(), buffers),
    }
