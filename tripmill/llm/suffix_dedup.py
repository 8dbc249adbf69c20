"""Remove long duplicate byte substrings from a corpus using a distributed sparse suffix array.

1. Each window of `min_bytes` selects its minimizer: the suffix whose prefix (its first `lead`
   bytes) has the lowest hash. Identical windows select the same minimizer, so sorting only these
   suffixes, about one in eighty, still finds every duplicate.
2. Prefixes are counted. A suffix with a unique prefix cannot match, so it is never shuffled.
3. The remaining suffixes are range-partitioned on sampled boundaries. The key includes the whole
   suffix and its position, avoiding skew even if a passage or text is in a third of all documents.
4. Each bucket is sorted by multikey quicksort, and adjacent suffixes reveal duplicate windows.
5. Windows at bucket boundaries are compared across buckets by a 128-bit digest.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, substring, when, xxhash64

from tripmill.frames import aggregate
from tripmill.llm.arrays import (
    GOLDEN_RATIO,
    TextBuffer,
    merge_spans,
    mix64,
    sliding_argmin,
)
from tripmill.llm.documents import (
    DOC_KEY,
    Columns,
    doc_rank,
    map_batches,
    chunk_batches,
    text_bytes,
    text_hash,
)
from tripmill.llm.suffix_sort import find_repeated_windows

_SPAN_SCHEMA = "doc_rank long, text_hash long, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, n_removed long,"
    " spans array<struct<start: long, end: long>>, kept binary"
)

_WINDOW_BATCH_SIZE = 1 << 16
_MAX_CACHED_SPANS = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    lead: int = 32,
    bucket_suffixes: int = 1 << 16,
) -> DataFrame:
    """Remove duplicate substrings of at least `min_bytes` bytes from each document.

    Returns `doc_id`, `text_hash`, `n_bytes`, `n_removed`, the removed `spans` and the remaining
    bytes, `kept`, for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs
    elsewhere, in the same document or another. All occurrences are removed, including overlapping
    ones, and matches never cross document boundaries. `kept` is binary because a span can split a
    character. `lead` (the prefix length, 8 times a power of two) and `bucket_suffixes` (the maximum
    number of suffixes a task sorts at once) affect only performance.

    Null text is treated as empty. Duplicate rows match each other, so their text is removed. Null
    ids pass through, other columns are ignored, and empty input produces empty output.
    """
    if lead < 8 or lead & (lead - 1) or lead > min_bytes:
        raise ValueError("lead must be 8 times a power of two, and at most min_bytes")
    selector = _SuffixSelector(min_bytes, lead, bucket_suffixes)
    # Both joins use this exact projection, so Spark shuffles the texts only once.
    texts = docs.select(
        col("doc_id").cast("long"), doc_rank(), text_hash(), text_bytes()
    )

    prefixes = map_batches(
        texts, selector.leads, "doc_rank long, text_hash long, lead long, uses long"
    )
    prefix_counts = aggregate(
        prefixes, ["lead"], uses="sum(uses)", **{key: f"min({key})" for key in DOC_KEY}
    )
    unique_prefixes = aggregate(
        prefix_counts.filter("uses = 1"), DOC_KEY, lone_leads="collect_list(lead)"
    )
    annotated = texts.join(unique_prefixes, list(DOC_KEY), "left")
    suffixes = map_batches(
        annotated, selector.suffixes, f"{_SPAN_SCHEMA}, before binary, suffix binary"
    )

    partitioned = suffixes.repartitionByRange(
        "suffix", "text_hash", "start", "doc_rank"
    )
    # Use a total ordering so that a retried task produces the same buckets.
    sorted_suffixes = partitioned.sortWithinPartitions(
        substring("suffix", 1, lead), *DOC_KEY, "start", "end"
    )
    candidates = map_batches(
        sorted_suffixes, selector.compare, f"{_SPAN_SCHEMA}, digest binary"
    )
    # A digest occurs at most once per bucket. Confirmed spans have none and partition by document.
    digest_window = Window.partitionBy(
        "digest", when(isnull("digest"), xxhash64(*DOC_KEY))
    )
    matched = candidates.withColumn(
        "copies", F.count("digest").over(digest_window)
    ).filter("copies != 1")
    # Deduplicate spans: duplicate rows share a key, so each would otherwise get every copy's spans.
    doc_spans = aggregate(
        matched, DOC_KEY, found="collect_set(shiftleft(bigint(start), 32) + end)"
    )
    return map_batches(
        texts.join(doc_spans, list(DOC_KEY), "left"), _cut_out, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SuffixSelector:
    """Select and compare suffixes on executors, with `window`-byte windows and `lead`-byte prefixes."""

    window: int
    lead: int
    bucket_suffixes: int

    def leads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each chunk's prefix hashes, each with its count and one document containing it."""
        for chunk in chunk_batches(batches, "text"):
            minimizers = np.concatenate(
                list(self._picks(TextBuffer.of(chunk["text"].to_pylist()))), axis=1
            )
            prefix_hashes, first_idx, counts = np.unique(
                minimizers[1], return_index=True, return_counts=True
            )
            yield {
                **_take_doc_keys(chunk, minimizers[0, first_idx]),
                "lead": prefix_hashes,
                "uses": counts,
            }

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each candidate suffix as the span of text covered by the windows that select it.

        Text this task has already emitted twice is a known duplicate, so only its offsets are sent.
        """
        emit_counts: Counter[tuple[bytes, bytes]] = Counter()
        for chunk in chunk_batches(batches, "text"):
            texts = TextBuffer.of(chunk["text"].to_pylist())
            unique_hashes = chunk["lone_leads"].flatten()
            unique_hashes = np.append(
                np.sort(unique_hashes.to_numpy()), np.iinfo(np.int64).max
            )
            for minimizers in self._picks(texts):
                if len(emit_counts) > _MAX_CACHED_SPANS:
                    emit_counts.clear()
                indices = np.searchsorted(unique_hashes, minimizers[1])
                is_candidate = (unique_hashes[indices] != minimizers[1]) | (
                    indices == len(unique_hashes) - 1
                )
                yield from self._stretches(
                    chunk, texts, minimizers[:, is_candidate], emit_counts
                )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield duplicate spans and boundary digests for a partition of suffixes sorted by prefix."""
        buffered: list[pa.RecordBatch] = []
        prev_prefix = None
        for batch in batches:
            yield _span_columns(batch.filter(batch["suffix"].is_null()))
            buffered.append(batch.filter(batch["suffix"].is_valid()))
            while sum(map(len, buffered)) > self.bucket_suffixes:
                rows = pa.Table.from_batches(buffered)
                bucket = rows.slice(0, self.bucket_suffixes)
                rest = rows.slice(self.bucket_suffixes)
                next_prefix = rest["suffix"][0].as_py()[: self.lead]
                yield from self._compare_bucket(bucket, [prev_prefix, next_prefix])
                buffered = rest.to_batches()
                prev_prefix = bucket["suffix"][-1].as_py()[: self.lead]
        if sum(map(len, buffered)):
            yield from self._compare_bucket(
                pa.Table.from_batches(buffered), [prev_prefix]
            )

    def _picks(self, texts: TextBuffer) -> Iterator[np.ndarray]:
        """Yield minimizers as rows of document index, prefix hash, position, span start and end."""
        byte_ngrams = texts.eights()
        for base in range(0, len(byte_ngrams), _WINDOW_BATCH_SIZE):
            hashes = (
                byte_ngrams[base : base + _WINDOW_BATCH_SIZE + self.window - 8]
                * GOLDEN_RATIO
            )
            hashes ^= hashes >> 32
            for step in 8 << np.arange(self.lead.bit_length() - 4):
                hashes = (
                    hashes[:-step] * (GOLDEN_RATIO + np.uint64(step)) + hashes[step:]
                )
            hashes *= GOLDEN_RATIO
            argmins = sliding_argmin(hashes, self.window - self.lead + 1)
            run_starts = np.flatnonzero(np.diff(argmins, prepend=-1))
            run_ends = run_starts + np.diff(run_starts, append=len(argmins)) - 1
            position = base + argmins[run_starts]
            doc_idx = np.maximum(
                np.searchsorted(texts.starts, position, "right") - 1, 0
            )
            start = np.maximum(base + run_starts, texts.starts[doc_idx])
            end = np.minimum(base + run_ends + self.window, texts.ends[doc_idx])
            prefix_hashes = mix64(hashes[argmins[run_starts]]).view(np.int64)
            yield np.stack([doc_idx, prefix_hashes, position, start, end])[
                :, end - start >= self.window
            ]

    def _stretches(
        self,
        docs: pa.RecordBatch,
        texts: TextBuffer,
        minimizers: np.ndarray,
        emit_counts: Counter,
    ) -> Iterator[Columns]:
        doc_idx, _, _, start, end = minimizers
        is_duplicate = np.ones(len(doc_idx), bool)
        left_contexts, suffixes = [], []
        for index, (position, span_start, span_end) in enumerate(
            minimizers[2:].T.tolist()
        ):
            span_key = (
                texts.buffer[span_start:position],
                texts.buffer[position:span_end],
            )
            if (count := emit_counts.get(span_key, 0)) < 2:
                emit_counts[span_key], is_duplicate[index] = count + 1, False
                left_contexts.append(span_key[0])
                suffixes.append(span_key[1])
        dup_start, dup_end = merge_spans(start[is_duplicate], end[is_duplicate])
        start = np.r_[start[~is_duplicate], dup_start]
        end = np.r_[end[~is_duplicate], dup_end]
        doc_idx = np.searchsorted(texts.starts, start, "right") - 1
        null_padding = [None] * len(dup_start)
        if len(doc_idx):
            yield {
                **_take_doc_keys(docs, doc_idx),
                "start": start - texts.starts[doc_idx],
                "end": end - texts.starts[doc_idx],
                "before": left_contexts + null_padding,
                "suffix": suffixes + null_padding,
            }

    def _compare_bucket(
        self, bucket: pa.Table, split_prefixes: list[bytes | None]
    ) -> Iterator[Columns]:
        """Yield duplicate spans and boundary digests for one bucket.

        `split_prefixes` may continue in an adjacent bucket of the same partition, in any order.
        """
        rows = bucket.combine_chunks().to_batches()[0]
        left_contexts = rows["before"].to_pylist()
        suffixes = rows["suffix"].to_pylist()
        prefixes = pc.binary_slice(rows["suffix"], 0, self.lead)
        is_split = pc.is_in(prefixes, pa.array(split_prefixes, prefixes.type)).to_numpy(
            zero_copy_only=False
        )
        repeats = find_repeated_windows(left_contexts, suffixes, self.window, is_split)
        position = (
            rows["start"].to_numpy() + pc.binary_length(rows["before"]).to_numpy()
        )

        matches = np.flatnonzero(repeats.most >= 0)
        start = (position - repeats.most)[matches]
        end = (position - repeats.least)[matches] + self.window
        yield {
            **_take_doc_keys(rows, matches),
            "start": start,
            "end": end,
            "digest": pa.nulls(len(matches)),
        }

        for batch_start in range(0, len(repeats.edge), self.bucket_suffixes):
            boundary = repeats.edge[batch_start : batch_start + self.bucket_suffixes]
            windows = (
                left_contexts[row][len(left_contexts[row]) - offset :]
                + suffixes[row][: self.window - offset]
                for row, offset in boundary.tolist()
            )
            start = position[boundary[:, 0]] - boundary[:, 1]
            yield {
                **_take_doc_keys(rows, boundary[:, 0]),
                "start": start,
                "end": start + self.window,
                "digest": [
                    hashlib.blake2b(window, digest_size=16).digest()
                    for window in windows
                ],
            }


def _take_doc_keys(rows: pa.RecordBatch, indices: np.ndarray) -> Columns:
    return {name: rows[name].take(indices) for name in DOC_KEY}


def _span_columns(rows: pa.RecordBatch) -> Columns:
    return {
        **{name: rows[name] for name in (*DOC_KEY, "start", "end")},
        "digest": pa.nulls(len(rows)),
    }


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge and remove each document's `found` spans, whose start and end are packed in a long."""
    for chunk in chunk_batches(batches, "text"):
        texts = chunk["text"].to_pylist()
        deduped, spans = list(texts), [[] for _ in texts]
        for index in pc.indices_nonzero(chunk["found"].is_valid()).to_pylist():
            text, packed_spans = texts[index], chunk["found"][index].values.to_numpy()
            starts, ends = (
                bounds.tolist()
                for bounds in merge_spans(*np.divmod(packed_spans, 1 << 32))
            )
            deduped[index] = b"".join(
                text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
            )
            spans[index] = list(zip(starts, ends))
        yield {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_bytes": [len(text) for text in texts],
            "n_removed": [
                len(text) - len(remaining) for text, remaining in zip(texts, deduped)
            ],
            "spans": spans,
            "kept": deduped,
        }
