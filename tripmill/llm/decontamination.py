"""Find benchmark passages in training documents by winnowing.

Both sides keep the smallest k-gram hash of every window of words (Schleimer, Wilkerson and Aiken,
2003). A window has the same minimum wherever it occurs, so no shared window can be missed. A Bloom
filter of bounded size discards nearly all other fingerprints on the map side. Each hit is then
expanded to its surrounding windows, which are joined on both fingerprint and words, so the result
is exact. A window joins to one row however many items contain it, and a document looks up each
item set once, so a preamble shared by a whole benchmark costs no more than listing its item ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, inline

from tripmill.frames import aggregate
from tripmill.llm.arrays import (
    WordSpans,
    ngram_hashes,
    to_list_array,
    mix64,
    split_normalized_words,
    concat_ranges,
    sliding_argmin,
)
from tripmill.llm.documents import (
    DOC_KEY,
    Columns,
    map_texts,
    doc_rank,
    in_small_batches,
    text_hash,
)
from tripmill.llm.joins import salted_join
from tripmill.runtime import Scratch, materialize

# An anchor is a fingerprint plus the words of all windows that selected it, from index `first`.
_ANCHORS_SCHEMA = (
    "n_words long,"
    " anchors array<struct<fingerprint: long, window: long, first: long, words: array<binary>>>"
)

# One 64-bit Bloom filter cell per fingerprint, up to 32 MB. Overfilling only adds false positives.
_MAX_FILTER_CELLS = 1 << 22
_PROBE_SHIFTS = (40, 46, 52, 58)

_MERGE_SPANS_SQL = """
aggregate(
    sort_array(collect_set(struct(start, end))),
    struct(CAST(array() AS array<struct<start: long, end: long>>) AS done, 0L AS start, 0L AS end),
    (run, span) -> if(
        span.start <= run.end,
        struct(run.done AS done, run.start AS start, greatest(run.end, span.end) AS end),
        struct(
            array_append(run.done, struct(run.start AS start, run.end AS end)) AS done,
            span.start AS start,
            span.end AS end)),
    run -> filter(
        array_append(run.done, struct(run.start AS start, run.end AS end)), span -> span.end > 0))
"""


@in_small_batches
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    percent: int = 5,
) -> DataFrame:
    """Return the benchmark overlap of each row of `docs`.

    Columns: `doc_id`, `text_hash`, `n_words`, `spans`, `item_ids`, `n_hit` and `contaminated`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. Every `window` consecutive words of an item are
    searched for, and a shorter item is matched whole. `spans` holds the maximal ranges of word
    indices covered by matches, `n_hit` counts their words, and `item_ids` lists the matched items.
    A document is contaminated if it has matches that cover at least `percent` percent of its
    words. `gram`, the k-gram size, affects only performance.

    Null and empty texts have no words, on either side. An item with a null id can match but is not
    listed, and items that share an id are listed once. Duplicate rows get identical results, null
    ids pass through, other columns are ignored, and an empty benchmark matches nothing.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1")

    def winnow_items(texts: list[bytes]) -> Columns:
        words = split_normalized_words(texts)
        item_windows = np.minimum(words.counts, window)
        return _select_anchors(
            words,
            set(item_windows[item_windows > 0]),
            gram,
            lambda size, text_ids, _: item_windows[text_ids] == size,
        )

    with Scratch(docs.sparkSession) as scratch:
        items = map_texts(benchmark, winnow_items, _ANCHORS_SCHEMA, "item_id")
        item_anchors = scratch.hold(items.select("item_id", inline("anchors")))
        window_sizes, n_fingerprints = item_anchors.agg(
            collect_set("window"), count("*")
        ).first()
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_anchors, n_fingerprints)
        )

        def winnow_docs(texts: list[bytes]) -> Columns:
            return _select_anchors(
                split_normalized_words(texts),
                window_sizes,
                gram,
                lambda _, __, fingerprints: _might_contain(bloom.value, fingerprints),
            )

        winnowed = materialize(
            map_texts(docs, winnow_docs, _ANCHORS_SCHEMA, "doc_id", text_hash())
        )
        winnowed = winnowed.withColumn("doc_rank", doc_rank())
        overlaps = materialize(
            _find_overlaps(
                winnowed.select(*DOC_KEY, inline("anchors")), item_anchors, scratch
            )
        )
    return (
        winnowed.join(overlaps, list(DOC_KEY), "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
        )
        .withColumn(
            "n_hit",
            expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
        .withColumn(
            "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
        )
    )


def _select_anchors(
    words: WordSpans,
    window_sizes: Iterable[int],
    gram: int,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Columns:
    """Winnow at each window size and filter by `predicate(size, text_ids, fingerprints)`."""
    hashes, text_ids = words.hashes(), words.owners()
    blocks = [np.empty((5, 0), np.int64)]
    for window in window_sizes:
        gram_size = min(gram, window)
        gram_hashes = ngram_hashes(hashes, gram_size)
        argmins = sliding_argmin(gram_hashes, window - gram_size + 1)
        window_starts = np.flatnonzero(
            text_ids[: len(argmins)] == text_ids[window - 1 :]
        )
        argmins = argmins[window_starts]
        run_starts = np.flatnonzero(np.diff(argmins, prepend=-1))
        n_windows = np.diff(run_starts, append=len(argmins))
        first_word = window_starts[run_starts]
        fingerprints = mix64(gram_hashes[argmins[run_starts]] + np.uint64(window)).view(
            np.int64
        )
        selected = np.flatnonzero(predicate(window, text_ids[first_word], fingerprints))
        first_word = first_word[selected]
        n_words = n_windows[selected] + window - 1
        sizes = np.full(len(selected), window)
        blocks.append(
            np.stack(
                [
                    text_ids[first_word],
                    fingerprints[selected],
                    sizes,
                    first_word,
                    n_words,
                ]
            )
        )
    table = np.concatenate(blocks, axis=1)
    text_id, fingerprint, window, first_word, n_words = table[
        :, np.argsort(table[0], kind="stable")
    ]
    context_words = to_list_array(
        words.take(concat_ranges(first_word, n_words)), n_words
    )
    anchors = pa.StructArray.from_arrays(
        [fingerprint, window, first_word - words.firsts[text_id], context_words],
        ["fingerprint", "window", "first", "words"],
    )
    anchors_per_text = np.bincount(text_id, minlength=len(words.counts))
    return {
        "n_words": words.counts,
        "anchors": to_list_array(anchors, anchors_per_text),
    }


def _find_overlaps(
    doc_anchors: DataFrame, item_anchors: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `spans` and `item_ids` for each document that shares a window with an item."""
    join_keys = ["fingerprint", "passage"]
    doc_windows = _expand_anchors(doc_anchors, *DOC_KEY)
    item_windows = _expand_anchors(item_anchors, "item_id")
    passage_items = aggregate(
        item_windows, join_keys, item_ids="sort_array(collect_set(item_id))"
    )
    passages = scratch.hold(
        passage_items.selectExpr("*", "unhex(sha2(to_json(item_ids), 256)) AS items")
    )
    matches = salted_join(
        doc_windows, passages.drop("item_ids"), join_keys, [*DOC_KEY, "start"]
    )
    matched_docs = scratch.hold(
        aggregate(matches, DOC_KEY, spans=_MERGE_SPANS_SQL, sets="collect_set(items)")
    )

    item_sets = passages.select("items", "item_ids").dropDuplicates(["items"])
    doc_item_sets = salted_join(
        matched_docs.selectExpr(*DOC_KEY, "explode(sets) AS items"),
        item_sets,
        ["items"],
        DOC_KEY,
    )
    doc_items = doc_item_sets.selectExpr(*DOC_KEY, "explode(item_ids) AS item_id")
    item_ids_by_doc = aggregate(doc_items, DOC_KEY, item_ids="collect_set(item_id)")
    return matched_docs.drop("sets").join(item_ids_by_doc, list(DOC_KEY), "left")


def _expand_anchors(anchors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode anchors into one row per window, with its `passage` and word `start` and `end`."""
    shifted = anchors.withColumn(
        "shift", expr("explode(sequence(0, size(words) - window))")
    )
    return shifted.selectExpr(
        *passthrough_cols,
        "fingerprint",
        "array_join(CAST(slice(words, shift + 1, window) AS array<string>), ' ') AS passage",
        "first + shift AS start",
        "first + shift + window AS end",
    )


def _build_bloom_filter(anchors: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each `fingerprint` sets a few bits of one cell."""
    cells = np.zeros(min(1 << n_fingerprints.bit_length(), _MAX_FILTER_CELLS), np.int64)
    probes = (
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    cell_sql = f"fingerprint & {len(cells) - 1} AS cell"
    cell_bits = aggregate(
        anchors, [cell_sql], bits=f"bit_or({' | '.join(probes)})"
    ).toArrow()
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bits = np.bitwise_or.reduce(
        [1 << ((fingerprints >> shift) & 63) for shift in _PROBE_SHIFTS]
    )
    return cells[fingerprints & (len(cells) - 1)] & bits == bits
