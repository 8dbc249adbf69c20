import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm import queries
from tripmill.llm.packing import (
    RoundRobinScheduler,
    assemble_sequences,
    pack_by_mixture,
)
from tripmill.llm.tokenizing import Encoder
from tripmill.runtime import default_settings


def reference_round_robin(weights, sizes, window):
    """Run deficit round-robin window by window and return the queue index for each slot."""
    remaining = list(sizes)
    deficits = [Fraction(0)] * len(sizes)
    slots = []
    while sum(remaining):
        capacity = min(window, sum(remaining))
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(capacity * weight, max(sum(weights[queue:]), 1))
            allocated = min(
                max(int(deficits[queue]), capacity - sum(remaining[queue + 1 :]), 0),
                remaining[queue],
            )
            deficits[queue] -= allocated
            remaining[queue] -= allocated
            capacity -= allocated
            slots += [queue] * allocated
    return np.array(slots)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), min_size=1, max_size=5),
    st.integers(1, 12),
)
def test_closed_form_scheduler_matches_sequential_round_robin(queues, window):
    weights, sizes = zip(*queues)
    slots = reference_round_robin(weights, sizes, window)
    scheduler = RoundRobinScheduler(weights, sizes, window)
    for queue, size in enumerate(sizes):
        tokens = np.arange(size)
        windows = scheduler.window_of(queue, tokens)
        start, end, offset = scheduler.turns(queue, windows)
        assert ((start <= tokens) & (tokens < end)).all()
        positions = windows * window + offset + tokens - start
        assert positions.tolist() == np.flatnonzero(slots == queue).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_match_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    edge_cases = st.sampled_from([*" \n\x1c\x85 1", "  ", "'s", "'LL", "<|endoftext|>"])

    @settings(deadline=None, max_examples=300)
    @given(st.lists(edge_cases | st.text(max_size=6)).map("".join))
    def assert_same_ids(text):
        assert (
            encoder(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_same_ids()


def test_encoder_handles_long_whitespace_run(spark, tokenizer_file):
    assert len(Encoder(spark, tokenizer_file)(" " * 1_100_000 + "x")) == 1_100_000


def assert_contiguous(pieces, window):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert [lengths[seq_id] for seq_id in range(len(lengths) - 1)] == [window] * (
        len(lengths) - 1
    )
    assert 0 < lengths[len(lengths) - 1] <= window


def test_edge_case_rows_round_trip(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    pieces = pack_by_mixture(docs_df, tokenizer_file).collect()
    assert_contiguous(pieces, 1024)
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = [
        (row[0], [*tokenizer.encode(row[1] or "").ids, 0]) for row in edge_case_rows()
    ]
    assert packed == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )


def test_windows_match_mixture_regardless_of_partitioning(spark, tokenizer_file):
    sources = ["web"] * 6 + ["books"] * 3 + [None] * 2 + ["unlisted"]
    rows = [
        (n, generate_text(n, 10 + n % 50), "en", sources[n % 12]) for n in range(240)
    ]
    shares = {"web": 0.45, "books": 0.35, None: 0.2}
    single_partition, multi_partition = (
        pack_by_mixture(
            make_documents_df(spark, rows, n_partitions), tokenizer_file, 64, shares
        ).collect()
        for n_partitions in (1, 7)
    )
    assert Counter(single_partition) == Counter(multi_partition)
    assert_contiguous(single_partition, 64)
    mixture = defaultdict(Counter)
    for piece in single_partition:
        mixture[piece.source][piece.sequence_id] += piece.length
    fully_mixed_ids = range(min(max(mixture[source]) for source in shares))
    assert len(fully_mixed_ids) > 100
    for source, share in shares.items():
        deviations = np.array(
            [mixture[source][seq_id] - 64 * share for seq_id in fully_mixed_ids]
        )
        assert np.abs(deviations).max() < 2 and np.abs(deviations.cumsum()).max() < 2
    assert min(mixture["unlisted"]) >= max(max(mixture[source]) for source in shares)


def test_heavily_duplicated_row_does_not_skew_tasks(spark, tokenizer_file):
    docs_df = make_documents_df(
        spark, [(n if n % 2 else None, "one two") for n in range(6000)]
    )
    with default_settings(spark, FORCE_SHUFFLE_CONF):
        packed_df = pack_by_mixture(docs_df, tokenizer_file, window=64)
        pieces = packed_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous(pieces, 64)
    assert sum(piece.length for piece in pieces if piece.doc_id is None) == 3 * 3000
    assert max(Counter(piece.task for piece in pieces).values()) < len(pieces) / 3


@pytest.mark.parametrize(("n_docs", "last_size"), [(20, 4), (21, 16)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, n_docs, last_size
):
    docs_df = make_documents_df(spark, [(n, "") for n in range(n_docs)])
    pieces_df = pack_by_mixture(docs_df, tokenizer_file, window=16, end_id=7)
    first, last = sorted(assemble_sequences(pieces_df, window=16, pad_id=300).collect())
    assert first.piece_offsets == list(range(16))
    expected = ([7] * (n_docs - 16) + [300] * 16)[:last_size]
    assert np.frombuffer(last.ids, "<u4").tolist() == expected


def test_empty_input(spark, tokenizer_file):
    assert pack_by_mixture(make_documents_df(spark, []), tokenizer_file).count() == 0


def test_query_computes_checksum_per_piece(spark, small_data, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = queries.read_table(spark, small_data, "documents").collect()
    ids = {
        doc.doc_id: np.array([*tokenizer.encode(doc.text).ids, 0], "<u4")
        for doc in docs
    }
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert_contiguous(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
