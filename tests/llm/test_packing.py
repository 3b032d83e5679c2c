"""Test tokenization against the reference tokenizer, and sequence packing with an exact round trip."""

import math
import random
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from quotelake.llm import queries, tokenization
from quotelake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from quotelake.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    prose,
    read_arrow,
)
from tests.samples import RUN_TIMESTAMP, collect_sorted_rows, table

TRICKY_TEXTS = ["It's <|endoftext|>x é ́a ΟΔΟΣ Σ b\x1c\x85c 12,5", " ", "a b 's'S"]


def reference_chunks(texts, max_tokens, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece_idx, start, len(ids[start : start + max_tokens]), ids[
                start : start + max_tokens
            ].tobytes()


def test_sample_corpus_packs_contiguously_with_near_optimal_sequence_count(
    spark, export_dir
):
    docs = read_arrow(export_dir, "documents").to_pydict()
    packed = queries.packed_pieces(spark, export_dir).toPandas()
    expected = reference_chunks(
        zip(docs["doc_id"], docs["text"], strict=True), 2048, resolve_tokenizer_path()
    )
    actual = packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False, name=None
    )
    assert sorted(actual) == sorted((*row, zlib.crc32(ids)) for *row, ids in expected)
    packed = packed.sort_values("offset")
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - packed.length == packed.offset
    ).all() and end_offsets.max() <= 2048
    assert packed.sequence_id.nunique() <= 1.01 * math.ceil(packed.length.sum() / 2048)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_token_ids_match_reference_tokenizer(
    spark, monkeypatch, name, word_by_word
):
    monkeypatch.setattr(tokenization, "_WORD_SLOTS", 101)
    monkeypatch.setattr(tokenization, "_POOLED_IDS", 400)
    monkeypatch.setattr(
        tokenization, "text_blocks", partial(tokenization.text_blocks, block_bytes=300)
    )
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 60) for seed in range(12)), *TRICKY_TEXTS]
    pieces_df = tokenize_into_pieces(
        make_edge_case_documents(spark, texts),
        resolve_tokenizer_path(name),
        500,
        word_by_word=word_by_word,
    )
    texts_with_ids = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    assert collect_sorted_rows(pieces_df) == sorted(
        reference_chunks(texts_with_ids, 500, resolve_tokenizer_path(name))
    )


def test_each_piece_is_packed_exactly_once_within_all_limits(spark):
    limits = SequenceLimits(tokens=64, pieces=5, attention_share=0.5)
    texts = [*[None] * 60, *(prose(seed, seed % 40) for seed in range(150)), "a " * 63]
    pieces_df = tokenize_into_pieces(
        make_edge_case_documents(spark, texts),
        resolve_tokenizer_path(),
        limits.tokens,
        word_by_word=True,
    )
    extra_columns = dict.fromkeys(
        {*CONFLICTING_COLUMNS, "offset", "sequence_id"} - {"start"}, lit(RUN_TIMESTAMP)
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(extra_columns), limits, pieces_per_shard=100
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.withColumns(extra_columns).repartition(5), limits, 100)
    )
    unpacked = []
    for sequence in assemble_sequences(packed_df).collect():
        lengths, end_offsets = np.array(sequence.lengths), np.cumsum(sequence.lengths)
        assert (
            end_offsets[-1] <= 64
            and len(lengths) <= 5
            and (len(lengths) == 1 or lengths @ lengths <= 64**2 / 2)
        )
        id_slices = (
            sequence.ids[4 * (end - length) : 4 * end]
            for end, length in zip(end_offsets, lengths, strict=True)
        )
        unpacked += zip(sequence.doc_ids, map(bytes, id_slices), strict=True)
    assert sorted(unpacked) == collect_sorted_rows(pieces_df, "doc_id", "ids")


@pytest.mark.parametrize("weights", [(1, 0, 0), (0.1, 1, 0), (0.2, 0.1, 1)])
def test_best_fit_selects_feasible_sequence_with_smallest_residual(weights):
    limits = SequenceLimits(100, 6, 0.4, weights)
    lengths = sorted(
        random.Random(1).choices([*range(1, 70), *range(1, 15)], k=300), reverse=True
    )
    remaining_capacity = {}
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(np.array(lengths), limits), strict=True
    ):
        demand = np.array([length, 1, length**2])
        norms = {
            key: ((remaining - demand) / limits.capacities) ** 2 @ weights
            for key, remaining in remaining_capacity.items()
        }
        feasible = {
            key: norm
            for key, norm in norms.items()
            if (remaining_capacity[key] >= demand).all()
        }
        assert (
            feasible[sequence_id] == pytest.approx(min(feasible.values()))
            if feasible
            else sequence_id not in remaining_capacity
        )
        assert (
            offset
            == 100 - remaining_capacity.setdefault(sequence_id, limits.capacities)[0]
        )
        remaining_capacity[sequence_id] = remaining_capacity[sequence_id] - demand


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            table(spark, [(1, 0, length)], "doc_id long, piece int, length long")
        )
