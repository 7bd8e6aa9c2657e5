"""Test token counts and token files against reference tokenizers, and check that block encoding round-trips."""

from __future__ import annotations

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import array
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from lotwise.llm import queries
from lotwise.llm.patched_blocks import VALUES_PER_BLOCK, pack, unpack
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.token_files import read_documents, read_range, write_token_files
from lotwise.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_extra_columns

TOKENIZERS = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    path, texts = resolve_tokenizer_path(name), [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding(spark, name):
    rng = np.random.default_rng(0)
    fragments = [
        *"    \n\t\r.,'é▁  ́\x85日9",
        "the",
        "ing",
        *"sAİÉßǅª×",
        "<|endoftext|>",
        "</s>",
    ]
    texts = ["".join(rng.choice(fragments, rng.integers(0, 12))) for _ in range(5_000)]
    vocabulary = Vocabulary.load(spark, resolve_tokenizer_path(name))
    pre_tokens, counts = vocabulary.pre_tokens(array(texts))
    encodings = vocabulary.encode(vocabulary.encoder(), pre_tokens)
    assert [
        [id_ for _ in range(count) for id_ in next(encodings)] for count in counts
    ] == encode_with_reference_tokenizer(name, texts)


def test_alphabetic_added_token_disables_plain_word_fast_path(spark, tmp_path):
    assert Vocabulary.load(spark, resolve_tokenizer_path("word_bpe_49k.json")).spelling
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenizer.add_tokens(["lotwise"])
    tokenizer.save(str(tmp_path / "extended.json"))
    assert not Vocabulary.load(spark, str(tmp_path / "extended.json")).spelling


def test_rejects_tokenizer_that_cannot_encode_words_independently(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="independently"):
        Vocabulary.load(spark, str(tmp_path / "stripping.json"))


@pytest.mark.parametrize(
    ("name", "common_words"),
    [(TOKENIZERS[0], 0), (TOKENIZERS[0], 1_000), (TOKENIZERS[2], 2)],
)
def test_counts_match_reference_tokenizer(spark, name, common_words):
    docs = with_extra_columns(
        table(spark, enumerate(EDGE_CASE_TEXTS * 2)), "n_tokens", "pre_token", "times"
    )
    ids = encode_with_reference_tokenizer(name, EDGE_CASE_TEXTS) * 2
    expected = [
        (n, len((text or "").encode()), len(ids[n]))
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    assert (
        collect_sorted_rows(
            count_tokens(docs, resolve_tokenizer_path(name), common_words)
        )
        == expected
    )


def test_counts_are_summed_by_doc_id(spark):
    docs = table(spark, [(None, "a"), (None, "a b"), (1, "a"), (1, "a")])
    assert collect_sorted_rows(
        count_tokens(docs, resolve_tokenizer_path(TOKENIZERS[0]))
    ) == [(None, 4, 3), (1, 2, 2)]


def test_empty_input_produces_no_counts_and_empty_stream(spark, tmp_path):
    assert (
        count_tokens(table(spark, []), resolve_tokenizer_path(TOKENIZERS[0])).count()
        == 0
    )
    write_token_files(
        table(spark, []), resolve_tokenizer_path(TOKENIZERS[1]), str(tmp_path), end_id=1
    )
    assert read_documents(spark, str(tmp_path)).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(500, 520), st.integers(0, 2**32 - 1)),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 9),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_pack_unpack_round_trips_any_range(values, times, percentile, data):
    values = np.repeat(np.array(values, np.uint32), times)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert unpack(*pack(values, percentile), 0, len(values)).tolist() == values.tolist()
    assert (
        unpack(*pack(values, percentile), start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1_000_000 + np.arange(2 * VALUES_PER_BLOCK) % 8
    values[5] += 1 << 18
    data, block_offsets = pack(values)
    header_bytes = 7
    payload_bytes = 3 * 16
    patch_bytes = 1 + 2
    assert block_offsets.tolist() == [0, header_bytes + payload_bytes + patch_bytes]
    assert len(data) == 2 * (header_bytes + payload_bytes) + patch_bytes


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice")]
    docs = with_extra_columns(table(spark, reversed(rows)), "part", "offset", "data")
    write_token_files(
        docs, resolve_tokenizer_path(TOKENIZERS[1]), str(tmp_path), end_id=1
    )

    ids = [
        [*token_ids, 1]
        for token_ids in encode_with_reference_tokenizer(
            TOKENIZERS[1], [text for _, text in rows]
        )
    ]
    stored = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == ids
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, ids))
    )

    files = sorted((tmp_path / "segments").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in doc_ids
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]
    chunks = collect_sorted_rows(read_range(spark, str(tmp_path), 7, 1_500))
    assert (
        chunks[0][0] == 7
        and [id_ for _, token_ids in chunks for id_ in token_ids]
        == list(chain(*ids))[7:1_500]
    )


def test_queries_match_reference_tokenizers_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    counts = map(len, encode_with_reference_tokenizer(TOKENIZERS[0], docs["text"]))
    expected = [
        (id_, len(text.encode()), n, n > 4096)
        for id_, text, n in zip(docs["doc_id"], docs["text"], counts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, str(data_dir))) == expected

    ids = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in encode_with_reference_tokenizer(TOKENIZERS[1], docs["text"])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (id_, offset, len(token_ids), zlib.crc32(token_ids))
        for id_, offset, token_ids in zip(docs["doc_id"], offsets, ids)
    ]
    assert collect_sorted_rows(queries.token_stream(spark, str(data_dir))) == expected
