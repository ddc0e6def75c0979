"""Tests that texts round-trip losslessly through token shard files."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placeweave.llm import training_order
from placeweave.llm.queries import read, write_and_index_shards
from placeweave.llm.tokenization import Vocabulary
from placeweave.llm.training_order import (
    iterate_sequences,
    permute,
    read_training_order,
    write_training_order,
)
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_table_rows,
    tables,
)

EOS_TOKEN_ID = 50256


def get_vocabulary_path(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def decode_packed_texts(output_dir: Path, index: list[tuple]) -> Counter:
    """Unshuffle and unpack the sequences, decode with an independent library, and count each text."""
    records = list(iterate_sequences(output_dir))
    assert [row[0] for row in index] == list(range(len(records)))
    sorted_index = sorted(index, key=lambda row: row[3])
    token_ids = np.concatenate([records[row[0]][: row[4]] for row in sorted_index])
    *encoded_docs, remainder = np.split(
        token_ids, np.flatnonzero(token_ids == EOS_TOKEN_ID) + 1
    )
    assert (
        not len(remainder)
        and (records[sorted_index[-1][0]][sorted_index[-1][4] :] == EOS_TOKEN_ID).all()
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    return Counter(tokenizer.decode_batch([doc[:-1].tolist() for doc in encoded_docs]))


@given(st.integers(1, 3000), st.text(max_size=5))
def test_permute_is_bijective_for_any_size_and_key(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


@given(st.integers(1, 10**12), st.text(max_size=5))
def test_permute_matches_reference_feistel_network(size, key):
    half_bits = ((size - 1).bit_length() + 1) // 2
    key_bytes = hashlib.shake_128(key.encode()).digest(64)

    def reference_permute(index: int) -> int:
        left, right = divmod(index, 2**half_bits)
        for start in range(0, 64, 8):
            mixed = (
                right + int.from_bytes(key_bytes[start : start + 8], "little")
            ) % 2**64
            mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
            left, right = right, left ^ (mixed ^ mixed >> 31) % 2**half_bits
        index = left * 2**half_bits + right
        return index if index < size else reference_permute(index)

    indices = [0, size // 3, size - 1]
    assert permute(np.array(indices), size, key).tolist() == list(
        map(reference_permute, indices)
    )


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        permute(indices, 10_000, "a"),
        permute(indices, 10_000, "b"),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05
    assert len(set(permute(indices, 10**15, "a"))) == len(indices)


def test_documents_round_trip_through_shards(spark, tmp_path):
    index = rows(
        write_and_index_shards(
            read(spark, tables("sf0.01"), "documents"), str(tmp_path)
        )
    )
    expected_texts = Counter(
        text for (text,) in read_table_rows("sf0.01", "documents", "text")
    )
    assert decode_packed_texts(tmp_path, index) == expected_texts
    digests = [
        hashlib.sha256(ids.tobytes()).hexdigest() for ids in iterate_sequences(tmp_path)
    ]
    assert [row[6] for row in index] == digests


def test_edge_case_rows_round_trip_regardless_of_start_slot_and_partitioning(
    spark, tmp_path, as_if_huge
):
    input_rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a <|endoftext|>  b\n\n c"),
        *[(2, random_text(2, 9))] * 50,
    ]
    docs_df = documents(spark, input_rows)
    output_dir = tmp_path / "one"
    repartitioned_dir = tmp_path / "other"
    options = {
        "vocabulary": Vocabulary.read(),
        "sequence_length": 100,
        "shard_slots": 250,
    }
    index = rows(write_training_order(docs_df, str(output_dir), **options, waves=3))
    assert decode_packed_texts(output_dir, index) == Counter(
        row[1] or "" for row in input_rows
    )
    assert all(row[1:3] == (row[0] // 250, row[0] % 250 * 202) for row in index)
    sequence_ids = np.array([row[3] for row in index])
    assert permute(sequence_ids, len(index), "epoch-0").tolist() == list(
        range(len(index))
    )

    records = [ids.tobytes() for ids in iterate_sequences(output_dir)]
    assert [ids.tobytes() for ids in iterate_sequences(output_dir, 777)] == records[
        777:
    ]
    assert (
        rows(read_training_order(spark, str(output_dir), 777))
        == list(enumerate(records))[777:]
    )
    write_training_order(
        docs_df.repartition(5), str(repartitioned_dir), **options, waves=1
    )
    assert [ids.tobytes() for ids in iterate_sequences(repartitioned_dir)] == records
    with pytest.raises(FileExistsError):
        write_training_order(docs_df, str(output_dir), **options)


def test_write_resumes_after_failure_in_second_batch(spark, tmp_path):
    def write_first_batch_only(*args):
        write_shards(*args)
        patch.delattr(training_order, "_write_shards")

    input_rows = [(n, random_text(n, 50)) for n in range(20)]
    write_shards = training_order._write_shards
    docs_df = documents(spark, input_rows)
    options = {
        "vocabulary": Vocabulary.read(),
        "sequence_length": 100,
        "shard_slots": 10,
    }
    with pytest.MonkeyPatch.context() as patch, pytest.raises(NameError):
        patch.setattr(training_order, "_write_shards", write_first_batch_only)
        write_training_order(docs_df, str(tmp_path), **options)
    first_batch_files = set(tmp_path.glob("shards/*/part-*"))
    with pytest.raises(FileExistsError, match="other rows"):
        write_training_order(docs_df.filter("doc_id > 0"), str(tmp_path), **options)
    index = rows(write_training_order(docs_df, str(tmp_path), **options))
    assert set() < first_batch_files < set(tmp_path.glob("shards/*/part-*"))
    assert decode_packed_texts(tmp_path, index) == Counter(
        text for _, text in input_rows
    )


def test_each_vocabulary_format_matches_its_tokenizer_library():
    text = "It's  2 naïve\n\n <|endoftext|> </s> tests  "

    def encode_text(filename: str) -> list[int]:
        packed = Vocabulary.read(get_vocabulary_path(filename)).encoder().document(text)
        return np.frombuffer(packed, "<u2").tolist()

    assert encode_text("byte_bpe_50k.tiktoken") == encode_text("byte_bpe_50k.json")
    assert encode_text("byte_bpe_50k.json").count(EOS_TOKEN_ID) == 1
    model = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    assert encode_text("piece_bpe_32k.model") == [*model.encode(text), model.eos_id()]


def test_empty_input(spark, tmp_path):
    assert rows(write_and_index_shards(documents(spark, []), str(tmp_path))) == []
    assert list(iterate_sequences(tmp_path)) == []
