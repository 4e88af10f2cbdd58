import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dewpoint.llm.packing import assemble_sequences, pack_documents
from dewpoint.llm.queries import tokenizer_file
from dewpoint.llm.tokenizing import Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, create_edge_case_df, table

WHITESPACE = " \n\t\r\x1c\x85\xa0   　"
FRAGMENTS = [*WHITESPACE, *"  .,'é中🙂7!", "the", "'s", "<|endoftext|>"]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert list(map(ids_of, encoded)) == expected


def test_edge_case_documents_round_trip_through_full_sequences(spark):
    pieces_df = pack_documents(
        create_edge_case_df(spark), tokenizer_file(), end_id=1, sequence_length=500
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=0, sequence_length=500).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {500}

    tokens_by_doc = {doc_id: [] for doc_id in EDGE_CASE_TEXTS}
    for sequence in sequences:
        token_ids, offset = ids_of(sequence.ids), 0
        for piece in sequence.boundaries:
            assert (piece.offset, piece.start) == (
                offset,
                len(tokens_by_doc[piece.doc_id]),
            )
            tokens_by_doc[piece.doc_id] += token_ids[offset : offset + piece.length]
            offset += piece.length
        assert not any(token_ids[offset:])
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in EDGE_CASE_TEXTS.items()
    }


@pytest.mark.parametrize(
    "count, expected", [(0, []), (3, [[1, 1, 1, 9, 9]]), (7, [[1] * 5, [1, 1]])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, count, expected):
    pieces_df = pack_documents(
        table(spark, dict.fromkeys(range(count))), tokenizer_file(), 1, 5
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=5).collect()
    )
    assert [ids_of(sequence.ids) for sequence in sequences] == expected
