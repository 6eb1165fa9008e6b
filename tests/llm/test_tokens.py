import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellframe.llm import tokens
from cellframe.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import edge_case_texts, random_text

EDGE_CASE_CHARS = (
    "ab'stl19 \n\t\r.,!_é漢😀\u00a0\u0085\u2003\u2028\u3000\u1680\ufeff\u0301\x1c\x00"
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"), end_id=2)


def encode_texts(encoder, texts):
    token_ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [
        text_ids.tolist() for text_ids in np.split(token_ids, np.cumsum(lengths)[:-1])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.text(EDGE_CASE_CHARS, max_size=30) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 2] for text in texts]


def test_encodes_edge_case_texts(encoder, plain_ids):
    assert encode_texts(encoder, edge_case_texts()) == [
        [*plain_ids(text), 2] for text in edge_case_texts()
    ]


def test_small_cache_does_not_change_token_ids(rng, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 1000)
    encoder = Encoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8"), end_id=2
    )
    for text in (random_text(rng, length) for length in (5, 60, 60, 900, 60, 60, 5)):
        assert encode_texts(encoder, [text, text]) == [[*plain_ids(text), 2]] * 2


def test_normalizing_tokenizer_uses_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello,  World's END\n", "", "é 12"]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = Encoder(path.read_text(encoding="utf-8"), end_id=0)
    assert encode_texts(encoder, texts) == [[*encoding.ids, 0] for encoding in expected]
