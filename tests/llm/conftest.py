import random

import pytest
from tokenizers import Tokenizer

from cellframe.llm.tokens import default_tokenizer_path


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that passes the full text directly to the tokenizers library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
