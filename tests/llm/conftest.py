import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Return the contents of the default tokenizer file."""
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8"
    ) as file:
        return file.read()


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a function that computes reference token ids for a full text with the tokenizers library."""
    tokenizer = Tokenizer.from_str(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
