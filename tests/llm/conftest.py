import pytest
from tokenizers import Tokenizer

from termsight.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from termsight.llm.pieces import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_path() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(byte_path, word_path):
    """Return a function that encodes a whole text with the tokenizers library to get reference token IDs."""
    tokenizers = {path: Tokenizer.from_file(path) for path in (byte_path, word_path)}
    return (
        lambda path, text: tokenizers[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
