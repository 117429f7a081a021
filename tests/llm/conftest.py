import pytest
from tokenizers import Tokenizer

from wakeline.llm.tokenizer import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a reference encoder that gets a full text's token ids directly from the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
