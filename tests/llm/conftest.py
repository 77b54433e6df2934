import pytest
from tokenizers import Tokenizer

from tillsight.llm.tokenizing import END_ID, get_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return get_vocabulary_path()


@pytest.fixture(scope="session")
def token_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def nothing_is_small(many_partitions, monkeypatch):
    """Force operators to fall back to shuffle joins, as if every table were too large to broadcast."""
    monkeypatch.setattr(
        "tillsight.operators.joins._small_copy", lambda df, max_rows: None
    )
