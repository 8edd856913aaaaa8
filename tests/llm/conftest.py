"""Helpers for the tests of the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
