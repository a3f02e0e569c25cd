from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from comove.llm.merges import MergeTable
from comove.llm.queries import BPE_FILE, get_tokenizer_path


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def merge_table() -> MergeTable:
    return MergeTable.from_file(get_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
