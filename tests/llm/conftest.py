"""Fixtures for the text operators."""

import os

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from tillhouse.llm.tokens import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark, TOKENIZER_FILE, EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def plain_ids():
    """Provide a reference encoder that tokenizes a full text directly and appends the EOS token."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture
def in_small_pieces(session_settings):
    """Use many partitions and tiny Arrow batches so that small inputs span their boundaries."""
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
