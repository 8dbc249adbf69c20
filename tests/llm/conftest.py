import os

import pytest

from tripmill.llm.queries import TOKENIZER_NAME, read_table


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.fixture(scope="session")
def labelled(spark, medium_data):
    """Return the documents and labels tables from the medium dataset."""
    return read_table(spark, medium_data, "documents"), read_table(
        spark, medium_data, "labels"
    )
