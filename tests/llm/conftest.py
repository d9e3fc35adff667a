import pandas as pd
import pytest

from fleetlife.llm.jobs import RANK_FILE
from fleetlife.llm.tables import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="session")
def rank_file():
    return get_tokenizer_path(RANK_FILE)
