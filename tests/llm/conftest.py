import pytest

from tests.llm.corpus import make_documents_df


@pytest.fixture
def corpus(spark):
    return lambda texts, ids=None: make_documents_df(spark, texts, ids)
