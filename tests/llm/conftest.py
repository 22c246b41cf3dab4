import pytest
from tokenizers import Tokenizer

from plantstack.llm.corpus import SCHEMAS
from plantstack.llm.tokens import default_tokenizer_file
from tests.llm.samples import EDGE_CASE_SCHEMA, make_edge_case_documents, write_table


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("awkward"),
        "documents",
        EDGE_CASE_SCHEMA,
        make_edge_case_documents(),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name, schema in SCHEMAS.items():
        write_table(data_dir, table_name, schema, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def corpora(sample_dir, awkward_corpus, empty_corpus):
    return [sample_dir, awkward_corpus, empty_corpus]


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets a document's token ids directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
