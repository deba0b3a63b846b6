import re

import pytest
from pyspark.serializers import CloudPickleSerializer
from sentencepiece import SentencePieceProcessor

from offerlake.llm.piece_model import load_piece_model
from tests.support import read_rows


@pytest.fixture(autouse=True)
def executors_do_not_need_the_package(monkeypatch):
    """Fail any test whose pickled tasks reference a module that isn't shipped to the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_check_modules(serializer, value) -> bytes:
        pickled = original_dumps(serializer, value)
        # The markup module is shipped too, and its pickle includes the name of its parent package.
        external_modules = set(re.findall(rb"offerlake\.(?!llm)[a-z_.]+", pickled))
        assert external_modules <= {
            b"offerlake.functions.markup",
            b"offerlake.functions",
        }
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_check_modules)


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model()


@pytest.fixture(scope="session")
def library(piece_model):
    return SentencePieceProcessor(model_proto=piece_model.serialized)


@pytest.fixture(scope="session")
def corpus(data_dir) -> list[tuple]:
    """Return `(doc_id, text)` for every row of the `documents` table."""
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
