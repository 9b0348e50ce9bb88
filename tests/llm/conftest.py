"""Fixtures for the corpus tests."""

import os
import re

import pytest
import tokenizers
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from docviews.llm.jobs import TOKENIZER_FILE
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Fail any test whose pickled tasks reference a module that executors without the package could not import."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        by_value_modules = cloudpickle.list_registry_pickle_by_value()
        for name in set(
            re.findall(r"docviews(?:\.\w+)+", pickled.decode("latin-1"), re.ASCII)
        ):
            # A function pickled by value still contains the names of its module and that module's package.
            assert any(
                name.startswith(module) or module.startswith(f"{name}.")
                for module in by_value_modules
            ), name
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


@pytest.fixture(scope="session")
def odd(cluster_like):
    """Return the edge-case documents, in a session that plans queries as if the data were large."""
    return documents(cluster_like, make_edge_case_rows())


@pytest.fixture(scope="session")
def empty(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def data_dir(open_dataset):
    return open_dataset("sf0.01").path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to token ids directly with the ``tokenizers`` library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
