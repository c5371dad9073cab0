import pytest

from tallysheet.llm.pieces import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
