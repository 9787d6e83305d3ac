import pytest

from reachwise.llm.pieces import PieceModel


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()
