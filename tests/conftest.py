import os

import pytest

from tests.support.sessions import create_local_session

pytest.register_assert_rewrite("tests.support.compare", "tests.support.laws")


def pytest_addoption(parser):
    parser.addoption(
        "--study",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which jobs are tested",
    )


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def study(request) -> str:
    """Return the directory containing the study's tables."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--study")
    )


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
