"""The session of the other tests."""

from tests.conftest import spark

__all__ = ["spark"]
