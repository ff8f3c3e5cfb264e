"""Fault injection helpers that simulate a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


class InjectedFailure(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def stopping_at(owner: object, step: str) -> Iterator[None]:
    """Patch `step` to raise instead of running, and assert that the block hits the failure."""
    with patch.object(owner, step, side_effect=InjectedFailure), pytest.raises(
        InjectedFailure
    ):
        yield


@contextmanager
def stopping_after(owner: object, step: str) -> Iterator[None]:
    """Patch `step` to raise after its first run, and assert that the block hits the failure."""
    original = getattr(owner, step)

    def call_then_fail(*args: object) -> None:
        original(*args)
        raise InjectedFailure

    with patch.object(owner, step, call_then_fail), pytest.raises(InjectedFailure):
        yield
