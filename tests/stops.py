"""Fault injection for simulating a crash partway through a job."""

import contextlib
import itertools
from unittest import mock

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextlib.contextmanager
def stopped_at(owner: type, method: str, call: int = 1):
    """Inject `SimulatedCrash` before the `call`-th call to `method` and assert the block raises it."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, crash_on_nth_call), pytest.raises(
        SimulatedCrash
    ):
        yield
