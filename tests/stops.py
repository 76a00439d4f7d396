"""Fault injection helpers that simulate a job crash at a chosen function call."""

import itertools
from contextlib import AbstractContextManager
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_call(
    target: object, attribute: str, call: int = 1
) -> AbstractContextManager:
    """Patch ``attribute`` on ``target`` so its ``call``-th call raises ``SimulatedCrash`` instead of running."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, wrapper)


def crash_after_call(
    target: object, attribute: str, call: int = 1
) -> AbstractContextManager:
    """Like ``crash_before_call``, but raise after the call completes."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise SimulatedCrash
        return result

    return mock.patch.object(target, attribute, wrapper)
