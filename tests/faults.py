"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Make a function or method raise on its ``call``-th call, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
