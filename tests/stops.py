"""Fault injection for interrupting a job while it publishes output."""

from contextlib import contextmanager

import pytest

from rollcall.sources.files import FileSystem


@contextmanager
def stopped_after(n_moves):
    """Allow ``n_moves`` directory moves, fail the next, and assert the block is interrupted."""
    original_move = FileSystem.move
    allowed_moves = iter(range(n_moves))

    def move_or_raise(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", move_or_raise)
        yield
