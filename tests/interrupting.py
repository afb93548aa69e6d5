"""Fault injection helpers that simulate a job crashing at a chosen step."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cardlens.sources import files
from cardlens.sources.warehouse import Table


@contextmanager
def stopped_before(method: str, table: str) -> Iterator[None]:
    """Interrupt the enclosed job just before it calls ``method`` on ``table``. Fail if that call is never reached."""
    original_method = getattr(Table, method)

    def patched_method(self, *args):
        if table in (self.name, self.name.partition(".")[2]):
            raise InterruptedError
        return original_method(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, method, patched_method)
        yield


@contextmanager
def stopped_before_writing(pattern: str) -> Iterator[None]:
    """Interrupt the enclosed job just before it writes a text file whose path matches the regex ``pattern``."""
    original_write_text = files.write_text

    def patched_write_text(spark, path, text):
        if re.search(pattern, path):
            raise InterruptedError
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", patched_write_text)
        yield
