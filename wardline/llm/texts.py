"""Helpers for whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: Characters that are worked on at a time; a longer text is worked on alone.
SLICE_CHARS = 500_000


def slices(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of SLICE_CHARS together, so that memory is bounded by the longest text."""
    some, chars = [], 0
    for text in texts:
        if some and chars + len(text) > SLICE_CHARS:
            yield some
            some, chars = [], 0
        some.append(text)
        chars += len(text)
    if some:
        yield some
