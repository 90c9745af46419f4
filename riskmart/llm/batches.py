"""Work through large batches of texts in slices, so that tasks need little memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

SLICE_CHARS = 1_000_000


def slices(texts: Iterable[str | None], size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists that end once they hold ``size`` characters; null becomes ''."""
    held, part = 0, []
    for text in texts:
        part.append(text or "")
        held += len(part[-1])
        if held >= size:
            yield part
            held, part = 0, []
    if part:
        yield part


def count_codes(texts: Iterable[str | None],
                codes_of: Callable[[list[str]], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of all texts, sorted, and how often each occurs."""
    found = [np.unique(codes_of(part), return_counts=True) for part in slices(texts)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes, counts = map(np.concatenate, zip(*found))
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts
