"""Cut a batch of texts into slices of bounded size, so that a task's working arrays stay small."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

SLICE_CHARS = 2_000_000
# ASCII letters and all non-ASCII bytes belong to words.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def text_slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``limit`` characters; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encoded(text: str) -> bytes:
    """UTF-8 bytes; an unpaired surrogate, which UTF-8 cannot hold, becomes a question mark."""
    return text.encode("utf-8", "replace")


def words_of(text: str) -> list[bytes]:
    """Lower-case words as UTF-8 bytes; digits, ASCII punctuation and white space separate them."""
    return encoded(text.lower()).translate(LETTERS).split()
