"""Words of UTF-8 texts, cut from raw bytes inside Arrow functions.

Bytes are translated and split by C code at a few tens of nanoseconds a word,
and ASCII rules hold exactly: bytes of non-ASCII letters are never touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Everything in ASCII but digits and letters separates words.
_WORD_BYTES = bytes(
    b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in _LOWER
)


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch; a null is an empty text."""
    values = batch.column(column).cast(pa.binary())
    for start in range(0, len(values), 256):
        for raw in values.slice(start, 256).to_pylist():
            yield raw or b""


def spaced_words(raw: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return raw.translate(_LOWER).split()


def plain_words(raw: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters and non-ASCII characters, A-Z in lower case."""
    return raw.translate(_WORD_BYTES).split()
