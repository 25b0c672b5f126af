"""Word access to whole texts in bounded memory.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; `bytes.split` cuts at exactly these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

GAP = re.compile(rb"[\x20\x09-\x0d]")
BLOCK_BYTES = 1 << 20


def word_blocks(text: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of `text` in order, in lists from about `block_bytes` each,
    so a very long text never becomes one list."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + block_bytes) if at + block_bytes < len(text) else None
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end
