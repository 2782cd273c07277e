"""SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash

SEED = 42
#: Shingles whose bits are added up at once, so that a text of any length takes bounded memory.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a whole text as a signed integer.

    Words are runs of anything but ASCII white space with A-Z lower-cased.
    A bit is set when over half of the shingle hashes (XXH64, repeats
    counted) have it.  A text with fewer words than a shingle is one
    shingle; a text with none (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[shingle_words:])]
    h = np.array(hashes, dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(h), CHUNK):
        part = h[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<i8")[0])
