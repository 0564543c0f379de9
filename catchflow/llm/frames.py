"""Texts as independent Zstandard frames that can be sought by code point.

Every frame can be decompressed alone, and the running count of code points
tells which frame holds a place. A cut through a text therefore opens only the
frames that it goes through; all others move on as they are. The frames of a
text, one after the other, are also an ordinary Zstandard stream.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import zstandard

#: UTF-8 bytes of a frame, at most.
FRAME_BYTES = 1 << 20


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


@dataclass
class FramedText:
    """``ends[n]`` counts the code points up to the end of ``frames[n]``."""

    frames: list[bytes] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    _open: tuple[int, str] = (-1, "")

    @classmethod
    def of(cls, text: bytes | memoryview, frame_bytes: int = FRAME_BYTES) -> FramedText:
        """From UTF-8. Frames end between characters."""
        out, start = cls(), 0
        while start < len(text):
            stop = min(start + max(frame_bytes, 4), len(text))
            while stop < len(text) and text[stop] & 0xC0 == 0x80:
                stop -= 1
            out._append(bytes(text[start:stop]).decode())
            start = stop
        return out

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def __add__(self, other: FramedText) -> FramedText:
        return FramedText(self.frames + other.frames, self.ends + [len(self) + end for end in other.ends])

    def _append(self, text: str) -> None:
        self.ends.append(len(self) + len(text))
        self.frames.append(_codec()[0].compress(text.encode()))

    def _text(self, n: int) -> str:
        if self._open[0] != n:
            self._open = n, _codec()[1].decompress(self.frames[n]).decode()
        return self._open[1]

    def cut(self, start: int, stop: int) -> FramedText:
        """The text from ``start`` to ``stop``; whole frames are not opened."""
        out = FramedText()
        for n in range(bisect_right(self.ends, start), len(self.frames)):
            before = self.ends[n - 1] if n else 0
            if before >= stop:
                break
            if start <= before and self.ends[n] <= stop:
                out.ends.append(len(out) + self.ends[n] - before)
                out.frames.append(self.frames[n])
            else:
                out._append(self._text(n)[max(start - before, 0) : stop - before])
        return out

    def find(self, mark: str, start: int = 0) -> int:
        """The place of the first ``mark`` from ``start`` on, or -1."""
        carried = ""
        for n in range(bisect_right(self.ends, start), len(self.frames)):
            before = self.ends[n - 1] if n else 0
            text = carried + self._text(n)[max(start - before, 0) :]
            at = text.find(mark)
            if at >= 0:
                return self.ends[n] - len(text) + at
            carried = text[len(text) - len(mark) + 1 :] if len(text) >= len(mark) else text
        return -1

    def chunks(self) -> Iterator[bytes]:
        """The text's UTF-8 bytes, a frame at a time."""
        return map(_codec()[1].decompress, self.frames)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for chunk in self.chunks():
            digest.update(chunk)
        return digest.hexdigest()
