"""Read gzip members of any size, recovering as much data as possible from damaged ones."""

import zlib
from bisect import bisect_right
from operator import itemgetter

from edgeframe.llm.files import ReadAheadBuffer

_READ_BYTES = 16 * 1024
# Decompressed bytes between seek points. Each stores about 40 KB of decompressor state.
_SEEK_POINT_INTERVAL_BYTES = 4 * 1024 * 1024


class GzipMember:
    """The gzip member starting at ``offset``, decompressed once for validation.

    For a valid member, ``damage`` is None and ``end`` is its end offset in the file. A large
    member, such as an archive compressed as a single stream, is not kept in memory. Reads
    decompress it again from the nearest seek point.
    """

    def __init__(self, data: bytes | ReadAheadBuffer, offset: int):
        decompressor = zlib.decompressobj(wbits=31)
        self._data = data
        self._marks = [(0, offset, decompressor.copy())]
        self._tail = bytearray()
        self.end, self.damage = offset, None
        while not decompressor.eof and (
            chunk := data[self.end : self.end + _READ_BYTES]
        ):
            if len(self._tail) >= _SEEK_POINT_INTERVAL_BYTES:
                self._marks.append((self.size(), self.end, decompressor.copy()))
                self._tail = bytearray()
            try:
                self._tail += decompressor.decompress(chunk)
            except zlib.error:
                self._tail = self._tail_before_error()
                self.damage = "corrupt gzip member"
                return
            self.end += len(chunk) - len(decompressor.unused_data)
        if not decompressor.eof:
            self.damage = "truncated gzip member"

    def content(self) -> bytes | ReadAheadBuffer:
        """Return all content that can be decompressed."""
        return bytes(self._tail) if len(self._marks) == 1 else ReadAheadBuffer(self)

    def size(self) -> int:
        return self._marks[-1][0] + len(self._tail)

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        return self._inflate(offset, offset + n_bytes)[0]

    def end_of(self, n_bytes: int) -> int:
        """Return the file offset reached after decompressing the first ``n_bytes`` of content."""
        return self._inflate(n_bytes, n_bytes)[1]

    def _inflate(self, start: int, stop: int) -> tuple[bytes, int]:
        content_offset, file_offset, saved_state = self._marks[
            bisect_right(self._marks, start, key=itemgetter(0)) - 1
        ]
        decompressor = saved_state.copy()
        content = bytearray()
        while n_remaining := stop - content_offset - len(content):
            chunk = self._data[file_offset : min(file_offset + _READ_BYTES, self.end)]
            content += decompressor.decompress(chunk, n_remaining)
            file_offset += len(chunk) - len(decompressor.unconsumed_tail)
        return bytes(content[start - content_offset :]), file_offset

    def _tail_before_error(self) -> bytearray:
        """Recover the content between the last seek point and the decompression error.

        A failed call returns no output, so binary search the failed chunk for the offending byte.
        """
        _, file_offset, saved_state = self._marks[-1]
        decompressor = saved_state.copy()
        tail = bytearray(decompressor.decompress(self._data[file_offset : self.end]))
        step = _READ_BYTES
        while step := step // 2:
            trial = decompressor.copy()
            chunk = self._data[self.end : self.end + step]
            try:
                tail += trial.decompress(chunk)
            except zlib.error:
                continue
            decompressor, self.end = trial, self.end + len(chunk)
        return tail
