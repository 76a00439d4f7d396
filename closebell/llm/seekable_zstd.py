"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table lists frame sizes to allow random access.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<II"
FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Appends frames to a stream, each with its own checksum."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def add_seek_table(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(TABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )


class FrameReader:
    """Reads individual frames from a file finalized by ``FrameWriter``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.size() - struct.calcsize(FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(struct.calcsize(FOOTER_FORMAT), footer_start)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        table_size = num_frames * struct.calcsize(ENTRY_FORMAT)
        seek_table = file.read_at(table_size, footer_start - table_size)
        self._starts = list(
            accumulate(
                (size for size, _ in struct.iter_unpack(ENTRY_FORMAT, seek_table)),
                initial=0,
            )
        )

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
