"""Encode and decode blocks of token ids as compressed bit or byte planes.

Token ids are small and skewed, so their high bits have much lower entropy than their low bits. Grouping bits by
position lets zstandard compress each plane with its own statistics, and all-zero high planes are omitted.

Chunk layout (little-endian)::

    "TPL1"  bits per plane (u8: 1 or 8)  plane count (u8)  id count (u32)  CRC-32 of the ids as u32 (u32)
    compressed size of each plane (u32 each)
    one zstandard frame per plane, least significant first
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"TPL1"
PLANE_BITS = {"bit": 1, "byte": 8}
_HEADER_FORMAT = "<4sBBII"


class CorruptChunkError(ValueError):
    """Raised when a chunk is malformed or fails checksum validation."""


def pack_chunk(ids: np.ndarray, plane_bits: int, compression_level: int) -> bytes:
    """Serialize a non-empty block of token ids as a compressed chunk."""
    ids = np.ascontiguousarray(ids, "<u4")
    byte_planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T)
    compressor = zstandard.ZstdCompressor(compression_level)
    frames = []
    for bit in range(0, int(ids.max()).bit_length(), plane_bits):
        byte_plane = byte_planes[bit // 8]
        frames.append(
            compressor.compress(
                byte_plane
                if plane_bits == 8
                else np.packbits(byte_plane & (1 << bit % 8))
            )
        )
    header = struct.pack(
        _HEADER_FORMAT, MAGIC, plane_bits, len(frames), len(ids), zlib.crc32(ids)
    )
    return b"".join(
        [header, struct.pack(f"<{len(frames)}I", *map(len, frames)), *frames]
    )


def read_chunk(stream: BinaryIO) -> np.ndarray:
    """Read the token ids of the chunk at the current position and advance the stream to the next chunk."""
    try:
        magic, plane_bits, num_planes, num_ids, checksum = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        if (
            magic != MAGIC
            or plane_bits not in PLANE_BITS.values()
            or num_planes * plane_bits > 32
        ):
            raise ValueError("not a chunk header")
        byte_planes = np.zeros((4, num_ids), np.uint8)
        decompressor = zstandard.ZstdDecompressor()
        for plane_idx, frame_size in enumerate(
            struct.unpack(f"<{num_planes}I", stream.read(4 * num_planes))
        ):
            plane = np.frombuffer(
                decompressor.decompress(stream.read(frame_size)), np.uint8
            )
            if plane_bits == 8:
                byte_planes[plane_idx] = plane
            else:
                byte_planes[plane_idx // 8] |= np.unpackbits(plane, count=num_ids) << (
                    plane_idx % 8
                )
    except (struct.error, zstandard.ZstdError, ValueError) as error:
        raise CorruptChunkError(str(error)) from error
    ids = np.stack(list(byte_planes), axis=1).view("<u4").ravel()
    if zlib.crc32(ids) != checksum:
        raise CorruptChunkError("the ids do not match their checksum")
    return ids
