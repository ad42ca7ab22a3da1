"""Reading the pixels of small PNG files."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"


class UnreadableImage(ValueError):
    """The bytes are not a complete PNG file of a kind that can be read here."""


def _chunks(data: bytes) -> dict[bytes, bytes]:
    """Chunk contents by type, those of one type joined; every chunk's checksum has to fit."""
    if not data.startswith(SIGNATURE):
        raise UnreadableImage("not a PNG file")
    found: dict[bytes, bytes] = {}
    at = len(SIGNATURE)
    while b"IEND" not in found:
        if at + 12 > len(data):
            raise UnreadableImage("cut off")
        size, kind = struct.unpack_from(">I4s", data, at)
        body = data[at + 8 : at + 8 + size]
        if data[at + 8 + size : at + 12 + size] != struct.pack(">I", zlib.crc32(kind + body)):
            raise UnreadableImage("cut off or damaged")
        found[kind] = found.get(kind, b"") + body
        at += size + 12
    return found


def _restore(kind: int, line: np.ndarray, above: np.ndarray) -> np.ndarray:
    """A line's bytes from their differences to neighbours; a pixel has three."""
    if kind == 0:
        return line
    if kind == 1:
        return np.cumsum(line.reshape(-1, 3), axis=0, dtype=np.uint8).ravel()
    if kind == 2:
        return line + above
    out, up = [0, 0, 0, *line.tolist()], [0, 0, 0, *above.tolist()]
    for i in range(3, len(out)):
        left, over, corner = out[i - 3], up[i], up[i - 3]
        if kind == 3:
            guess = (left + over) // 2
        elif kind == 4:
            straight = left + over - corner
            guess = min((left, over, corner), key=lambda value: abs(straight - value))
        else:
            raise UnreadableImage(f"unknown line filter {kind}")
        out[i] = (out[i] + guess) & 0xFF
    return np.array(out[3:], np.uint8)


def read_png(data: bytes) -> np.ndarray:
    """Height x width x 3 values from 0 to 255 of an 8-bit RGB file that is not interlaced."""
    chunks = _chunks(data)
    try:
        width, height, depth, colours, _, _, interlaced = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
        raw = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
    except (KeyError, struct.error, zlib.error) as error:
        raise UnreadableImage("damaged") from error
    if (depth, colours, interlaced) != (8, 2, 0):
        raise UnreadableImage("not plain 8-bit RGB")
    if len(raw) != height * (1 + 3 * width) or not len(raw):
        raise UnreadableImage("damaged")
    lines = raw.reshape(height, 1 + 3 * width)
    pixels = np.zeros((height + 1, 3 * width), np.uint8)
    for y in range(height):
        pixels[y + 1] = _restore(int(lines[y, 0]), lines[y, 1:], pixels[y])
    return pixels[1:].reshape(height, width, 3)
