import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest

from viewlens.functions.png import SIGNATURE, UnreadableImage, read_png
from viewlens.plans.pictures import dominant_colours, image_palettes


def png(pixels: np.ndarray, kinds) -> bytes:
    """An invented image as a PNG file whose lines use the given filters in turn."""
    height, width, _ = pixels.shape
    lines, above = b"", np.zeros(3 * width, np.int64)
    for y in range(height):
        line = pixels[y].ravel().astype(np.int64)
        left, corner = np.concatenate(([0] * 3, line[:-3])), np.concatenate(([0] * 3, above[:-3]))
        straight = np.abs(left + above - corner - np.stack((left, above, corner)))
        guess = [0 * line, left, above, (left + above) // 2, np.choose(straight.argmin(0), (left, above, corner))][kinds[y % len(kinds)]]
        lines += bytes([kinds[y % len(kinds)]]) + ((line - guess) % 256).astype(np.uint8).tobytes()
        above = line
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    data = zlib.compress(lines)
    return SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)) + chunk(b"IDAT", data[:9]) + chunk(b"IDAT", data[9:]) + chunk(b"IEND", b"")


def test_every_filter_and_every_cut():
    pixels = np.random.default_rng(2).integers(0, 256, (11, 7, 3), dtype=np.uint8)
    for kinds in ([0], [1], [2], [3], [4], [4, 2, 0, 3, 1]):
        assert (read_png(png(pixels, kinds)) == pixels).all()
    whole = png(pixels, [1, 4])
    for end in range(len(whole)):
        with pytest.raises(UnreadableImage):
            read_png(whole[:end])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_palettes_against_counting_pixels(spark, request, which):
    tables = request.getfixturevalue(which)
    images = {r.image_id: r.content for r in spark.read.parquet(f"{tables}/thumbnail_images.parquet").collect()}
    got = {r.image_id: r for r in image_palettes(spark, tables).collect()}
    assert got and (which == "sf001" or len(got) < len(images))
    for image_id, content in images.items():
        try:
            pixels = read_png(bytes(content or b""))
        except UnreadableImage:
            assert image_id not in got
            continue
        groups = defaultdict(list)
        for pixel in pixels.reshape(-1, 3).tolist():
            groups[tuple(v // 32 for v in pixel)].append(pixel)
        expected = [np.mean(p, axis=0) for _, p in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0]))[:3]]
        row = got[image_id]
        assert (row.height, row.width) == pixels.shape[:2]
        assert np.allclose([tuple(c) for c in row.dominant_colors], expected)
        assert dominant_colours(pixels) == dominant_colours(pixels[:, ::-1])
