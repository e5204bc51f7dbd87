"""Reference decoders for PNG and BMP files with up to eight bits per sample."""

import struct
import zlib

import numpy as np

# The passes of an interlaced PNG: first column, first row, column step and row step.
_ADAM7 = [
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
]


def _unpack_samples(line, bit_depth, count):
    bits = np.unpackbits(np.frombuffer(bytes(line), np.uint8))[: bit_depth * count]
    return bits.reshape(count, bit_depth) @ (1 << np.arange(bit_depth))[::-1]


def _unfilter_scanline(filter_type, line, prior, stride):
    decoded = []
    for i, byte in enumerate(line):
        left, up_left = (
            (decoded[i - stride], prior[i - stride]) if i >= stride else (0, 0)
        )
        paeth = min(
            (left, prior[i], up_left), key=lambda x: abs(left + prior[i] - up_left - x)
        )
        decoded.append(
            (byte + (0, left, prior[i], (left + prior[i]) // 2, paeth)[filter_type])
            % 256
        )
    return decoded


def _decode_png(data):
    chunks, offset = {}, 8
    while b"IEND" not in chunks:
        end = offset + 8 + int.from_bytes(data[offset : offset + 4])
        if data[end : end + 4] != zlib.crc32(data[offset + 4 : end]).to_bytes(4):
            return None
        chunk_type = data[offset + 4 : offset + 8]
        chunks[chunk_type], offset = (
            chunks.get(chunk_type, b"") + data[offset + 8 : end],
            end + 4,
        )
    width, height, bits, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    raw = zlib.decompress(chunks[b"IDAT"])
    image = np.zeros((height, width, channels), int)
    for column, row, column_step, row_step in _ADAM7 if interlaced else [(0, 0, 1, 1)]:
        view = image[row::row_step, column::column_step]
        line = [0] * -(-view.shape[1] * channels * bits // 8)
        for pixels in view if line else []:
            line = _unfilter_scanline(
                raw[0], raw[1 : len(line) + 1], line, max(1, channels * bits // 8)
            )
            pixels[:] = _unpack_samples(line, bits, pixels.size).reshape(-1, channels)
            raw = raw[len(line) + 1 :]
    if colour_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[image[:, :, 0]]
    return image[:, :, : 3 if colour_type & 2 else 1] * 255 // (2**bits - 1)


def _decode_bmp(data):
    if len(data) < 54 or int.from_bytes(data[2:6], "little") != len(data):
        return None
    pixel_offset, _, width, height, _, bits = struct.unpack("<IIiiHH", data[10:30])
    row_bytes = -(-width * bits // 32) * 4
    lines = [
        data[pixel_offset + row_bytes * row :][:row_bytes] for row in range(abs(height))
    ]
    if bits <= 8:
        palette = np.frombuffer(data[54:pixel_offset], np.uint8).reshape(-1, 4)
        image = palette[
            np.array([_unpack_samples(line, bits, width) for line in lines])
        ]
    else:
        image = np.array([list(line[: width * bits // 8]) for line in lines])
        image = image.reshape(len(lines), width, -1)
    return image[:: -1 if height > 0 else 1, :, 2::-1]


def decode(data):
    """Return ``(height, width, channels, pixels)`` for a complete PNG or BMP file, else None."""
    image = {b"\x89P": _decode_png, b"BM": _decode_bmp}.get(data[:2], lambda _: None)(
        data
    )
    return None if image is None else (*image.shape, image.ravel().tolist())
