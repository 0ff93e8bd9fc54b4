"""Small media files built byte by byte for the tests."""

from __future__ import annotations

import struct

# The byte strings below are made up for the tests: headers only, enough to
# carry a size or a length, not viewable files.


def png(w, h):
    return bytes.fromhex("89504E470D0A1A0A0000000D49484452") + struct.pack(">II", w, h) + bytes.fromhex("0802000000")


def jpeg(w, h, sof=0xC0, pad=0):
    app = b""
    while True:
        chunk = min(pad, 60000)
        app += b"\xff\xe1" + struct.pack(">H", 2 + chunk) + b"\x00" * chunk
        pad -= chunk
        if pad <= 0:
            break
    frame = bytes([0xFF, sof]) + struct.pack(">HBHH", 17, 8, h, w) + b"\x03\x01\x22\x00\x02\x11\x01\x03\x11\x01"
    return b"\xff\xd8" + app + frame + b"\xff\xd9"


def gif(w, h):
    return b"GIF89a" + struct.pack("<HH", w, h) + b"\x00\x00\x00\x3b"


def wav(n, rate=8000, channels=1, bits=8):
    align = channels * bits // 8
    fmt = struct.pack("<4sIHHIIHH", b"fmt ", 16, 1, channels, rate, rate * align, align, bits)
    return b"RIFF" + struct.pack("<I", 36 + n) + b"WAVE" + fmt + b"data" + struct.pack("<I", n) + b"\x80" * n


def webp_vp8(w, h):
    payload = b"\x00\x00\x00" + b"\x9d\x01\x2a" + struct.pack("<HH", w, h)
    return b"RIFF" + struct.pack("<I", 4 + 8 + len(payload)) + b"WEBP" + b"VP8 " + struct.pack("<I", len(payload)) + payload


def webp_vp8l(w, h):
    bits = (w - 1) | ((h - 1) << 14)
    payload = b"\x2f" + bits.to_bytes(4, "little")
    return b"RIFF" + struct.pack("<I", 4 + 8 + len(payload)) + b"WEBP" + b"VP8L" + struct.pack("<I", len(payload)) + payload


def webp_vp8x(w, h):
    payload = b"\x00\x00\x00\x00" + (w - 1).to_bytes(3, "little") + (h - 1).to_bytes(3, "little")
    return b"RIFF" + struct.pack("<I", 4 + 8 + len(payload)) + b"WEBP" + b"VP8X" + struct.pack("<I", len(payload)) + payload
