"""Byte-aligned variable-length encoding of 32-bit integers, with separate control and data streams.

The format follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four little-endian data bytes.
Each control byte stores `length - 1` for four values, two bits per value, starting from the least significant bits.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables by control byte: the length, offset and bit mask of each of the four values, and their total length.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_OFFSETS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_GROUP_BYTES = _LENGTHS.sum(axis=1)
# Lookup table by control byte: which of the group's 16 bytes are written to the data stream.
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes."""
    padding = -len(values) % 4
    groups = np.concatenate([values.astype("<u4"), np.zeros(padding, "<u4")]).reshape(
        -1, 4
    )
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[:, lane] << shift for lane, shift in enumerate(_SHIFTS))
    data = (
        groups.view(np.uint8)
        .ravel()
        .compress(_STORED_BYTE_MASK.take(control, axis=0).ravel())
    )
    return control.tobytes(), data[: len(data) - padding].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` values. Raises ValueError if the control and data streams are inconsistent."""
    codes = np.frombuffer(control, np.uint8)
    padding = -count % 4
    sizes = _GROUP_BYTES.take(codes)
    if 4 * len(codes) != count + padding or sizes.sum() != len(data) + padding:
        raise ValueError("the control bytes do not describe the data bytes")
    unaligned_view = np.ndarray(len(data) + 4, "<u4", data + bytes(7), strides=(1,))
    starts = _OFFSETS.take(codes, axis=0).ravel() + np.repeat(
        np.cumsum(sizes) - sizes, 4
    )
    return (unaligned_view.take(starts) & _MASKS.take(codes, axis=0).ravel())[:count]
