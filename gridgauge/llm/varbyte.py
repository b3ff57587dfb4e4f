"""Stream VByte encoding of unsigned 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. Lengths are stored separately, in control
bytes of four two-bit fields (least significant first), so decoding is a branchless table lookup.
"""

import numpy as np

_FIELD_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS_BY_CONTROL = (
    (np.arange(256, dtype=np.uint8)[:, None] >> _FIELD_SHIFTS) & 3
) + 1
_MASK_BY_LENGTH = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], "<u4")


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers as (control bytes, data bytes)."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = (
        (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    fields = np.pad(extra_bytes, (0, -len(extra_bytes) % 4))
    control = fields[0::4] | fields[1::4] << 2 | fields[2::4] << 4 | fields[3::4] << 6
    byte_mask = _MASK_BY_LENGTH[extra_bytes + 1].view(np.uint8) != 0
    return control.tobytes(), values.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the control and data bytes produced by ``encode``."""
    lengths = _LENGTHS_BY_CONTROL.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()[:count]
    if len(lengths) != count or lengths.sum() != len(data):
        raise ValueError("The control bytes do not describe the data bytes.")
    uint32_view = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
    return (
        uint32_view.take(np.cumsum(lengths, dtype=np.int64) - lengths)
        & _MASK_BY_LENGTH[lengths]
    )
