"""Read cell text from an Excel 97-2003 ``.xls`` workbook (see [MS-CFB] and [MS-XLS])."""

import struct
from collections.abc import Iterator, Sequence

SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
_MAX_REGULAR_SECTOR = 0xFFFFFFFA
_MINI_SECTOR_BYTES = 64

# BIFF record types, named as in the specification.
FORMULA = 0x0006
EOF = 0x000A
FILE_PASS = 0x002F
CONTINUE = 0x003C
BOUND_SHEET = 0x0085
MUL_RK = 0x00BD
SST = 0x00FC
LABEL_SST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
STRING, RK = 0x0207, 0x027E


def read_sheets(content: bytes) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Return each sheet's name and ``(row, column, text)`` cells, in tab order."""
    stream = _read_workbook_stream(content)
    sheet_offsets, shared_strings = [], []
    for record_type, fragments in _read_records(stream, 0):
        if record_type == FILE_PASS:
            raise ValueError("the workbook is encrypted")
        if record_type == BOUND_SHEET:
            offset, name_length = _read_struct(fragments, "<IxxB")
            sheet_offsets.append((_read_string(fragments, name_length), offset))
        elif record_type == SST:
            (count,) = _read_struct(fragments, "<4xI")
            shared_strings = [
                _read_string(fragments, *_read_struct(fragments, "<H"))
                for _ in range(count)
            ]
    return [
        (name, list(_iter_cells(stream, offset, shared_strings)))
        for name, offset in sheet_offsets
    ]


def _read_workbook_stream(content: bytes) -> bytes:
    """Extract the ``Workbook`` stream by following the compound file's sector chains."""
    if not content.startswith(SIGNATURE):
        raise ValueError("not a compound file")
    sector_shift, dir_sector, mini_cutoff, mini_fat_sector, difat_sector = (
        struct.unpack_from("<H16xI4xII4xI", content, 30)
    )
    sectors = _split_bytes(content, 1 << sector_shift)[1:]
    fat_sectors = _unpack_uint32s(content[76:512])
    while difat_sector <= _MAX_REGULAR_SECTOR and len(fat_sectors) < len(content):
        *difat_entries, difat_sector = _unpack_uint32s(sectors[difat_sector])
        fat_sectors += difat_entries
    fat = _unpack_uint32s(
        b"".join(sectors[n] for n in fat_sectors if n <= _MAX_REGULAR_SECTOR)
    )

    dir_entries = _split_bytes(_read_sector_chain(sectors, fat, dir_sector), 128)
    stream_name = "Workbook\0".encode("utf-16-le")
    workbook_entry = [entry for entry in dir_entries if entry.startswith(stream_name)][
        0
    ]
    start_sector, size = struct.unpack_from("<II", workbook_entry, 116)
    if size >= mini_cutoff:
        return _read_sector_chain(sectors, fat, start_sector)[:size]
    mini_stream = _read_sector_chain(
        sectors, fat, *struct.unpack_from("<I", dir_entries[0], 116)
    )
    mini_sectors = _split_bytes(mini_stream, _MINI_SECTOR_BYTES)
    return _read_sector_chain(
        mini_sectors,
        _unpack_uint32s(_read_sector_chain(sectors, fat, mini_fat_sector)),
        start_sector,
    )[:size]


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _unpack_uint32s(data: bytes) -> list[int]:
    return [number for (number,) in struct.iter_unpack("<I", data)]


def _read_sector_chain(
    sectors: Sequence[bytes], fat: Sequence[int], sector: int
) -> bytes:
    chunks = []
    while sector <= _MAX_REGULAR_SECTOR:
        if len(chunks) == len(sectors):
            raise ValueError("a chain of sectors loops")
        chunks.append(sectors[sector])
        sector = fat[sector]
    return b"".join(chunks)


def _read_records(stream: bytes, offset: int) -> list[tuple[int, list[bytearray]]]:
    """Read records through the next EOF record, grouping each with its CONTINUE fragments."""
    records = []
    while not records or records[-1][0] != EOF:
        record_type, size = struct.unpack_from("<HH", stream, offset)
        if record_type != CONTINUE:
            records.append((record_type, []))
        records[-1][1].append(bytearray(stream[offset + 4 : offset + 4 + size]))
        offset += 4 + size
    return records


def _iter_cells(
    stream: bytes, sheet_offset: int, shared_strings: list[str]
) -> Iterator[tuple[int, int, str]]:
    row = column = 0
    for record_type, fragments in _read_records(stream, sheet_offset):
        if record_type in (LABEL_SST, LABEL, NUMBER, FORMULA, RK, MUL_RK):
            row, column = _read_struct(fragments, "<HH2x")
        if record_type == LABEL_SST:
            yield row, column, shared_strings[_read_struct(fragments, "<I")[0]]
        elif record_type in (LABEL, STRING):
            yield row, column, _read_string(fragments, *_read_struct(fragments, "<H"))
        elif record_type == NUMBER or (
            record_type == FORMULA and fragments[0][6:8] != b"\xff\xff"
        ):
            yield row, column, _format_number(*_read_struct(fragments, "<d"))
        elif record_type in (RK, MUL_RK):
            for index, offset in enumerate(range(0, len(fragments[0]) - 3, 6)):
                yield row, column + index, _decode_rk(
                    *struct.unpack_from("<i", fragments[0], offset)
                )


def _read_struct(fragments: list[bytearray], fmt: str) -> tuple:
    """Consume and unpack the next bytes of a record."""
    size = struct.calcsize(fmt)
    while len(fragments[0]) < size:
        fragments[0] += fragments.pop(1)
    values = struct.unpack_from(fmt, fragments[0])
    del fragments[0][:size]
    return values


def _read_string(fragments: list[bytearray], length: int) -> str:
    """Consume and decode a string. Each fragment has its own flag for 1- or 2-byte characters."""
    (flags,) = _read_struct(fragments, "<B")
    formatting_size = 4 * _read_struct(fragments, "<H")[0] if flags & 8 else 0
    phonetic_size = _read_struct(fragments, "<I")[0] if flags & 4 else 0
    code_units = []
    while True:
        count = min(
            length - len(code_units), len(fragments[0]) // (2 if flags & 1 else 1)
        )
        code_units += _read_struct(fragments, f"<{count}{'H' if flags & 1 else 'B'}")
        if len(code_units) == length:
            break
        (flags,) = _read_struct(fragments, "<B")
    _read_struct(fragments, f"{formatting_size + phonetic_size}x")
    return struct.pack(f"<{length}H", *code_units).decode("utf-16-le", "replace")


def _decode_rk(bits: int) -> str:
    """Decode an RK number: a 30-bit integer or truncated double, optionally divided by 100."""
    number = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<4xi", bits & ~3))[0]
    )
    return _format_number(number / 100 if bits & 1 else float(number))


def _format_number(number: float) -> str:
    return str(int(number)) if number.is_integer() else repr(number)
