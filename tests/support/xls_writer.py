"""Minimal legacy XLS writer for testing the reader against complete files."""

import re
import struct

from gridgauge.sources import xls

END_OF_CHAIN = 0xFFFFFFFE
FREE = 0xFFFFFFFF
TABLE_SECTOR = 0xFFFFFFFD
MAX_RECORD_BYTES = 8224


def make_xls_file(sheets: dict[str, list[tuple[int, int, str]]]) -> bytes:
    """Build a BIFF8 workbook.

    Positive integers of up to eight digits are stored as numbers, and all other values as
    shared strings.
    """
    shared_strings, substreams = {}, []
    for cells in sheets.values():
        records = []
        for row, column, text in cells:
            cell_header = struct.pack("<HH2x", row, column)
            if re.fullmatch("[1-9][0-9]{0,7}", text):
                records.append(
                    _encode_record(
                        xls.RK, cell_header + struct.pack("<i", int(text) << 2 | 2)
                    )
                )
            else:
                index = shared_strings.setdefault(text, len(shared_strings))
                records.append(
                    _encode_record(
                        xls.LABEL_SST, cell_header + struct.pack("<I", index)
                    )
                )
        substreams.append(_encode_substream(0x10, records))

    def encode_globals(offset: int) -> bytes:
        sheet_records = []
        for name, substream in zip(sheets, substreams):
            sheet_records.append(
                _encode_record(
                    xls.BOUND_SHEET,
                    struct.pack("<I2x", offset) + _encode_string(name, "B"),
                )
            )
            offset += len(substream)
        return _encode_substream(
            0x05, [*sheet_records, *_encode_string_table(list(shared_strings))]
        )

    return _encode_compound_file(
        encode_globals(len(encode_globals(0))) + b"".join(substreams)
    )


def _encode_record(record_type: int, payload: bytes) -> bytes:
    return struct.pack("<HH", record_type, len(payload)) + payload


def _encode_substream(substream_type: int, records: list[bytes]) -> bytes:
    bof_record = _encode_record(0x0809, struct.pack("<HH12x", 0x0600, substream_type))
    return b"".join([bof_record, *records, _encode_record(xls.EOF, b"")])


def _encode_string(text: str, length_format: str) -> bytes:
    encoded = text.encode("utf-16-le")
    return struct.pack(f"<{length_format}B", len(encoded) // 2, 1) + encoded


def _encode_string_table(strings: list[str]) -> list[bytes]:
    chunks = [struct.pack("<II", len(strings), len(strings))]
    for encoded in (_encode_string(text, "H") for text in strings):
        if len(chunks[-1]) + len(encoded) > MAX_RECORD_BYTES:
            chunks.append(b"")
        chunks[-1] += encoded
    return [
        _encode_record(xls.CONTINUE if index else xls.SST, chunk)
        for index, chunk in enumerate(chunks)
    ]


def _encode_compound_file(stream: bytes) -> bytes:
    """Wrap the stream in an OLE2 compound file with 512-byte sectors.

    The sectors hold the stream (padded to at least 4096 bytes), the directory and the file
    allocation table (FAT).
    """
    stream_sectors = max(8, -(-len(stream) // 512))
    fat_sectors = -(-(stream_sectors + 1) // 127)
    fat = [
        *range(1, stream_sectors),
        END_OF_CHAIN,
        END_OF_CHAIN,
        *[TABLE_SECTOR] * fat_sectors,
    ]

    def encode_sector_ids(sector_ids: list[int], count: int) -> bytes:
        return struct.pack(
            f"<{count}I", *sector_ids, *[FREE] * (count - len(sector_ids))
        )

    def encode_directory_entry(
        name: str, entry_type: int, child_id: int, start_sector: int, size: int
    ) -> bytes:
        encoded_name = f"{name}\0".encode("utf-16-le")
        fields = (
            encoded_name,
            len(encoded_name),
            entry_type,
            1,
            FREE,
            FREE,
            child_id,
            start_sector,
            size,
        )
        return struct.pack("<64sHBBIII36xIQ", *fields)

    header = struct.pack(
        "<8s16x5H10x8I",
        *(xls.SIGNATURE, 0x3E, 3, 0xFFFE, 9, 6),
        *(fat_sectors, stream_sectors, 0, 4096, END_OF_CHAIN, 0, END_OF_CHAIN, 0),
    )
    directory = encode_directory_entry("Root Entry", 5, 1, END_OF_CHAIN, 0)
    directory += encode_directory_entry("Workbook", 2, FREE, 0, stream_sectors * 512)
    return b"".join(
        [
            header
            + encode_sector_ids(
                list(range(stream_sectors + 1, stream_sectors + 1 + fat_sectors)), 109
            ),
            stream.ljust(stream_sectors * 512, b"\0"),
            directory.ljust(512, b"\0"),
            encode_sector_ids(fat, 128 * fat_sectors),
        ]
    )
