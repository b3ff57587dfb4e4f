import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gridgauge.errors import OutputError, SourceError
from gridgauge.llm import tokenizing, varbyte
from gridgauge.llm.token_files import decode_file, read_token_files, write_token_files
from gridgauge.llm.tokenizing import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, generate_text


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**17) | st.integers(0, 2**32 - 1))
)
@settings(deadline=None)
def test_varbyte_round_trip(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_varbyte_stores_lengths_in_separate_control_stream():
    control, data = varbyte.encode(np.array([255, 256, 65536, 2**24, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7])


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_fragment_encoding_matches_full_text_encoding(
    spark, request, monkeypatch, name
):
    path = request.getfixturevalue(name)
    rng = np.random.default_rng(0)
    parts = [*"aZs't,.1é漢Σ  \n\t\r\x1f\x85\xa0́ 　😀", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, size % 40)) for size in range(4000)]
    vocabulary = Vocabulary.load(spark, path)
    tokenizer = Tokenizer.from_file(path)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_FRAGMENTS", 2000)
    batches = vocabulary.encode(pa.table({"text": texts}).to_batches(500), end_id=9)
    actual = [row for _, ids in batches for row in ids.to_lists().to_pylist()]
    assert vocabulary.takes_fragments
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [9] for text in texts
    ]


def test_prefix_space_tokenizer_disables_fragment_encoding(
    spark, byte_tokenizer, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert not Vocabulary.load(spark, str(tmp_path / "prefixed.json")).takes_fragments


def test_token_files_contain_all_documents_in_id_order(
    spark, documents, byte_tokenizer, tmp_path, like_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 30 * n) for n in range(40))]
    rows = [((7 * index) % 101 - 50, text) for index, text in enumerate(texts)]
    rows += [
        (None, "no id"),
        (3000, "twice"),
        (3000, "twice"),
        (3000, "other"),
        (2**62, "far"),
    ]
    output_dir = tmp_path / "token files"
    total_tokens = write_token_files(
        documents(rows), str(output_dir), byte_tokenizer, 2, tokens_per_file=5000
    )

    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    assert sorted_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ) == (
        sorted_rows(
            (doc_id, tokenizer.encode(text or "").ids + [2]) for doc_id, text in rows
        )
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored] + [total_tokens] == [
        0,
        *np.cumsum([r.n_tokens for r in stored]),
    ]

    files = sorted(output_dir.glob("*.tokens"))
    blocks = [block for file in files for block in decode_file(file.read_bytes())]
    assert len(files) > 10
    assert [start for b in blocks for start in b["start"].to_pylist()] == [
        r.start for r in stored
    ]


def test_frequent_tokens_use_one_byte_and_corruption_is_detected(
    documents, byte_tokenizer, tmp_path
):
    text = " information technology" * 5000
    total_tokens = write_token_files(
        documents([text]), str(tmp_path / "out"), byte_tokenizer, 2
    )
    [content] = [file.read_bytes() for file in (tmp_path / "out").glob("*.tokens")]
    assert len(content) < 1.3 * total_tokens
    for corrupted in (content[:-1], content[:-1] + b"\xff", b"something else"):
        with pytest.raises(ValueError):
            list(decode_file(corrupted))


def test_handles_empty_input_and_rejects_invalid_directories(
    spark, documents, byte_tokenizer, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert write_token_files(documents([]), output_dir, byte_tokenizer, 2) == 0
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(OutputError):
        write_token_files(documents(["text"]), output_dir, byte_tokenizer, 2)
    with pytest.raises(SourceError):
        read_token_files(spark, str(tmp_path))
