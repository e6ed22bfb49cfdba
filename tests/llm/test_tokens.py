import functools
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from scoreloom.llm.token_files import SequenceFile, read_documents, write_token_files
from scoreloom.llm.tokens import CachingEncoder
from tests.llm.corpus import generate_text, table, with_edge_case_rows

INVISIBLE = " \n\t\r\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{COMBINING ACUTE ACCENT}"
FRAGMENTS = [*"aZ9.,'séΣİ東😀", *INVISIBLE, "  ", "'ll", "word", "<|endoftext|>"]


@functools.cache
def both_ways(path: str) -> tuple[CachingEncoder, Tokenizer]:
    return CachingEncoder(Path(path).read_text()), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, name, texts):
    encoder, tokenizer = both_ways(f"{tokenizer_dir}/{name}")
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.by_word
        and [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        == expected
    )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = CachingEncoder(tokenizer.to_str())
    text = "One, two.\nThree"
    assert (
        not encoder.by_word
        and encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
    )


@pytest.mark.usefixtures("many_tasks")
def test_token_files_round_trip_in_order_with_zero_copy_random_access(
    spark, tokenizer_dir, tmp_path
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    output_dir = f"{tmp_path}/tokens"
    rows = with_edge_case_rows(
        [generate_text(n, 3000 if n == 7 else n) for n in range(60)]
    )
    manifest_df = write_token_files(
        table(spark, rows[::-1]),
        output_dir,
        path,
        2,
        sequence_length=50,
        batch_sequences=4,
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    token_stream = []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    # Simulate a partial file left by an executor that was lost mid-write.
    Path(output_dir, "tokens-0-lost.arrows").write_bytes(b"\xff\xff")
    assert sorted(read_documents(spark, output_dir).collect()) == expected

    files = manifest_df.orderBy("first_token").collect()
    assert (
        len(files) > 2
        and files[2].first_sequence == files[0].n_sequences + files[1].n_sequences
    )
    for row in files:
        file, allocated_bytes = (
            SequenceFile(f"{output_dir}/{row.file}", row.batch_offsets),
            pa.total_allocated_bytes(),
        )
        sequences = [file[index] for index in reversed(range(len(file)))][::-1]
        assert (
            len(file) == row.n_sequences
            and pa.total_allocated_bytes() <= allocated_bytes
        )
        ids, mask = (
            np.array([values.to_pylist() for values in column])
            for column in zip(*sequences)
        )
        assert (
            ids.shape[1] == 50
            and ids[mask].tolist() == token_stream[row.first_token :][: row.n_tokens]
        )
        file.close()


def test_empty_input_writes_no_token_files(spark, tokenizer_dir, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), f"{tokenizer_dir}/byte_bpe_50k.json", 2
    ).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrows")
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_uncached_words_are_combined_into_few_tokenizer_calls(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    letters = map(
        chr,
        [
            *range(0x21, 0x2C),
            *range(0xC0, 0x250),
            *range(0x3AC, 0x3CF),
            *range(0x400, 0x482),
        ],
    )
    text = "".join(
        f" {letter} {letter}x's İ{letter} <|endoftext|>{letter}" for letter in letters
    )
    encoder = CachingEncoder(Path(path).read_text())
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == both_ways(path)[1].encode(text, add_special_tokens=False).ids
    )
    assert (
        tokenizer_spy.encode.call_count < 10
        and not tokenizer_spy.encode_batch_fast.called
    )
