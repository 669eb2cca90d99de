"""Round-trip tests for token files, covering full reads and random access."""

import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm.direct_codes import (
    DirectAccessCodes,
    optimal_chunk_widths,
    encode_codes,
)
from martwright.llm.queries import tokenizer_file
from martwright.llm.token_files import read_token_files, tokens_at, write_token_files
from tests.llm.corpus import documents, random_words
from tests.support import frame, rows


@pytest.mark.parametrize("widths", [None, [32], [8, 8, 8, 8], [1] * 32])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
def test_codes_support_random_access(widths, count):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    codes = DirectAccessCodes(np.frombuffer(encode_codes(values, widths), np.uint8))
    indices = rng.permutation(count)
    assert codes.at(indices).tolist() == values[indices].tolist()
    assert codes.between(count // 3, count).tolist() == values[count // 3 :].tolist()
    with pytest.raises(IndexError):
        codes.at([count])


def test_chunk_widths_adapt_to_value_distribution():
    values = np.array([9] * 9900 + [50_000] * 100)
    assert optimal_chunk_widths(values) == [4, 12]
    assert len(encode_codes(values)) < 5.4 * len(values) / 8
    with pytest.raises(ValueError, match="cannot hold"):
        encode_codes(values, [4, 4])


def test_stores_documents_in_id_order_and_supports_lookup_by_position(spark, tmp_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    output_dir = tmp_path / "token files"
    texts = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "a <|endoftext|>  é\n" * 30_000),
    ]
    texts += [(doc_id, " ".join(random_words(rng, 30))) for doc_id in range(3, 200)]
    write_token_files(
        documents(spark, texts[::-1]),
        str(output_dir),
        tokenizer_file(),
        end_id=2,
        segment_tokens=500,
    )
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "tokens" / "000000-lost.dac").write_bytes(b"TOKENDAC")

    encoded = [[*tokenizer.encode(text or "").ids, 2] for _, text in texts]
    expected = list(
        zip(
            accumulate(map(len, encoded), initial=0),
            (doc_id for doc_id, _ in texts),
            encoded,
        )
    )
    assert (
        rows(read_token_files(spark, str(output_dir)), "start", "doc_id", "token_ids")
        == expected
    )
    stream = sum(encoded, [])
    valid_positions = sorted(
        {0, len(stream) - 1, *rng.sample(range(len(stream)), 2000)}
    )
    positions_df = frame(
        spark,
        "position long",
        [(pos,) for pos in (*valid_positions, None, -1, len(stream))],
    )
    assert rows(tokens_at(positions_df, str(output_dir))) == [
        (pos, stream[pos]) for pos in valid_positions
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(output_dir), tokenizer_file(), end_id=2
        )
