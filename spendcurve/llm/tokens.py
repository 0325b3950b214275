"""Token ids from a pretrained tokenizer, for packing by tokens instead of words."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from spendcurve.llm.sampling import sanitize_text
from spendcurve.llm.words import text_slices

BLOCK_BYTES = 1 << 20


def token_ids(tokenizer_file: str, column: str = "text") -> Column:
    """Encode a text column as token ids using a ``tokenizers`` JSON file, without truncation.

    Null or empty text gives an empty array. The file's contents are sent to executors in the UDF
    closure. Special tokens that appear literally in a text are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_block(texts: pa.Array) -> pa.Array:
            encoded = tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encoded], pa.list_(pa.int32())
            )

        for texts in batches:
            blocks = text_slices(texts, BLOCK_BYTES)
            yield pa.concat_arrays([encode_block(texts[block]) for block in blocks])

    return arrow_udf(encode, "ARRAY<INT>")(sanitize_text(column))
