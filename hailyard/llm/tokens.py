"""Text tokenization with a pretrained vocabulary."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hailyard.llm.words import EncodedTexts, WordEncoder, sizes_to_offsets

_MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
_WHITE_SPACE_PROBE = " It's  a\ttest,\n\n12 .\r\nend "


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the vocabulary file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so that only the driver needs the file."""
    if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.Array], EncodedTexts]:
    """Build an encoder from a `tokenizers` definition that maps texts to token ids without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so each distinct
    word is tokenized only once. Otherwise, texts are tokenized whole.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(token_counts), pa.array(encoding.ids, pa.int32())
        )

    def encode_texts(texts: pa.Array) -> EncodedTexts:
        encoded = [encode(text) for text in texts.to_pylist()]
        return EncodedTexts(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            sizes_to_offsets(list(map(len, encoded))),
        )

    per_word_ids = list(chain.from_iterable(map(encode, _WHITE_SPACE_PROBE.split())))
    return (
        WordEncoder(encode_words)
        if per_word_ids == encode(_WHITE_SPACE_PROBE)
        else encode_texts
    )
