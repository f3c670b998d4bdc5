"""Encode text as token ids inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swaptally.llm.ragged import RaggedArray

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 16 << 20

_TEXTS_PER_CALL = 256
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


def read_tokenizer_json(tokenizer_file: str) -> str:
    """Read a `tokenizers` JSON file. Relative paths are resolved against `$TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Cache in a two-column Arrow table, which uses far less memory than a Python dict.
        self._remembered = _CACHE_SCHEMA.empty_table()
        self.encodes_by_word = self._splits_at_white_space()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without special tokens. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self.encodes_by_word:
            return RaggedArray.from_bytes(self._encode_each(texts), ID_TYPE)
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        encoded = self._encode_words(dict_array.dictionary.cast(pa.string())).take(
            dict_array.indices
        )
        ids = RaggedArray.from_bytes(encoded, ID_TYPE)
        return RaggedArray(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _splits_at_white_space(self) -> bool:
        """Check whether whitespace only delimits words and never reaches the tokenizer model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.split() != [token.content] for token in added_tokens
        ):
            return False
        probe = " a b\tc\nd\ve\ff\rg  h "
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(probe) if normalizer else probe
        )
        return [token for token, _ in pre_tokens] == probe.split()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            [cache_misses, self._encode_each(cache_misses)], schema=_CACHE_SCHEMA
        )
        if len(new_entries) and self._remembered.nbytes < MAX_CACHE_BYTES:
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        def encode_batch(batch: pa.Array) -> pa.Array:
            encodings = self._tokenizer.encode_batch_fast(
                batch.tolist(), add_special_tokens=False
            )
            return pa.array(
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            )

        batches = (
            texts.slice(i, _TEXTS_PER_CALL)
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        return pa.chunked_array(
            map(encode_batch, batches), pa.binary()
        ).combine_chunks()


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
