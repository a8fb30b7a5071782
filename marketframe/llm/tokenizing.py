"""Encode text as token ids with the `tokenizers` library, for sequence packing tasks."""

import json
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

from marketframe.llm.batches import Words
from marketframe.llm.word_memo import TOKEN_IDS, WordTokenCache


class TextEncoder:
    """Encodes whole texts, without added special tokens, truncation or padding.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's token ids do not
    depend on context. Each word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        drops_whitespace = self._encode_each([" \t\n\v\f\r"]) == [[]]
        self._words = (
            WordTokenCache(self._encode_each)
            if word_suffix and drops_whitespace
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words:
            return self._words.encode(Words.split(texts))
        return pa.array(self._encode_each(texts.to_pylist()), TOKEN_IDS)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        # Encode one text per call: the batch API's threads would oversubscribe the task's one core.
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the worker process's encoder, which is reused across tasks with its word cache."""
    return TextEncoder(definition)
