"""Encode texts as token ids using a pretrained tokenizer."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flagfall.llm.batches import iter_slice_bounds

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Bytes of text per encoder batch. Larger batches deduplicate more words, but a batch uses ten times its size in memory.
ENCODER_BYTES = 10 << 20

_ENCODE_BATCH_SIZE = 256

# A plain word is a stem of Latin-1 letters, which Unicode normalization leaves unchanged, plus trailing punctuation (the tail).
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")#$%&*'
_PLAIN_WORD_PATTERN = f"^(?P<stem>[{_LETTERS}]+)(?P<tail>[{_PUNCTUATION}]*)$"
_PROBE_TEXT = f" It's  one,\tTwo\r\n\nThree. 45 \x0b\x0c(six) {_LETTERS} {' word'.join(_PUNCTUATION)} end{_PUNCTUATION} "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition (a few megabytes) broadcast to the executors. ``end_id`` is the end-of-document token."""

    name: str
    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``.

        The file only needs to exist on the driver.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(file.name, spark.sparkContext.broadcast(definition), size, end_id)


class Encoder:
    """Encodes a task's texts as little-endian unsigned token ids of ``id_bytes`` bytes each.

    If the tokenizer discards whitespace and splits letters from punctuation, a text's ids are the concatenated ids
    of its words' stems and tails. Each distinct stem or tail is then tokenized only once, which is several times faster.
    This fast path is checked against the tokenizer on a probe text. On a mismatch, whole texts are tokenized instead.
    """

    def __init__(self, vocabulary: Vocabulary, id_bytes: int) -> None:
        self._vocabulary = vocabulary
        self._id_type = f"<u{id_bytes}"
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the token ids of each UTF-8 text, followed by the end-of-document id."""
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._vocabulary.definition.value)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoded = (
            self._ids_by_word(texts)
            if self._works_by_word()
            else self._text_ids(texts).to_pylist()
        )
        end_token = np.array(self._vocabulary.end_id, self._id_type).tobytes()
        return [ids + end_token for ids in encoded]

    def _works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT.encode()])
        has_preprocessing = (
            self._tokenizer.normalizer is not None
            and self._tokenizer.pre_tokenizer is not None
        )
        return (
            has_preprocessing
            and list(self._ids_by_word(probe)) == self._text_ids(probe).to_pylist()
        )

    def _ids_by_word(self, texts: pa.BinaryArray) -> Iterator[bytes]:
        slices = [
            pc.ascii_split_whitespace(texts[start:end].view(pa.string()))
            for start, end in iter_slice_bounds(texts)
        ]
        words = pa.chunked_array(
            word_lists.values for word_lists in slices
        ).dictionary_encode()
        word_ids = self._word_ids(words.chunks[-1].dictionary)
        for word_lists, dict_encoded in zip(slices, words.chunks, strict=True):
            ids_by_text = pa.ListArray.from_arrays(
                word_lists.offsets, word_ids.take(dict_encoded.indices)
            )
            yield from pc.binary_join(ids_by_text, b"").to_pylist()

    def _word_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode each word's stem and tail. A word that doesn't match `_PLAIN_WORD_PATTERN` is encoded whole as a tail."""
        stems, tails = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        stem_ids = _map_distinct_values(self._stem_ids, stems.fill_null(""))
        tail_ids = _map_distinct_values(
            self._text_ids, pc.coalesce(tails, words).view(pa.binary())
        )
        return pc.binary_join_element_wise(stem_ids, tail_ids, b"")

    def _stem_ids(self, stems: pa.StringArray) -> pa.BinaryArray:
        """Map each letter to its preprocessed form and call the tokenizer's model directly, as stems need no splitting."""
        tokenizer = self._tokenizer
        tokenize = self._tokenizer.model.tokenize
        pre_tokenized = (
            tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(c)
            )
            for c in _LETTERS
        )
        char_map = {
            ord(letter): "".join(part for part, _ in parts)
            for letter, parts in zip(_LETTERS, pre_tokenized)
        }
        return self._packed(
            [token.id for token in tokenize(stem.translate(char_map))]
            for stem in stems.to_pylist()
        )

    def _text_ids(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        def encode_batch(start: int) -> list:
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            ]
            return self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)

        return self._packed(
            encoding.ids
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in encode_batch(start)
        )

    def _packed(self, id_lists: Iterable[list[int]]) -> pa.BinaryArray:
        ids, offsets = array("I"), array("i", [0])
        for id_list in id_lists:
            ids.fromlist(id_list)
            offsets.append(len(ids))
        data = np.array(ids, self._id_type)
        buffers = [
            None,
            pa.py_buffer(np.array(offsets) * data.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _map_distinct_values(
    convert: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_encoded = values.dictionary_encode()
    return convert(dict_encoded.dictionary).take(dict_encoded.indices)
