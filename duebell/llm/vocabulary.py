"""Run public tokenizers on executors, with a per-worker cache of encoded pre-tokens."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duebell.llm.blocks import concat_ranges, lengths_to_offsets
from duebell.llm.pretokens import NOT_FOUND, PreTokens, PreTokenTable, pack_keys

# Each worker's cache uses 64 MB for its hash table and 24 MB for token ids, and is reset when these are full.
CACHE_SLOT_BITS = 21
CACHE_IDS = 6 << 20
PRETOKENS_PER_CALL = 2048
# Pre-tokenization is enabled only if the tokenizer encodes this text identically with and without it.
PROBE_TEXT = (
    " It's 12  o'Clock.\n\nof the\r\n \tÉté\u00a0 x ; \n(y) \u0301a ▁ 語 \n  end  "
)
# Protobuf fragment that, appended to a SentencePiece model, disables the space prepended to every input.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so executors need no local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizers ``.json`` or SentencePiece ``.model`` file, by default from ``$TOKENIZER_DIR``."""
        if not name.endswith((".json", ".model")):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())


class _TokenizersBackend:
    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(texts)
        )


class _SentencePieceBackend:
    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        self.size = self._processor.vocab_size()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._processor.encode(texts, num_threads=1)
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )


class Encoder:
    """Caching encoder whose ids exactly match the tokenizer library's, with no special tokens, truncation or padding."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        slot_bits: int = CACHE_SLOT_BITS,
        cache_size: int = CACHE_IDS,
    ) -> None:
        self._table = PreTokenTable(slot_bits)
        self._ids = np.empty(cache_size, "<u4")
        self._used = 0
        if vocabulary.name.endswith(".model"):
            reference_backend = _SentencePieceBackend(vocabulary.content)
            self._library = _SentencePieceBackend(vocabulary.content + NO_DUMMY_PREFIX)
            self._lead = " "
        else:
            self._library = reference_backend = _TokenizersBackend(vocabulary.content)
            self._lead = ""
        self.size = reference_backend.size
        self.cuts_words = True
        if not np.array_equal(
            self.encode(pa.array([PROBE_TEXT]))[0],
            reference_backend.encode([PROBE_TEXT])[0],
        ):
            self._library = reference_backend
            self._lead = ""
            self.cuts_words = False
            self._table.clear()

    def split(self, texts: pa.Array) -> PreTokens:
        """Split valid, non-null texts into pre-tokens."""
        if self._lead:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.utf8_replace_slice(texts, 0, 0, self._lead),
            )
        return PreTokens.of(texts, self.cuts_words)

    def locate(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache offset and token count, encoding and caching any misses."""
        if self._used > 0.9 * len(self._ids):
            self._table.clear()
            self._used = 0
        keys = pack_keys(pretokens)
        entries = self._table.get(keys)
        misses = np.flatnonzero(entries == NOT_FOUND)
        for start in range(0, len(misses), PRETOKENS_PER_CALL):
            batch = misses[start : start + PRETOKENS_PER_CALL]
            ids, counts = self._library.encode(
                pretokens.take(batch).cast(pa.large_string()).to_pylist()
            )
            if self._used + len(ids) > len(self._ids):
                self._ids = np.resize(self._ids, 2 * (self._used + len(ids)))
            self._ids[self._used : self._used + len(ids)] = ids
            entries[batch] = (
                self._used + lengths_to_offsets(counts)[:-1]
            ) << 32 | counts
            self._used += len(ids)
        self._table.put(keys[misses], entries[misses])
        return entries >> 32, entries & 0xFFFFFFFF

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, appending ``end_id`` to each text if given."""
        pretokens = self.split(texts)
        offsets, counts = self.locate(pretokens.distinct)
        ids = self._ids[
            concat_ranges(offsets[pretokens.sequence], counts[pretokens.sequence])
        ]
        lengths = pretokens.totals(counts)
        return (
            (ids, lengths)
            if end_id is None
            else (np.insert(ids, np.cumsum(lengths), end_id), lengths + 1)
        )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return this process's encoder, whose cache is reused across tasks."""
    return Encoder(vocabulary)
