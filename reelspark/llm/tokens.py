"""Token ids of whole texts with a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")
VOCABULARY = "word_bpe_49k.json"
REMEMBERED_WORDS = 300_000
CHUNK_BYTES = 24_000_000
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer(dict):
    """Maps pieces of text without white space to their token ids and remembers them.

    Valid for tokenizers that drop white space and never join tokens across it, lower-case their
    input, and split punctuation from letters. Strings that spell a special token are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.model = tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(PUNCTUATION)
        plain = word.isascii() and word.isalpha()
        if plain and word != piece:  # two pieces that are seen more often than both together
            return self[word] + self[piece[len(word):]]
        if plain:  # nothing to normalise or to split
            tokens = self.model.tokenize(piece)
        else:
            tokens = [token for part, _ in self.split(self.normalise(piece)) for token in self.model.tokenize(part)]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[piece] = np.array([token.id for token in tokens], dtype=ID_TYPE).tobytes()
        return found

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """For each text its ids and ``end_id``, as little-endian 32-bit integers. Null is empty."""
        end = end_id.to_bytes(4, "little")
        for chunk in chunks(texts):
            words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(chunk, "")))
            pieces = words.flatten().dictionary_encode()
            known = [self[piece] for piece in pieces.dictionary.to_pylist()]
            each = pa.array(known, pa.large_binary()).take(pieces.indices)
            starts = np.frombuffer(each.buffers()[1], dtype=np.int64)[each.offset:][np.asarray(words.offsets)]
            ids = memoryview(each.buffers()[2]) if len(each) and each.buffers()[2] else memoryview(b"")
            for start, stop in zip(starts.tolist(), starts[1:].tolist()):
                yield ids[start:stop].tobytes() + end


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``size`` bytes, or of one longer text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
