"""Load public tokenizer files and split text at safe pre-token boundaries.

A pre-token is a span of text that no token crosses, so its token IDs are independent of context.
A corpus has far fewer distinct pre-tokens than words, so deduplicating them saves most of the work.
"""

import os
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

ID_TYPE = np.dtype("<u4")

# These patterns behave the same in Python and Java. SentencePiece prepends a space to every input,
# so the split consumes one. Other tokenizers need the space, so it stays with the following word.
_SENTENCEPIECE_SPLIT_PATTERN = r" (?<=[^ ▁] )(?=[\s\S])"
_WORD_START = (
    r" [^\x00-\x20\x85\xA0\u1680\u180E\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
# The word-start rule for UTF-8 (non-ASCII whitespace has one of four lead bytes), plus a rule for
# punctuation. Each is (bytes before the boundary, bytes after it, bytes to move the split back).
_BYTE_SPLIT_RULES = (
    (b" ", bytes(range(0x21, 0x100)).translate(None, b"\xc2\xe1\xe2\xe3"), 1),
    (string.ascii_letters.encode(), b".,!?;:", 0),
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PROBE_TEXT = " One  of the two, it's 12 345.\n Ünë \n\tend "


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` .json file or a SentencePiece .model file.

    The contents are serialized with each task, so executors need no local copy of the file.
    """

    contents: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a tokenizer from `folder` (default: TOKENIZER_DIR). Tokens must not span words."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        tokenizer = cls(path.read_bytes(), path.suffix == ".model")
        full_ids, *split_ids = tokenizer.encoder()(
            [_PROBE_TEXT, *re.split(tokenizer.cut_pattern, _PROBE_TEXT)]
        )
        if full_ids != list(chain.from_iterable(split_ids)):
            raise ValueError(
                f"{path} gives other ids when a text is cut between its words."
            )
        return tokenizer

    @property
    def cut_pattern(self) -> str:
        """The regular expression that splits a text into pre-tokens."""
        return (
            _SENTENCEPIECE_SPLIT_PATTERN
            if self.is_sentencepiece
            else f"(?={_WORD_START})"
        )

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a batch encoding function with special tokens, truncation and padding disabled."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.contents)
            return lambda texts: model.encode(texts, num_threads=1)
        encode = _load_json_tokenizer(self.contents).encode_batch_fast
        return lambda texts: [
            encoding.ids for encoding in encode(texts, add_special_tokens=False)
        ]


class BulkEncoder:
    """Batch encoder for .json tokenizers that tokenizes each distinct word once per batch."""

    def __init__(self, tokenizer: TokenizerFile):
        self._tokenizer = _load_json_tokenizer(tokenizer.contents)
        self._spelling = self._letter_spelling()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        if self.encode([probe.encode()])[0].tolist() != self._ids(probe):
            raise ValueError(
                "The tokenizer gives other ids when a text is cut between its words."
            )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text."""
        words, word_offsets = _dictionary_encode_words(texts)
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets])[
            1:-1
        ]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Alphabetic words go directly to the model, which is 3x faster."""
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        letters = "".join(map(chr, char_map)).strip()
        is_alphabetic = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch
        chunks = (words[start : start + 4096] for start in range(0, len(words), 4096))
        ids = (
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_alphabetic(word)
                else self._ids(word)
            )
            for chunk in chunks
            for word in chunk.to_pylist()
        )
        return pa.array(ids, pa.large_list(pa.uint32()), size=len(words))

    def _letter_spelling(self) -> dict[int, str]:
        """Build a translation table from spaces and letters to their model input form.

        The table is empty if per-character translation does not reproduce the preprocessing.
        """
        by_letter = {letter: self._model_inputs(letter) for letter in _LATIN_LETTERS}
        char_map = {
            ord(letter): inputs[0]
            for letter, inputs in by_letter.items()
            if len(inputs) == 1
        }
        word = " " + "".join(map(chr, char_map))
        char_map[ord(" ")] = "".join(self._model_inputs(" a")).removesuffix("a")
        return (
            char_map if self._model_inputs(word) == [word.translate(char_map)] else {}
        )

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _dictionary_encode_words(
    texts: Sequence[bytes],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens and the offsets that delimit each text in them."""
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])

    def byte_mask(values: bytes) -> np.ndarray:
        return np.frombuffer(
            joined.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = True
    in_same_text = ~is_boundary[1:-1]
    for before, after, shift in _BYTE_SPLIT_RULES:
        matches = byte_mask(before)[:-1] & byte_mask(after)[1:] & in_same_text
        is_boundary[1 - shift :][: len(matches)] |= matches
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, joined))
    )
    return words.dictionary_encode(), offsets.searchsorted(text_offsets)


def _load_json_tokenizer(contents: bytes) -> tokenizers.Tokenizer:
    # Disable parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
