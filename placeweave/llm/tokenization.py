"""Encode text as token ids using the vocabulary file of a pretrained tokenizer."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE. Grouping the alternatives that have no lookahead lets
# the regex engine run them as a single automaton.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_END_TOKENS = ("<|endoftext|>", "</s>")


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer. Special token strings in the input are encoded as ordinary text."""

    encode: Callable[[str], Sequence[int]]
    end_id: int
    n_ids: int

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

    def document(self, text: str) -> bytes:
        """Encode ``text``, append the EOS token and return the ids as packed bytes."""
        return np.append(self.encode(text), self.end_id).astype(self.dtype).tobytes()


@dataclass(frozen=True)
class Vocabulary:
    """An in-memory vocabulary file, which executors can load without access to its path."""

    suffix: str
    contents: bytes

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Read a ``.tiktoken``, ``.json`` or ``.model`` file, by default from ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"A vocabulary file ends in one of {', '.join(_LOADERS)}: {path}"
            )
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        """Load the tokenizer, importing only the library that this file format requires."""
        return _LOADERS[self.suffix](self.contents)


def _load_tiktoken(contents: bytes) -> Encoder:
    import tiktoken

    lines = map(bytes.split, contents.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    bpe = tiktoken.Encoding(
        "bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(
        partial(bpe.encode_to_numpy, disallowed_special=()),
        bpe.n_vocab,
        bpe.n_vocab + 1,
    )


def _load_huggingface(contents: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(contents)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab_size = tokenizer.get_vocab_size()
    end_ids = [
        token_id
        for token_id in map(tokenizer.token_to_id, _END_TOKENS)
        if token_id is not None
    ] or [vocab_size]
    return Encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        end_ids[0],
        max(vocab_size, end_ids[0] + 1),
    )


def _load_sentencepiece(contents: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=contents)
    end_id = model.eos_id() if model.eos_id() >= 0 else len(model)
    return Encoder(model.encode, end_id, max(len(model), end_id + 1))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
