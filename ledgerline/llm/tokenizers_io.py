"""Token encoders built from the files of public tokenizers.

A file is read once on the driver and sent to the tasks, so executors need no copy.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Pre-tokenisation of byte-level BPE, written with possessive quantifiers: the
# published form that needs no backtracking.
BYTE_LEVEL_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


class TokenizerFile(NamedTuple):
    """Name and content of a tokenizer file."""

    name: str
    content: bytes

    @property
    def digest(self) -> str:
        return hashlib.sha256(self.content).hexdigest()


def default_tokenizer() -> str:
    """Path of the default vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> TokenizerFile:
    with open(path, "rb") as file:
        return TokenizerFile(os.path.basename(path), file.read())


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_level_ranks(spec: dict) -> dict[bytes, int] | None:
    """Merge ranks of a plain byte-level BPE whose ids follow its merge order, for
    which a rank table gives the same ids; None for every other tokenizer."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or spec.get("normalizer")
        or spec.get("post_processor")
        or spec.get("truncation")
        or spec.get("padding")
        or before.get("type") != "ByteLevel"
        or before.get("add_prefix_space")
        or not before.get("use_regex", True)
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    ):
        return None
    byte_of, vocab = _byte_characters(), model["vocab"]
    merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merged)):
        return None
    added = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in added}


@lru_cache(maxsize=2)
def encoder(file: TokenizerFile):
    """A function from a text to its token ids as a numpy array.

    No begin, end or padding tokens are added and nothing is truncated; strings of
    special tokens inside a text are handled as the file's own library does by default.
    """
    if file.name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda text: np.array(pieces.encode(text), dtype=np.uint32)
    import tiktoken

    if file.name.endswith(".tiktoken"):
        pairs = (line.split() for line in file.content.splitlines() if line.strip())
        ranks, special = {base64.b64decode(a): int(b) for a, b in pairs}, {}
    else:
        spec = json.loads(file.content)
        ranks = _byte_level_ranks(spec)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    if ranks is None:
        return _whole_encoder(file)
    fast = tiktoken.Encoding(
        file.digest, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # About a million blanks or line breaks in a row exhaust the pattern's stack.
            if not file.name.endswith(".json"):
                raise
            return _whole_encoder(file)(text)

    return encode


@lru_cache(maxsize=2)
def _whole_encoder(file: TokenizerFile):
    """The encoder of a .json file as its own library runs it."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(file.content.decode())
    whole.no_truncation()
    whole.no_padding()
    return lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
