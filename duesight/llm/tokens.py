"""Token ids of whole texts, from a public tokenizer's file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

END_ID = 1
MEMO_WORDS = 1_500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Valid for tokenizers that drop white space and never merge across it, and
    that ignore case. Special tokens written in a text are ordinary text.
    The memory is emptied when it holds more than ``remembered`` words.
    """

    def __init__(self, path: str, remembered: int = MEMO_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.memo: dict[bytes, bytes] = {}
        self.remembered = remembered

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` with the end id, as little-endian unsigned 32-bit integers."""
        words = (text or "").encode().lower().split()
        if len(self.memo) > self.remembered:
            self.memo.clear()
        if new := list({w for w in words if w not in self.memo}):
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            self.memo.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
        return b"".join(map(self.memo.__getitem__, words)) + np.array([END_ID], "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = MEMO_WORDS) -> WordEncoder:
    """One encoder per Python worker, tokenizer file and size of its memory."""
    return WordEncoder(path, remembered)


def forget_words() -> None:
    """Free the encoders of earlier tasks, which a reused Python worker would hold while it does other work."""
    encoder.cache_clear()
