"""Token ids of whole texts with a public tokenizer file, word by word."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

END_ID = 1
REMEMBERED_WORDS = 400_000
# Latin letters whose lower case, normal form and class need no context, then other ASCII marks than '.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)")
PROBES = ("One two\tthree.\n four", "Straße, déjà-vu: 12's", "a  b")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Where the tokenizer drops white space, a text's ids are those of its words
    one after another. Each distinct word is then encoded once and remembered,
    up to ``REMEMBERED_WORDS`` words, which is several times faster than whole
    texts and gives the same ids. Other tokenizers get the whole text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}
        self.by_word = all(self._ids(probe) == b"".join(map(self._ids, probe.split())) for probe in PROBES)
        self.letters = self._plain_letters() if self.by_word else None

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain_letters(self) -> dict[int, str] | None:
        """What the tokenizer's byte alphabet writes for each plain character.

        None unless the tokenizer lower-cases, splits letters from marks and
        maps bytes to characters, so that its model can be asked directly.
        """
        steps = json.loads(self.tokenizer.to_str())
        kinds = [s["type"] for part in ("normalizer", "pre_tokenizer")
                 for s in ((steps[part] or {}).get("normalizers") or (steps[part] or {}).get("pretokenizers") or [])]
        if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
            return None
        plain = [chr(c) for c in range(33, 256) if PLAIN_WORD.fullmatch(chr(c))]
        return {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in plain}

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = self.letters and PLAIN_WORD.fullmatch(text.lower())
        if not plain:
            return self._ids(text)
        return b"".join([self.packed[token.id] for part in plain.groups() if part
                         for token in self.model.tokenize(part.translate(self.letters))])

    def encode(self, text: bytes | None) -> bytes:
        """The ids of one UTF-8 text, without an end id; empty for None."""
        if not text:
            return b""
        if not self.by_word:
            return self._ids(text.decode("utf-8", "replace"))
        known, words = self.known, text.split()
        found = list(map(known.get, words))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = ids = self._word(words[i])
                if len(known) < REMEMBERED_WORDS:
                    known[words[i]] = ids
        return b"".join(found)

    def encode_all(self, texts: Iterable[bytes | None], end_id: int = END_ID) -> Iterator[bytes]:
        """The ids of each text, closed by ``end_id``."""
        end = struct.pack("<I", end_id)
        for text in texts:
            yield self.encode(text) + end
