"""Word-level BPE vocabularies read from a tokenizer file."""

from __future__ import annotations

import json
import os
import unicodedata

import regex

from agebook.llm.merges import Neighbours

WORD_END = "</w>"


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _symbol_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordVocabulary:
    """The tokens of a BPE file whose words end in a marked symbol.

    ``inner`` and ``final`` give a token's id by its bytes, for tokens within
    and at the end of a word.
    """

    def __init__(self, tokenizer_json: str):
        said = json.loads(tokenizer_json)
        vocabulary, merges = said["model"]["vocab"], said["model"]["merges"]
        if said["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"words must end in {WORD_END}")
        self.pattern = regex.compile(said["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in said["added_tokens"]) + ")")
        symbols = _symbol_bytes()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, k in vocabulary.items():
            ends = token.endswith(WORD_END) and len(token) > len(WORD_END)
            text = token.removesuffix(WORD_END) if ends else token
            if all(c in symbols for c in text):
                (self.final if ends else self.inner)[bytes(symbols[c] for c in text)] = k
        born, halves, ranks = [-1] * (max(vocabulary.values()) + 1), {}, {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            made = vocabulary[left + right]
            halves[made] = vocabulary[left], vocabulary[right]
            born[made] = ranks[halves[made][0] << 32 | halves[made][1]] = rank
        self.special_words = {}
        for k, token in enumerate(said["added_tokens"]):
            byte = bytes((255 - k,))
            self.special_words[token["content"]] = byte + b"\n"
            self.inner[byte] = self.final[byte] = token["id"]
        self.neighbours = Neighbours(born, halves, ranks)

    def _words(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # capital sigma has one lower case here
        words = self.pattern.findall(text.lower())
        return "\n".join([*words, ""]).encode("utf-8", "replace")

    def stream(self, text: str | None) -> bytes:
        """The text's words, normalised as the file says, with a line feed after each.

        A special string is a word of one byte that UTF-8 never uses.
        """
        if not text:
            return b""
        if "<|" not in text or not self.special.search(text):
            return self._words(text)
        return b"".join(self.special_words.get(part) or self._words(part) for part in self.special.split(text))
