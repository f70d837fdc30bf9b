"""Token ids of texts by the tokenizers and sentencepiece libraries, with repeated words encoded once.

Some vocabularies never join characters across a space, so a text's ids are
the ids of its words one after another.  For these, each task encodes a
distinct word once, which is several times cheaper than passing whole texts.
All other vocabularies, and texts where the spaces themselves become tokens,
go to the library whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

MOST_WORDS = 300_000
# Latin-1 characters that normalising changes in nothing but their case.
_PLAIN = re.compile("[\n -~À-ÿ]*")
_LETTERS = re.compile("[a-zß-öø-ÿ]+")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Words(dict):
    """Ids of words, encoded when first met."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class Encoder:
    """Encodes whole texts without begin, end or other added tokens.

    ``name`` ends in ``.json`` for the tokenizers library and in ``.model``
    for sentencepiece; ``content`` is the file's content, so executors need
    no access to the file.
    """

    def __init__(self, name: str, content: bytes):
        if name.endswith(".json"):
            self._load_tokenizers(content)
        elif name.endswith(".model"):
            self._load_sentencepiece(content)
        else:
            raise ValueError(f"a tokenizer file ends in .json or .model: {name}")

    def _load_tokenizers(self, content: bytes) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        model = Tokenizer.from_str(content.decode())
        model.no_truncation()
        model.no_padding()
        self._whole = lambda text: _packed(model.encode(text, add_special_tokens=False).ids)
        spec = json.loads(content)
        steps = [[step["type"] for step in (spec[part] or {}).get(key, [])]
                 for part, key in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self._by_word = (steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
                         and spec["pre_tokenizer"]["pretokenizers"][0]["behavior"] == "Removed")
        self._spaces_count = False
        if not self._by_word:
            self._simplified = str
            return
        latin = list(map(chr, range(256)))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind, members in ((r"\p{L}", filter(str.isalpha, latin)), (r"\p{N}", filter(str.isnumeric, latin))):
            pattern = pattern.replace(kind, "".join(members))
        units = re.compile(pattern).findall
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        byte_names = {ord(char): as_bytes.pre_tokenize_str(char)[0][0] for char in latin if char >= "À"}
        special = re.compile("|".join(re.escape(token["content"].lower()) for token in spec["added_tokens"]) or r"(?!)")

        def simplified(text: str) -> str:
            """Latin text in lower case and without line breaks, which has the same ids."""
            lower = text.lower()
            if _PLAIN.fullmatch(text) and not special.search(lower):
                return lower.replace("\n", " ")
            return text

        def encode_unit(unit: str) -> bytes:
            piece = unit if unit.isascii() else unit.translate(byte_names)
            return _packed([token.id for token in model.model.tokenize(piece)])

        def encode(word: str) -> bytes:
            if _LETTERS.fullmatch(word):
                return encode_unit(word)
            if not _PLAIN.fullmatch(word) or special.search(word.lower()):
                return self._whole(word)
            parts = units(word.lower())  # such as a word and the comma after it
            return encode_unit(word) if parts == [word] else b"".join([self._words[part] for part in parts])

        self._simplified = simplified
        self._words = _Words(encode)

    def _load_sentencepiece(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        self._whole = lambda text: _packed(model.encode(text))
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        self._by_word = (not any(re.search("[^▁]▁", piece) for piece in pieces)
                         and model.encode("a b") == model.encode("a") + model.encode("b"))
        self._spaces_count = True
        self._simplified = str
        self._words = _Words(self._whole)

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words = self._simplified(text).split(" ")
        if not self._by_word or self._spaces_count and ("" in words or "▁" in text):
            return self._whole(text)
        if len(self._words) > MOST_WORDS:
            self._words.clear()
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def shared_encoder(name: str, content: bytes) -> Encoder:
    """The process's encoder, which remembers words from one task to the next."""
    return Encoder(name, content)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """A tokenizer file's path and content, as ``Encoder`` takes them."""
    with open(path, "rb") as file:
        return path, file.read()
