"""Token ids of texts, from the files of public tokenizers."""

from __future__ import annotations

import base64
import re

# How byte-level BPE cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Long runs of white space, which the pattern matcher cannot hold.
LONG_BLANK = re.compile("[\t-\r \x85\xa0  -     　]{20000,}")


class ByteEncoder:
    """Byte-level BPE from the content of a rank file (one token and its id a line).

    ``special`` maps the texts of special tokens to their ids; without it they are plain text.
    """

    def __init__(self, ranks: bytes, special: dict[str, int] | None = None):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = sorted(table, key=table.get)
        self.special = special or {}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=self.special)

    def encode(self, text: str) -> list[int]:
        if len(text) < 20_000 or not LONG_BLANK.search(text):
            return self._encode(text)
        ids, done = [], 0
        for run in LONG_BLANK.finditer(text):
            # As in the pattern, the last blank of a run belongs to the word after it.
            end = run.end() - (run.end() < len(text))
            ids += self._encode(text[done:run.start()])
            ids += self._encoding._encode_single_piece(text[run.start():end])
            done = end
        return ids + self._encode(text[done:])

    def _encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all") if self.special else self._encoding.encode_ordinary(text)


class PieceEncoder:
    """SentencePiece from the content of a model file; ``tokens`` holds each piece's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)
