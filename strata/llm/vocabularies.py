"""The bytes that each entry of a tokenizer's vocabulary stands for."""

from __future__ import annotations

import re
from base64 import b64decode

from sentencepiece import SentencePieceProcessor


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


# A str.translate() table from bytes, read as Latin-1, to the letters of byte-level vocabularies.
TO_LETTERS = _byte_letters()


def ranked_tokens(ranks_file: str) -> list[bytes]:
    """Bytes by id of a vocabulary stored as ranks, a base64 token and its id to a line."""
    with open(ranks_file, "rb") as lines:
        ranks = {int(rank): b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes by id of a SentencePiece vocabulary: U+2581 is a space, <0xHH> the byte HH."""
    byte = re.compile("<0x([0-9A-F]{2})>")
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes.fromhex(found[1]) if (found := byte.fullmatch(p)) else p.replace("▁", " ").encode()
        for p in pieces
    ]
