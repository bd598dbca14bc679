"""Token ids of many texts, encoded once per different word.

The tokenizers used here never join text across the start of white space that
follows a visible character. Texts are cut there, and the ids of each piece are
looked up in a memory of earlier pieces, so only new pieces are encoded.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: A piece: white space, visible characters, and further white space unless it starts with a space or line feed.
PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Pieces that stay apart in a joined text, which is faster to encode: ASCII, Latin and Cyrillic
#: characters, which have as many bytes after any change of case.
PLAIN = re.compile("[ \\n][!-~\u00c0-\u012f\u0131-\u017f\u0400-\u045f]+")
#: What a vocabulary writes for white space and for the end of a word.
UNSEEN = re.compile("[\u0109-\u010d\u0120]|</w>$")
MOST_PIECES = 300_000


class TokenEncoder:
    """Gives the ids that a ``tokenizers`` file gives, names of special tokens in a text included."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or "(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.visible = np.zeros(max(vocabulary.values(), default=0) + 1, int)
        for token, number in vocabulary.items():
            self.visible[number] = len(UNSEEN.sub("", token))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Ids of each text followed by the id ``end``, as unsigned 32-bit numbers."""
        # Special tokens can swallow what surrounds them, so a text that names one is encoded as a whole.
        whole = {i: self.tokenizer.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts) if self.special.search(text)}
        pieces = [PIECE.findall(text) if i not in whole else [] for i, text in enumerate(texts)]
        wanted = set(chain.from_iterable(pieces))
        if len(self.known) > MOST_PIECES:
            # Frequent pieces are among those of any few texts.
            self.known = {piece: self.known[piece] for piece in wanted if piece in self.known}
        new = wanted.difference(self.known)
        plain = list(filter(PLAIN.fullmatch, new))
        self._learn([plain[start:start + 500] for start in range(0, len(plain), 500)])
        self._learn([[piece] for piece in new.difference(plain)])
        last = np.array([end], "<u4").tobytes()
        ids = [b"".join(map(self.known.__getitem__, text)) for text in pieces]
        for i, found in whole.items():
            ids[i] = np.array(found, "<u4").tobytes()
        return [np.frombuffer(text + last, "<u4") for text in ids]

    def _learn(self, groups: list[list[str]]) -> None:
        """Encode groups of pieces, each as one text, and cut the ids where each piece begins."""
        for start in range(0, len(groups), 100):
            part = groups[start:start + 100]
            for group, code in zip(part, self.tokenizer.encode_batch_fast(["".join(g) for g in part], add_special_tokens=False)):
                ids = np.array(code.ids, "<u4")
                if len(group) == 1:
                    self.known[group[0]] = ids.tobytes()
                    continue
                # Each piece has one character of white space, so the visible bytes before it tell where it begins.
                places = np.concatenate(([0], np.cumsum(self.visible[ids])))
                begins = np.cumsum([0, *(len(piece.encode()) for piece in group)]) - np.arange(len(group) + 1)
                cuts = np.searchsorted(places, begins)
                if places[-1] != begins[-1] or (places[cuts] != begins).any():
                    self._learn([[piece] for piece in group])
                    continue
                cuts[-1] = len(ids)
                data, cuts = ids.tobytes(), (4 * cuts).tolist()
                for piece, first, last in zip(group, cuts, cuts[1:]):
                    self.known[piece] = data[first:last]


@lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """One encoder per Python worker and tokenizer."""
    return TokenEncoder(definition)
