"""Fast whole-text encoding with byte-level BPE vocabularies of the ``tokenizers`` library.

Such a vocabulary splits a text before every single space between two
visible characters, and encodes what lies between on its own. Corpora repeat
most of these pieces, so each worker asks the library once for a piece and
then looks its ids up. A piece is parted further at line ends and before the
punctuation that ends it, so that a word is asked for once, whatever follows it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces that a worker remembers, at about 350 bytes each; later ones are encoded each time they come up.
REMEMBERED = 600_000

#: Letters before this one (Latin, Greek, Cyrillic) count as letters in every version of Unicode in use.
_LATER_SCRIPTS = "\u0530"
_PIECE_BORDER = re.compile(r"(?<=\S) (?=\S)")
_LINE_BORDER = re.compile(r"(?<=\S)(?=\n)")


def _lines(piece: str) -> list[str]:
    """``piece``, parted before the line ends that follow a visible character.

    Later lines get a space in front. No piece holds one, so they are never taken for a piece.
    """
    if "\n" not in piece:
        return [piece]
    first, *later = _LINE_BORDER.split(piece)
    return [first, *(" " + line for line in later)]


class TextEncoder:
    """Encodes texts to the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

    The file must describe a byte-level BPE vocabulary that splits words by
    its usual pattern and adds no leading space.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.library = Tokenizer.from_file(path)
        size = self.library.get_vocab_size()
        self._opens_piece = np.zeros(size, bool)
        self._opens_piece[[i for token, i in self.library.get_vocab().items() if token.startswith("Ġ")]] = True
        # Characters of added tokens stay where they are, as the library looks for such tokens first.
        added = "".join(token.content for token in self.library.get_added_tokens_decoder().values())
        self._marks = "".join(set(punctuation) - set(added))
        self._known: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _look_up(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of parts of pieces, asked from the library: of later lines as they are in the text, of others after a space."""
        lines, words = [p for p in pieces if p[0] == " "], [p for p in pieces if p[0] != " "]
        encoded = self.library.encode_batch_fast([line[1:] for line in lines], add_special_tokens=False)
        found = {line: np.array(own.ids, np.uint32).tobytes() for line, own in zip(lines, encoded)}
        # Words go in long runs; each starts at a token that opens with a space.
        texts = [" " + " ".join(words[i:i + 200]) for i in range(0, len(words), 200)]
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(run.ids, np.uint32) for run in encoded)])
        data, borders = ids.tobytes(), (np.flatnonzero(self._opens_piece[ids]) * 4).tolist()
        found.update(zip(words, [data[a:b] for a, b in zip(borders, [*borders[1:], len(data)])]))
        return found

    def _uneven(self, text: str, found: dict[str, bytes | None]) -> bytes:
        """Ids of a text in which some spaces have white space or nothing beside them."""
        head, *rest = _PIECE_BORDER.split(text)
        return b"".join([self._direct(head), *(found.get(p) or self._direct(" " + p) for p in rest)])

    def _stem(self, piece: str) -> str:
        """``piece`` without the punctuation that ends it, where the vocabulary surely splits the two."""
        stem = piece.rstrip(self._marks)
        return stem if stem and stem[-1] < _LATER_SCRIPTS and stem[-1].isalnum() else piece

    def _find(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of each of ``pieces`` after a space; null for one that is empty or has white space at an end."""
        known = self._known
        found = list(map(known.get, pieces))
        rest = [i for i, ids in enumerate(found) if ids is None and (p := pieces[i]) and not (p[0].isspace() or p[-1].isspace())]
        parts = [(i, part) for i in rest for part in _lines(pieces[i])]
        stems = [part if part[-1].isalnum() else self._stem(part) for _, part in parts]
        new = self._look_up([stem for stem in dict.fromkeys(stems) if stem not in known])
        ends = {"": b""}
        for (i, part), stem in zip(parts, stems):
            ids, end = new[stem] if stem in new else known[stem], part[len(stem):]
            if end not in ends:
                ends[end] = self._direct(end)
            found[i] = (found[i] or b"") + ids + ends[end]
        known.update(islice(new.items(), max(0, self.remembered - len(known))))
        return found

    def encode(self, texts: list[str | None] | pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; null counts as empty."""
        if not len(texts):
            return []
        texts = pa.array(texts, pa.large_string()).fill_null("")
        rows = pc.split_pattern(texts, " ")
        numbered = rows.flatten().dictionary_encode()
        pieces = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        number, borders = numbered.indices.to_numpy().copy(), rows.offsets.to_numpy()
        first = borders[:-1]
        found = self._find(pieces)
        # A piece with white space at its end tells that its text has to be split with more care.
        split_again = np.logical_or.reduceat(np.array([ids is None for ids in found])[number], first)
        # The first piece of a text has no space before it and is encoded by itself.
        by_piece = dict(zip(pieces, found)) if split_again.any() else {}
        starts = [self._uneven(texts[row].as_py(), by_piece) if again else self._direct(pieces[piece])
                  for row, (piece, again) in enumerate(zip(number[first].tolist(), split_again.tolist()))]
        number[np.repeat(split_again, np.diff(borders))] = len(found)
        number[first] = np.arange(len(starts)) + len(found) + 1
        joined = pa.array([*found, b"", *starts], pa.large_binary()).take(pa.array(number))
        _, ends, data = joined.buffers()
        ends = np.frombuffer(ends, np.int64) // 4
        ids = np.frombuffer(data, np.uint32, ends[len(number)]) if data else np.zeros(0, np.uint32)
        return np.split(ids, ends[first[1:]])


@lru_cache(maxsize=2)
def text_encoder(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """The worker's encoder for the vocabulary file at ``path``, loaded once."""
    return TextEncoder(path, remembered)
