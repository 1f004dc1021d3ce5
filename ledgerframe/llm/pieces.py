"""SentencePiece encoding and decoding by a streaming Viterbi search.

The vocabulary is of the byte-pair kind: pieces merge by score. Among all ways to cut a text into pieces,
the one that merging ends in is the only one whose neighbouring pieces are stable, that is, merging their
joined text gives just the two again. So the search keeps one surviving piece and its backpointer for each
boundary, over the last boundaries that a piece can span. Once the paths from all of them meet in one
boundary, the ids before it are settled and go out, so memory does not grow with the text.

Ids equal those of the ``sentencepiece`` library. Characters without a piece become their UTF-8 bytes.
Null and empty texts have no ids. Decoding gives the text back exactly, but for the character U+2581,
which stands for a space in the pieces and comes back as one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words, beginnings of words and pairs of pieces that a task remembers, at most of each.
REMEMBERED = 500_000
#: Longer words are searched anew each time, through a window that moves on.
SHORT = 48
#: Rows of which the texts and ids are held as Python objects at once.
ROWS = 256


class Pieces:
    """Vocabulary with the search. ``ranks`` maps a piece to (id, score), ``first_byte`` is the id of byte 0."""

    def __init__(self, ranks: dict[str, tuple[int, float]], first_byte: int):
        self.ids = {piece: i for piece, (i, _) in ranks.items()}
        self.scores = {piece: score for piece, (_, score) in ranks.items()}
        self.texts = {i: piece for piece, i in self.ids.items()}
        self.first_byte = first_byte
        self.texts |= {first_byte + b: chr(b) for b in range(128)}
        self.longest = max(map(len, ranks))
        if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
            raise ValueError("pieces that go on after a space are not supported")
        apart = "".join(c for c in "\n\t" if not any(c in piece for piece in ranks))
        # No piece crosses from one part to the next, so each is encoded on its own.
        self.parts = re.compile(f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + f"|[{apart}]" * bool(apart))
        self.words: dict[str, list[int]] = {}
        self.last: dict[str, str] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})

    def halves(self, piece: str) -> tuple[str, str]:
        """The two parts that the last merge into ``piece`` joined."""
        parts = list(piece)
        while len(parts) > 2:
            _, at = max((self.scores.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts[0], parts[1]

    def edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """What stood at one end of ``piece`` (0 left, 1 right) while it was merged, with the scores at which each part came and went."""
        known = self.edges[side].get(piece)
        if known is None:
            known, gone, part = [], float("-inf"), piece
            while True:
                came = self.scores[part] if len(part) > 1 else float("inf")
                known.append((part, came, gone))
                if len(part) == 1:
                    break
                gone, part = came, self.halves(part)[side]
            self.edges[side][piece] = known
        return known

    def is_stable(self, left: str, right: str) -> bool:
        """Whether no two parts that met at the border would have merged before either went into a larger part.

        Merges of the best score come first, and of equals the leftmost.
        """
        known = self.stable.get((left, right))
        if known is None:
            if len(self.stable) >= REMEMBERED:
                self.stable.clear()
            scores = self.scores
            known = self.stable[left, right] = self.find_stable(left, right)
        return known

    def find_stable(self, left: str, right: str) -> bool:
        scores, on_right = self.scores, self.edge(right, 0)
        for a, came_a, gone_a in self.edge(left, 1):
            for b, came_b, gone_b in on_right:
                if came_a >= gone_b and came_b > gone_a:
                    score = scores.get(a + b)
                    if score is not None and score > gone_a and score >= gone_b:
                        return False
        return True

    def search_word(self, word: str) -> list[str]:
        """The pieces of a short word.

        The best path to a boundary depends only on the text before it. So the search goes on from the
        longest beginning that an earlier word had too. Only one last piece fits each boundary; most often it
        is the one before with a character more, or a short one, so these are tried first.
        """
        ids, last, stable = self.ids, self.last, self.stable
        if len(last) >= REMEMBERED:
            last.clear()
        n = known = len(word)
        while known and word[:known] not in last:
            known -= 1
        before = len(last[word[:known]]) if known else 0
        for end in range(known + 1, n + 1):
            for start in (end - 1 - before, *range(end - 1, max(0, end - self.longest) - 1, -1)):
                piece = word[start:end]
                if piece in ids or end - start == 1:
                    if start == 0:
                        break
                    left = last[word[:start]]
                    fits = stable.get((left, piece))
                    if fits or (fits is None and self.is_stable(left, piece)):
                        break
            last[word[:end]] = piece
            before = len(piece)
        path = []
        while n:
            path.append(last[word[:n]])
            n -= len(path[-1])
        return path[::-1]

    def search(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, given out as soon as they are settled."""
        ends: dict[int, str] = {}  # boundary -> the last piece of the best path to it
        settled, n = 0, len(text)
        for end in range(1, n + 1):
            for start in range(max(settled, end - self.longest), end):
                piece = text[start:end]
                if (piece in self.ids or end - start == 1) and (start == 0 or self.is_stable(ends[start], piece)):
                    ends[end] = piece
                    break
            if end == n or end % (8 * self.longest) == 0:
                live = {end} if end == n else set(range(max(settled, end - self.longest + 1), end + 1))
                while len(live) > 1:  # step back from the furthest boundary until all paths meet
                    furthest = max(live)
                    live.remove(furthest)
                    live.add(furthest - len(ends[furthest]) if furthest > settled else settled)
                meet, path = live.pop(), []
                at = meet
                while at > settled:
                    path.append(ends[at])
                    at -= len(ends[at])
                yield from reversed(path)
                settled = meet
                ends = {k: v for k, v in ends.items() if k >= settled}

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        out: list[int] = []
        words = self.words
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = words.get(part)
            if ids is None:
                ids = []
                for piece in self.search_word(part) if len(part) <= SHORT else self.search(part):
                    known = self.ids.get(piece)
                    ids += [known] if known is not None else [self.first_byte + b for b in piece.encode()]
                if len(part) <= SHORT:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    words[part] = ids
            out += ids
        return out

    def decode(self, ids: Sequence[int]) -> str:
        try:  # most texts need no bytes beyond ASCII
            return "".join([self.texts[i] for i in ids]).replace(SPACE, " ")[1:]
        except KeyError:
            pass
        out, raw = [], bytearray()
        for i in ids:
            piece = self.texts.get(i)
            if piece is None:
                raw.append(i - self.first_byte)
                continue
            if raw:
                out.append(raw.decode(errors="replace"))
                raw.clear()
            out.append(piece)
        out.append(raw.decode(errors="replace"))
        return "".join(out).replace(SPACE, " ")[1:]


def load_pieces(model_file: str | None = None) -> Pieces:
    """Read a byte-pair .model file; by default the one in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return Pieces({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, model.piece_to_id("<0x00>"))


def encode_texts(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids, n_ids, and exact: whether decoding the ids gives the text."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, n_ids int, exact boolean"

    # As a broadcast, the vocabulary and the words searched so far stay with a Python worker from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = part.column("text").to_pylist()
                ids = [pieces.encode(t) for t in texts]
                exact = [pieces.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                columns = [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int32()), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_ids", "exact"])

    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return rows.mapInArrow(encode, schema)
