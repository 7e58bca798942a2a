"""SentencePiece encoding and decoding over a lattice of pieces.

Words are spelled out as all their substrings up to the longest piece, the
substrings are joined with the piece table, and the matches are the edges of a
lattice per word.  A Viterbi pass over the positions of all words at once keeps the
piece that ends the best path at each position.

The models read here are merge models (BPE): of all paths through the lattice, the
one that merging yields is the only one in which no two neighbours would have
been merged across their boundary.  So an edge extends a path when every merge
across the boundary comes later than the merges that built its two sides.

The lattice is kept in arrays inside each task, so no text, word or token is ever
shuffled, and a task's memory is bounded by the words it remembers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.text import slices, table, whole_text

SPACE = "▁"
NEVER = np.int64(1) << 40

# Distinct words whose pieces a task remembers, and words put into one lattice.
WORDS_KEPT = 200_000
LATTICE_WORDS = 8192

# Rows encoded or decoded at once; their words are all in memory.
ROWS_AT_ONCE = 128

# Pairs of neighbouring pieces whose merging is remembered; a power of two.
PAIRS_KEPT = 1 << 20


class PieceTable:
    """The pieces of a model with their merge ranks and the merges along both of their edges.

    ``heads[p]`` lists the parts that began piece p while it was built, as length
    and rank of the merge that used them up; ``tails[p]`` those that ended it.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], byte_ids: list[int]):
        """``pieces`` are text, id and score; ``byte_ids`` the ids of the 256 byte pieces."""
        self.byte_ids = byte_ids
        ranks = {text: int(-score) for text, _, score in pieces}
        self.longest = max(len(text) for text in ranks)
        kept, heads, tails = [], [], []
        for text, id_, _ in pieces:
            built = self._build(text, ranks)
            if built:
                kept.append((text, id_))
                heads.append(built[0])
                tails.append(built[1])
        self.ids = np.array([id_ for _, id_ in kept])
        self.texts = [text for text, _ in kept]
        self.lengths = np.array([len(text) for text in self.texts])
        self.ranks = np.array([ranks[text] for text in self.texts], dtype=np.int64)
        self.heads, self.tails = self._padded(heads), self._padded(tails)
        # Hashes of all beginnings of pieces, each with the piece that it is, or -1.
        beginnings: dict[int, int] = {}
        for n, text in enumerate(self.texts):
            *shorter, whole = self._hash(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32))
            for value in shorter:
                beginnings.setdefault(value, -1)
            beginnings[whole] = n
        self.hashes = np.array(sorted(beginnings), dtype=np.uint64)
        self.pieces = np.array([beginnings[value] for value in self.hashes.tolist()], dtype=np.int64)
        inside = set("".join(text for text in self.texts if len(text) > 1))
        alone = re.escape("".join(c for c in "\n\t\r\v\f" if c not in inside))
        stops = f"[{alone}]" if alone else r"(?!)"
        after_letter = {b for text in self.texts for a, b in zip(text, text[1:], strict=False) if a.isalnum()}
        closing = re.escape("".join(c for c in ".,;:!?%#$&*|\"" if c not in after_letter))
        ended = f"{SPACE}*[^\\W_]+(?=[{closing}])|" if closing else ""
        # No piece holds a space after another character, a closing mark after a letter, or a
        # line break beside anything, so the words can be encoded one by one.
        self.words = re.compile(f"{ended}{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|{stops}")
        self.pairs = np.full(PAIRS_KEPT, -1, dtype=np.int64)

    @staticmethod
    def _hash(codes: np.ndarray) -> list[int]:
        """Hash of each beginning of a text."""
        value, out = 7, []
        for code in codes.tolist():
            value = (value * 0x9E3779B97F4A7C15 + code + 1) % (1 << 64)
            out.append(value)
        return out

    @staticmethod
    def _padded(rows: list[list[tuple[int, int]]]) -> np.ndarray:
        out = np.zeros((len(rows), max(map(len, rows), default=1), 2), dtype=np.int64)
        for n, row in enumerate(rows):
            out[n, :len(row)] = row
        return out

    @staticmethod
    def _build(text: str, ranks: dict[str, int]) -> tuple[list, list] | None:
        """Merges ``text`` from its characters; None when that does not end in one piece."""
        parts, heads, tails = list(text), [], []
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, NEVER), n) for n, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                return None
            if at == 0:
                heads.append((len(parts[0]), rank))
            if at == len(parts) - 2:
                tails.append((len(parts[-1]), rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*heads, (len(text), NEVER)], [*tails, (len(text), NEVER)]

    def edges(self, codes: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Piece of each length (row, from 1) at each position (column); -1 for none.

        ``left`` is the number of characters to the end of the position's word.
        """
        found = np.full((self.longest, len(codes)), -1, dtype=np.int64)
        inside, value = np.arange(len(codes)), np.full(len(codes), 7, dtype=np.uint64)
        for n in range(self.longest):
            value = value * np.uint64(0x9E3779B97F4A7C15) + codes[inside + n] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            match = self.hashes[at] == value
            found[n, inside[match]] = self.pieces[at[match]]
            # Only substrings that begin a piece can grow into a longer one.
            match &= left[inside] > n + 1
            inside, value = inside[match], value[match]
            if not len(inside):
                break
        return found

    def _merges_across(self, edges: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging would join ``before``, which ends at ``at``, with ``after``, which starts there."""
        crossed = np.zeros(len(at), dtype=bool)
        for t in range(self.tails.shape[1]):
            size_t, used_t = self.tails[before, t].T
            some = np.flatnonzero((size_t > 0) & ~crossed)
            if not len(some):
                break
            for h in range(self.heads.shape[1]):
                size_h, used_h = self.heads[after[some], h].T
                length = size_t[some] + size_h
                fits = (size_h > 0) & (length <= self.longest)
                if not (size_h > 0).any():
                    break
                pick = some[fits]
                joined = edges[length[fits] - 1, at[pick] - size_t[pick]]
                rank = np.where(joined >= 0, self.ranks[joined], NEVER)
                crossed[pick[(rank < used_t[pick]) & (rank <= used_h[fits]) & (rank < NEVER)]] = True
        return crossed

    def _merge(self, edges: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """As ``_merges_across``, remembering answers: they depend on the two pieces alone."""
        pair = (before * len(self.ids) + after) * 2
        slot = (pair // 2 * 0x9E3779B1 >> 12) % PAIRS_KEPT
        stored = self.pairs[slot]
        merge = stored == pair + 1
        new = np.flatnonzero(~merge & (stored != pair))
        merge[new] = self._merges_across(edges, at[new], before[new], after[new])
        self.pairs[slot[new]] = pair[new] + merge[new]
        return merge

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word as packed 32-bit numbers, by a Viterbi pass over the positions of all words together."""
        order = sorted(range(len(words)), key=lambda n: -len(words[n]))
        text = "".join(words[n] for n in order)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        sizes = np.array([len(words[n]) for n in order])
        starts = np.cumsum(sizes) - sizes
        left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
        edges = self.edges(codes, left)
        last = np.full(len(codes) + 1, -1, dtype=np.int64)  # piece before each end position, by the place of its last character
        for end in range(1, int(sizes[0]) + 1):
            active = starts[:np.searchsorted(-sizes, -end, side="right")]
            lengths = np.arange(1, min(end, self.longest) + 1)
            at = active[None, :] + end - lengths[:, None]
            piece = edges[lengths[:, None] - 1, at]
            row, word = np.nonzero(piece >= 0)
            place, after = at[row, word], piece[row, word]
            before = np.where(row + 1 == end, -1, last[place - 1])
            check = np.flatnonzero(before >= 0)
            good = np.ones(len(place), dtype=bool)
            good[check] = ~self._merge(edges, place[check], before[check], after[check])
            # A longer piece may start behind a place that no path reaches only if that place is an unknown character's.
            last[active[word[good]] + end - 1] = after[good]
        # Follow the best paths back from the ends of all words.
        ends = np.zeros(len(codes), dtype=bool)
        at, start = starts + sizes, starts
        while len(at):
            ends[at - 1] = True
            piece = last[at - 1]
            at = at - np.where(piece < 0, 1, self.lengths[piece])
            more = at > start
            at, start = at[more], start[more]
        places = np.flatnonzero(ends)
        piece = last[places]
        ids = self.ids[piece].astype(np.int32)
        unknown = np.flatnonzero(piece < 0)
        if len(unknown):  # the bytes of characters without a piece
            spelled = [[self.byte_ids[b] for b in text[n].encode()] for n in places[unknown].tolist()]
            counts = np.ones(len(places), dtype=np.int64)
            counts[unknown] = [len(s) for s in spelled]
            ids, places = np.repeat(ids, counts), np.repeat(places, counts)
            ids[np.repeat(piece < 0, counts)] = list(chain.from_iterable(spelled))
        packed, bounds = ids.tobytes(), (4 * np.searchsorted(places, np.append(starts, len(codes)))).tolist()
        out = [b""] * len(words)
        for n, first, stop in zip(order, bounds, bounds[1:], strict=False):
            out[n] = packed[first:stop]
        return out


def load_pieces(path: str | None = None) -> PieceTable:
    """The piece table of a SentencePiece merge model; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [n for n in range(model.get_piece_size())
             if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))]
    bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceTable([(model.id_to_piece(n), n, model.get_score(n)) for n in plain], bytes_)


def encode(docs: DataFrame, pieces: PieceTable, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the piece ids of the whole text.

    Null and empty texts have no tokens.  Characters without a piece become the
    pieces of their UTF-8 bytes.  A column named token_ids is replaced; repeated
    rows are encoded alike and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in slices(batches, ROWS_AT_ONCE):
            texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in batch[text_col].to_pylist()]
            split = [pieces.words.findall(text) for text in texts]
            if len(known) > WORDS_KEPT:
                known.clear()
            new = list(set(chain.from_iterable(split)).difference(known))
            for start in range(0, len(new), LATTICE_WORDS):
                part = new[start:start + LATTICE_WORDS]
                known.update(zip(part, pieces.encode_words(part), strict=True))
            ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32) for words in split]
            columns = [c for c in batch.schema.names if c != "token_ids"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(ids, pa.list_(pa.int32()))], [*columns, "token_ids"])

    docs = docs.drop("token_ids").withColumn(text_col, F.col(text_col).cast("string"))
    schema = docs.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, pieces: PieceTable, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text that the piece ids spell.

    Null and empty lists give an empty text, unknown ids nothing, and bytes that
    are no UTF-8 the replacement character.
    """
    spelled = {id_: text.replace(SPACE, " ").encode() for text, id_ in zip(pieces.texts, pieces.ids.tolist(), strict=True)}
    spelled |= {id_: bytes([n]) for n, id_ in enumerate(pieces.byte_ids)}
    by_id = np.full(max(spelled) + 2, b"", dtype=object)  # the last entry stands for ids out of range
    by_id[list(spelled)] = list(spelled.values())

    def text_of(ids: np.ndarray) -> str:
        known = np.where((ids >= 0) & (ids < len(by_id)), ids, len(by_id) - 1)
        return b"".join(by_id[known].tolist()).decode(errors="replace").removeprefix(" ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS_AT_ONCE):
            lists = batch[ids_col]
            texts = [text_of(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else "" for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(run, tokens.withColumn("decoded", F.lit("")).schema)


def tokenize(docs: DataFrame) -> DataFrame:
    """Token ids of every document, decoded again: doc_id, n_tokens, token_ids, round_trip.

    ``round_trip`` says whether decoding gives the text back.  It does unless the
    text holds the character that stands for a space in pieces (U+2581).
    """
    pieces = load_pieces()
    decoded = decode(encode(docs.select("doc_id", "text"), pieces), pieces)
    return decoded.select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", (F.col("decoded") == whole_text("text")).alias("round_trip")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return tokenize(table(spark, folder, "documents"))
