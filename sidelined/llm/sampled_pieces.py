"""Sampled segmentations of texts into the pieces of a SentencePiece model, and their lossless decoding.

A text's possible segmentations form a lattice. Forward filtering sums the weights of all paths to each place; backward sampling then
draws one path from the end, each in proportion to its weight. The draws are hashes of the seed, the row key and the place, so a row gets the
same pieces on every run and cluster.

Drawn pieces hold spaces only at their start, or nothing else, so the lattice falls apart into one for each word with the spaces before it, and
a batch solves each distinct one once. Pieces with spaces after other characters are decoded but not drawn. A piece's weight falls with its rank in the model to the power ``sharpness``. Bytes that no piece covers use the model's byte
pieces. Defined results: null text is empty, as one lone space piece; a null key is key 0; repeated rows are cut alike.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.llm.corpus import read_corpus
from sidelined.llm.tokenizing import worker_memory
from sidelined.llm.words import BYTE_VALUES, RunHashes, mix, run_hashes, small_slices

SHARPNESS = 0.5
SEED = 7
BYTE_PENALTY = 25.0
SPACE_MARK = "▁"
_WORD = re.compile(rb" ( *[^ ]*)")


class PieceModel:
    """Pieces by hash of their bytes, with log weights; a leading space stands for the space mark."""

    def __init__(self, path: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = [b""] * model.vocab_size()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        text, ids = [], []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[3:-1], 16)])
                self.byte_ids[self.bytes_of[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.bytes_of[i] = piece.replace(SPACE_MARK, " ").encode()
                if b" " not in self.bytes_of[i].lstrip(b" "):
                    text.append(self.bytes_of[i])
                    ids.append(i)
        ends = np.cumsum([len(t) for t in text])
        data = np.frombuffer(b"".join(text), dtype=np.uint8)
        hashes = run_hashes(BYTE_VALUES[data], np.r_[0, ends[:-1]], ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids)[order]
        self.weights = -sharpness * np.log(2 + self.ids.astype(float))
        self.longest = max(len(t) for t in text)
        begins = [(end - len(t), end - len(t) + n) for t, end in zip(text, ends.tolist()) for n in range(1, len(t))]
        starts, stops = np.array(begins).T
        # Whether a piece may begin with given bytes, and whether they may be one, by the first bits of their hash.
        self.may_go_on = np.zeros(1 << 24, dtype=bool)
        self.may_go_on[run_hashes(BYTE_VALUES[data], starts, stops) >> np.uint64(40)] = True
        top, first, same = np.unique(self.hashes >> np.uint64(40), return_index=True, return_counts=True)
        self.first_piece = np.full(1 << 24, len(text), dtype=np.min_scalar_type(len(text)))
        self.first_piece[top] = first
        self.most_alike = int(same.max())

    def find(self, hashes: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes``, with their first bits ``top``, are pieces, and the places of these."""
        place = self.first_piece[top].astype(np.int64)
        some = np.flatnonzero(place < len(self.hashes))
        place, wanted = place[some], hashes[some]
        for _ in range(1, self.most_alike):  # pieces whose first bits are equal stand side by side
            place += self.hashes[place] < wanted
            np.minimum(place, len(self.hashes) - 1, out=place)
        hit = self.hashes[place] == wanted
        return some[hit], place[hit]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The text of ``ids``, without the space that encoders put in front."""
        return b"".join([self.bytes_of[i] for i in ids]).removeprefix(b" ")


def piece_model(path: str, sharpness: float) -> PieceModel:
    models = worker_memory("piece models")
    if (path, sharpness) not in models:
        models[path, sharpness] = PieceModel(path, sharpness)
    return models[path, sharpness]


def split_spaces(text: bytes) -> list[bytes]:
    """Words of a text with a space put in front, each with the spaces before it but one."""
    return _WORD.findall(b" " + text) if text[:1] == b" " or b"  " in text else text.split(b" ")


class Lattice:
    """All segmentations of distinct words; a node is a place between bytes, an edge a piece that ends there."""

    def __init__(self, words: list[bytes], model: PieceModel):
        size = np.array([len(w) + 1 for w in words])
        self.ends = np.cumsum(size) + np.arange(len(words))  # one more node than bytes for each word
        self.starts = self.ends - size
        data = np.frombuffer(b"".join([b" " + w for w in words]), dtype=np.uint8)
        word = np.repeat(np.arange(len(words)), size)
        at, stop = np.arange(len(data)), np.cumsum(size)[word]
        begin, length = [at], [np.ones(len(data), dtype=np.int64)]
        weight, piece = [np.full(len(data), -BYTE_PENALTY)], [model.byte_ids[data]]
        runs = RunHashes(BYTE_VALUES[data])
        for n in range(1, model.longest + 1):
            at = at[at + n <= stop[at]]
            hashes = runs.of(at, at + n)
            top = hashes >> np.uint64(40)
            hit, place = model.find(hashes, top)
            begin.append(at[hit])
            length.append(np.full(len(hit), n))
            weight.append(model.weights[place])
            piece.append(model.ids[place])
            at = at[model.may_go_on[top]]
        begin, length, weight, piece = map(np.concatenate, (begin, length, weight, piece))
        source = begin + word[begin]
        target = source + length

        total = np.full(int(self.ends[-1]) + 1, -np.inf)
        total[self.starts] = 0
        depth = target - self.starts[word[begin]]
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        for edges in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            np.logaddexp.at(total, target[edges], total[source[edges]] + weight[edges])

        order = np.argsort(target, kind="stable")
        self.source, self.piece, target = source[order], piece[order], target[order]
        share = np.cumsum(np.exp(total[self.source] + weight[order] - total[target]))
        new = np.r_[True, target[1:] != target[:-1]]
        first = np.maximum.accumulate(np.where(new, np.arange(len(target)), 0))
        before = np.where(first > 0, share[first - 1], 0)
        self.reach = target + np.minimum(share - before, 1)  # grows over all edges
        self.last = np.cumsum(np.bincount(target, minlength=len(total))) - 1
        self.first = np.r_[0, self.last[:-1] + 1]

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """One edge into each node."""
        edge, last, wanted = self.first[node], self.last[node], node + chance
        behind = np.arange(len(node))
        while len(behind):  # few edges lead into a node
            at = edge[behind]
            behind = behind[(self.reach[at] < wanted[behind]) & (at < last[behind])]
            edge[behind] += 1
        return edge


def sample_pieces(texts: list[bytes], keys: np.ndarray, model: PieceModel, seed: int) -> list[np.ndarray]:
    """Piece ids of every text."""
    split = [split_spaces(t) for t in texts]
    words = pa.array([w for ws in split for w in ws], pa.large_binary()).dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(ws) for ws in split])
    lattice = Lattice(words.dictionary.to_pylist(), model)
    length = (lattice.ends - lattice.starts)[word]
    begin = np.cumsum(length) - length
    first_of_text = begin[np.searchsorted(text, np.arange(len(texts)))]
    own = mix(keys.view(np.uint64) + mix(np.array([seed], dtype=np.uint64)))

    node, live, places, pieces = lattice.ends[word], np.arange(len(word)), [], []
    while len(live):
        place = begin[live] + node - lattice.starts[word[live]]
        draw = mix(own[text[live]] ^ mix((place - first_of_text[text[live]]).astype(np.uint64)))
        edge = lattice.draw(node, (draw >> np.uint64(11)) * 2.0**-53)
        places.append(place)
        pieces.append(lattice.piece[edge])
        node = lattice.source[edge]
        more = node > lattice.starts[word[live]]
        live, node = live[more], node[more]
    places = np.concatenate(places)
    order = np.argsort(places)
    cuts = np.searchsorted(places[order], first_of_text[1:], "right")
    return np.split(np.concatenate(pieces)[order].astype(np.int32), cuts)


def encode_documents(docs: DataFrame, path: str, seed: int = SEED, sharpness: float = SHARPNESS) -> DataFrame:
    """One row per document: doc_id, pieces (ids), and restored, whether decoding them gives the text back."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path, sharpness)
        for batch in small_slices(batches, "text"):
            texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
            found = sample_pieces(texts, batch["doc_id"].fill_null(0).to_numpy(), model, seed)
            offsets = pa.array(np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32))
            restored = [model.decode(x.tolist()) == t for x, t in zip(found, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found))), pa.array(restored)],
                names=["doc_id", "pieces", "restored"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, pieces array<int>, restored boolean"
    )


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, pieces), whichever encoder of the model made the ids.

    Null pieces give null text; bytes that are no UTF-8 become replacement characters.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path, SHARPNESS)
        for batch in batches:
            texts = [model.decode(x.as_py()).decode(errors="replace") if x.is_valid else None for x in batch["pieces"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(rows, "doc_id long, text string")


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode_documents(
        read_corpus(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
