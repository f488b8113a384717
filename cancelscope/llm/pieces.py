"""SentencePiece encoding and decoding as shortest paths through a transducer.

A model file is compiled into three parts: its normaliser, an acceptor of its
pieces and byte fallback for characters without a piece.  Composing them with
a text gives a lattice whose states are text positions and whose arcs are
pieces; the path of least total weight is the encoding.

In a unigram model an arc weighs minus its piece's log-probability.  In a
byte-pair model the merge order decides instead: an encoding is the one path
on which every two neighbouring pieces would stay apart if merged on their
own.  Arcs that break this rule weigh infinity, which leaves one path.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
# What a worker remembers between texts: short segments, and whether two pieces stay apart.
CACHED_SEGMENTS = 250_000
CACHED_LENGTH = 40


class PieceTransducer:
    """A compiled SentencePiece model.  ``encode`` and ``decode`` work on whole texts."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        self.merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep characters and white space as they are can be compiled")
        self.prefix = " " if spec.add_dummy_prefix else ""
        pieces = list(enumerate(proto.pieces))
        self.ids = {p.piece: i for i, p in pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.scores = {p.piece: p.score for _, p in pieces if p.piece in self.ids}
        self.unknown = next(i for i, p in pieces if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in pieces if p.type == kinds.BYTE}
        self.output = [b""] * len(pieces)
        for i, p in pieces:
            if p.type == kinds.BYTE:
                self.output[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type not in (kinds.CONTROL, kinds.UNKNOWN):
                self.output[i] = p.piece.replace(SPACE, " ").encode()
        self.output[self.unknown] = b" \xe2\x81\x87 "
        self.beginnings = {p[:i] for p in self.ids for i in range(1, len(p))}
        self.worst = min(self.scores.values(), default=0.0) - 10.0
        # Segments can be encoded alone where no piece reaches across their border.
        latin = "A-Za-zÀ-ÖØ-öø-ɏ"
        letter, other = f"[{latin}]", f"[^{latin}{SPACE}\n]"
        patterns = (
            (f"{SPACE}*(?:{letter}+|{other}+)|\n|{SPACE}+", f"[^{SPACE}]{SPACE}|.\n|\n.|{letter}{other}|{other}{letter}"),
            (f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+", f"[^{SPACE}]{SPACE}|.\n|\n."),
        )
        fitting = (segment for segment, crossing in patterns if not any(map(re.compile(crossing, re.DOTALL).search, self.ids)))
        self.segments = re.compile(next(fitting, r"[\s\S]+")).findall
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from single characters ends in these two pieces."""
        if len(self.apart) >= CACHED_SEGMENTS:
            self.apart.clear()
        apart = self.apart[left, right] = self._merged(left + right) == [p for p in (left, right) if p]
        return apart

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts

    def _arcs(self, text: str, start: int) -> list[str]:
        """Pieces that begin at a position, shortest first; a character without one stands for itself."""
        beginnings, scores, end = self.beginnings, self.scores, start + 1
        piece = text[start:end]
        arcs = [piece]
        while piece in beginnings and end < len(text):
            end += 1
            piece = text[start:end]
            if piece in scores:
                arcs.append(piece)
        return arcs

    def _shortest_path(self, text: str) -> list[str]:
        """The pieces on the path of least total weight through the lattice of ``text``."""
        if self.merges:
            return self._finite_path(text)
        best: list[tuple[float, int]] = [(0.0, 0)] + [(np.inf, 0)] * len(text)
        for start in range(len(text)):
            for piece in self._arcs(text, start):
                end = start + len(piece)
                best[end] = min(best[end], (best[start][0] - self.scores.get(piece, self.worst), start))
        parts, end = [], len(text)
        while end:
            parts.append(text[best[end][1] : end])
            end = best[end][1]
        return parts[::-1]

    def _finite_path(self, text: str) -> list[str]:
        """The one path of finite weight, on which neighbours stay apart, searched depth first.

        Whether a path can go on depends on its position and last piece only,
        so each such state is left at most once.
        """
        apart, parts, at, left = self.apart, [""], 0, set()
        arcs = [self._arcs(text, 0)]
        while at < len(text):
            if arcs[-1]:
                piece = arcs[-1].pop()
                pair = (parts[-1], piece)
                if (apart[pair] if pair in apart else self._stay_apart(*pair)) and (at, piece) not in left:
                    parts.append(piece)
                    at += len(piece)
                    arcs.append(self._arcs(text, at) if at < len(text) else [])
            else:
                arcs.pop()
                piece = parts.pop()
                at -= len(piece)
                left.add((at, piece))
        return parts[1:]

    def _segment(self, segment: str) -> bytes:
        out: list[int] = []
        for piece in self._shortest_path(segment):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out += [self.bytes[b] for b in piece.encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        ids = np.array(out, np.int32).tobytes()
        if len(self.known) >= CACHED_SEGMENTS:
            self.known.clear()
        if len(segment) <= CACHED_LENGTH:
            self.known[segment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        known, segments = self.known, self.segments((self.prefix + text).replace(" ", SPACE))
        try:
            return b"".join([known[s] for s in segments])
        except KeyError:
            return b"".join([known.get(s) or self._segment(s) for s in segments])

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids spell."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[len(self.prefix) :] if text.startswith(self.prefix) else text


_compiled: dict[str, PieceTransducer] = {}


def _transducer(name: str) -> PieceTransducer:
    """The model shipped to this worker, compiled once per worker process."""
    if name not in _compiled:
        with open(SparkFiles.get(name), "rb") as file:
            _compiled[name] = PieceTransducer(file.read())
    return _compiled[name]


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Adds ``piece_ids``, the pieces of a text column, and ``decodes``, whether they spell it again.

    A null text has null ids and an empty text has none; both decode.  All
    columns stay; existing columns of the two names are replaced.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    kept = [c for c in docs.columns if c not in ("piece_ids", "decodes")]
    source = docs.select(*kept)
    schema = source.withColumns({"piece_ids": F.lit(None).cast("array<int>"), "decodes": F.lit(None).cast("boolean")}).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _transducer(name)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(kept.index(text)).to_pylist()
                packed = [pieces.encode(t or "") for t in texts]
                ids = np.frombuffer(b"".join(packed), np.int32)
                ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])
                spelled = [t is None or pieces.decode(ids[a:b]) == t for t, a, b in zip(texts, ends, ends[1:])]
                offsets = pa.array(ends.astype(np.int32), mask=np.array([t is None for t in texts] + [False]))
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(spelled)], names=[*kept, "piece_ids", "decodes"])

    return source.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that a column of piece ids spells; null ids give a null text."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    @F.pandas_udf("string")
    def spell(column: pd.Series) -> pd.Series:
        pieces = _transducer(name)
        return column.map(lambda x: None if x is None else pieces.decode(np.asarray(x, np.int32)))

    return encoded.withColumn(text, spell(F.col(ids)))


def default_model() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether they decode to the same text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, default_model()).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decodes")
