"""SentencePiece models served by the tokenizers library.

The model's protobuf holds its pieces with their scores and how text is normalised.  From it
the same tokenizer is rebuilt: spaces become a visible marker, one is put before the text,
and characters without a piece fall back to their bytes.  ``verify`` compares ids with those
of the SentencePiece library.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from gridspark.llm.frames import text_slices
from gridspark.llm.word_encoder import REMEMBERED, WordEncoder

MARKER = "\u2581"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _OWN = 1, 2, 3, 4


def _merges(scores: dict[str, float], ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every pair of pieces that makes a piece, best piece first."""
    found = [(-score, ids[piece[:k]], ids[piece[k:]], piece[:k], piece[k:]) for piece, score in scores.items()
             for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
    return [pair[3:] for pair in sorted(found)]


def load(path: str) -> Tokenizer:
    """The tokenizer of a SentencePiece model file, unigram or BPE."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    pieces, kind, norm = proto.pieces, proto.trainer_spec.model_type, proto.normalizer_spec
    unknown = next(i for i, p in enumerate(pieces) if p.type == _UNKNOWN)
    fallback = proto.trainer_spec.byte_fallback
    if kind == _UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    elif kind == _BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        scores = {p.piece: p.score for p in pieces if p.type in (_NORMAL, _OWN)}
        model = models.BPE(ids, _merges(scores, ids), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are served")
    tokenizer = Tokenizer(model)
    steps: list[normalizers.Normalizer] = []
    if norm.precompiled_charsmap:
        steps.append(normalizers.Precompiled(norm.precompiled_charsmap))
    if norm.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if norm.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    first = [decoders.Strip(" ", 1, 0)] if norm.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *first])
    tokenizer.add_tokens([AddedToken(p.piece, normalized=False) for p in pieces if p.type == _OWN])
    return tokenizer


def verify(path: str, texts: Iterable[str]) -> None:
    """Raise unless both libraries give the same ids and this one decodes them to the same text."""
    own, original = load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in texts:
        ids = original.encode(text)
        if own.encode(text, add_special_tokens=False).ids != ids or own.decode(ids) != original.decode(ids):
            raise ValueError(f"the rebuilt tokenizer differs from {path} on {text[:80]!r}")


class PieceEncoder(WordEncoder):
    """Encodes batches by their distinct words, on several threads.

    Words are apart only where no piece goes on after a space, as in models trained on words;
    others, and texts with runs of spaces, are encoded as a whole.
    """

    _runs = "^ |  | \\z|\x01"

    def __init__(self, path: str):
        self._tokenizer = load(path)
        self.size = self._tokenizer.get_vocab_size()
        self._known: dict[str, array] = {}
        self._spaces_count = True
        vocabulary = self._tokenizer.get_vocab()
        if any(MARKER in piece.lstrip(MARKER) for piece in vocabulary) or isinstance(self._tokenizer.model, models.Unigram):
            self._runs = "(?s)."
        self._inner = Tokenizer.from_str(self._tokenizer.to_str())
        self._inner.normalizer = normalizers.Replace(" ", MARKER)
        self._inner.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
        self._prefixed = self._tokenizer.decode([vocabulary[MARKER]]) == "" if MARKER in vocabulary else False
        self._bytes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._bytes[[i for piece, i in vocabulary.items() if len(piece) == 6 and piece.startswith("<0x")]] = True

    def _words(self, words: list[str]) -> list[array]:
        spaced = [w if w.startswith(" ") else " " + w if w else "" for w in words]
        new = [w for w in dict.fromkeys(spaced) if w not in self._known]
        found = {w: array("I", e.ids) for w, e in zip(new, self._inner.encode_batch_fast(new, add_special_tokens=False))}
        result = [self._known[w] if w in self._known else found[w] for w in spaced]
        if len(self._known) + len(found) > REMEMBERED:
            self._known.clear()
        self._known.update(found)
        return result

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """Texts of ids as ``encode`` returns them.  A piece has the same text everywhere, save that bytes
        next to each other make characters; so each distinct piece and run of bytes is decoded once."""
        ids = np.ascontiguousarray(ids, dtype=np.uint32)
        opens = ~self._bytes[ids]
        opens[1:] |= ~self._bytes[ids[:-1]]
        opens[starts[:-1][starts[:-1] < len(ids)]] = True
        cuts = np.flatnonzero(opens)
        runs = pa.Array.from_buffers(pa.large_binary(), len(cuts), [
            None, pa.py_buffer(np.r_[cuts, len(ids)].astype(np.int64) * 4), pa.py_buffer(ids)]).dictionary_encode()
        distinct = [np.frombuffer(run, np.uint32).tolist() for run in runs.dictionary.to_pylist()]
        parts = pa.array(self._inner.decode_batch(distinct, skip_special_tokens=False), pa.string()).take(runs.indices)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, starts), pa.int32()), parts), "")
        return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1) if self._prefixed else texts


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """Kept by a worker from task to task, with the words it knows."""
    return PieceEncoder(path)


def encode_and_decode(documents: DataFrame, path: str) -> DataFrame:
    """Per row of (doc_id, text): n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), decoded_chars and same_text, whether decoding gives the whole text back.  Null texts
    have no tokens and decode to an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            ids, starts = encoder.encode(texts)
            own = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
            decoded = encoder.decode(ids, starts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(x) for x in own], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64()),
                "decoded_chars": pc.utf8_length(decoded).cast(pa.int64()), "same_text": pc.equal(decoded, texts.cast(pa.string()))})

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_crc32 long, decoded_chars long, same_text boolean")
