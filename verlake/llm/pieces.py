"""Encoding and decoding with a merge-based SentencePiece vocabulary.

Every prefix of a text has one last token in the text's encoding.  It is the
only vocabulary piece that ends there and is compatible with the last token
of the prefix before it; two tokens are compatible if their joint text
encodes to just these two.  So one pass over the automaton's matches fills a
table of last tokens, and the ids are read off from the end backwards.  The
time is linear in the text, whatever its words look like.

No piece has a space mark after another character, so a text falls apart at
each space that follows another character, and the parts, mostly single
words, are encoded once and remembered.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from verlake.llm.batches import filled, map_batches, text_slices

SPACE = "▁"
MODEL = "piece_bpe_32k.model"


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class Pieces:
    """A vocabulary: its pieces with their merge scores, and the ids of single bytes.

    Small (some 32,000 short texts), so it travels to the tasks with the code
    that uses it; automaton and caches are built where they are used.
    ``remembered`` bounds each cache; a full cache starts afresh.
    """

    def __init__(self, model_file: str, remembered: int = 300_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.score = [model.get_score(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.byte = {int(self.text[i][3:5], 16): i for i in special if model.is_byte(i)}
        self.ids = {self.text[i]: i for i in ids if i not in special}
        self.remembered = remembered

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("text", "score", "byte", "ids", "remembered")}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for text, i in self.ids.items():
            found.add_word(text, (i, len(text)))
        found.make_automaton()
        return found

    @cached_property
    def characters(self) -> frozenset[str]:
        return frozenset(x for x in self.ids if len(x) == 1)

    @cached_property
    def _compatible(self) -> dict[int, bool]:
        return {}

    @cached_property
    def _known(self) -> dict[str, tuple[str, str, int]]:
        return {}

    @cached_property
    def _value_of_byte(self) -> dict[int, int]:
        return {i: b for b, i in self.byte.items()}

    @cached_property
    def _histories(self) -> dict[int, tuple[bool, list, list]]:
        return {}

    def merges(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """The merge rule itself: join the best-scored pair, leftmost first, until none is left.

        Returns the parts at the end, and for each merge its score with the
        first and last part before it.
        """
        parts, steps = list(text), []
        while len(parts) > 1:
            pairs = [(self.score[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not pairs:
                break
            score, k = max(pairs)
            steps.append((score, parts[0], parts[-1]))
            parts[-k : 2 - k] = [parts[-k] + parts[1 - k]]
        return parts, steps

    def _history(self, token: int) -> tuple[bool, list, list]:
        """Whether the token encodes to itself; its first and last part over time, with the next merge's score."""
        if (found := self._histories.get(token)) is None:
            text = self.text[token]
            parts, steps = self.merges(text)
            steps.append((-math.inf, text, text))
            found = self._histories[token] = parts == [text], [(s, a) for s, a, _ in steps], [(s, b) for s, _, b in steps]
        return found

    def _stay_apart(self, before: int, token: int) -> bool:
        """Replay both tokens' merges side by side; they stay apart unless a merge across their border comes first."""
        (left_ok, _, left), (right_ok, right, _) = self._history(before), self._history(token)
        if not (left_ok and right_ok):
            return False
        i = j = 0
        while True:
            (left_score, a), (right_score, b) = left[i], right[j]
            across = self.ids.get(a + b)
            if across is not None and self.score[across] > left_score and self.score[across] >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def compatible(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: stand first) in an encoding."""
        return self._history(token)[0] if before < 0 else self._stay_apart(before, token)

    def _encode_known(self, text: str) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        last[0] = (-1, 0)
        known, many = self._compatible, len(self.text)
        for end, token in self.automaton.iter(text):
            if last[end + 1] is None and (before := last[end + 1 - token[1]]) is not None:
                pair = before[0] * many + token[0]
                if (ok := known.get(pair)) is None:
                    if len(known) >= 2 * self.remembered:
                        known.clear()
                    ok = known[pair] = self.compatible(before[0], token[0])
                if ok:
                    last[end + 1] = token
        out, at = [], len(text)
        while at:
            token, size = last[at]
            out.append(token)
            at -= size
        return out[::-1]

    def encode_part(self, text: str) -> list[int]:
        """Ids of one part (space marks already in place); characters outside the vocabulary become bytes."""
        if self.characters.issuperset(text):
            return self._encode_known(text)
        out, start = [], 0
        for k, x in enumerate(text):
            if x not in self.characters:
                out += self._encode_known(text[start:k])
                out += [self.byte[b] for b in x.encode()]
                start = k + 1
        return out + self._encode_known(text[start:])

    def decode_part(self, ids: list[int]) -> str:
        """Text of ids, space marks as spaces; runs of byte tokens are read as UTF-8."""
        value = self._value_of_byte
        if not any(i in value for i in ids):
            return "".join([self.text[i] for i in ids]).replace(SPACE, " ")
        return b"".join(bytes([value[i]]) if i in value else self.text[i].replace(SPACE, " ").encode() for i in ids).decode(errors="replace")

    def coded(self, part: str) -> tuple[str, str, int]:
        """A part's ids as comma-joined decimals, the text decoded from them, and their number."""
        known = self._known
        if (found := known.get(part)) is None:
            ids = self.encode_part(SPACE + part)
            found = ",".join(map(str, ids)), self.decode_part(ids), len(ids)
            if len(part) <= 64:
                if len(known) >= self.remembered:
                    known.clear()
                known[part] = found
        return found

    def round_trip(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """For each text its ids as comma-joined decimals, the text decoded from them, and their number.

        The first space of each run starts a part; the others become space
        marks, which stay with what follows.
        """
        whole = filled(texts)
        marked = pc.replace_substring(pc.replace_substring_regex(whole, "^ ", SPACE), "  ", f" {SPACE}")
        lists = pc.split_pattern(pc.replace_substring(marked, f"{SPACE} ", SPACE * 2), " ")
        parts = lists.flatten().dictionary_encode()
        coded = [self.coded(x) for x in parts.dictionary.to_pylist()]
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
        joined = lambda k, by: pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array([x[k] for x in coded], pa.string()).take(parts.indices)), by)
        sizes = np.array([x[2] for x in coded] or [0], dtype=np.int64)[parts.indices.to_numpy(zero_copy_only=False)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        empty = pc.equal(pc.binary_length(whole), 0)
        n = np.where(empty.to_numpy(zero_copy_only=False), 0, total[starts[1:]] - total[starts[:-1]])
        nothing = pa.scalar("", pa.string())
        return pc.if_else(empty, nothing, joined(0, ",")), pc.if_else(empty, nothing, pc.utf8_slice_codeunits(joined(1, ""), 1)), n


def encode_documents(docs: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids and the text decoded from them.

    Returns the key, ``ids`` (comma-joined decimals) and ``decoded``.  A null
    text counts as empty and has no ids.  Other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 20):
            ids, decoded, _ = pieces.round_trip(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc"), ids.cast(pa.string()), decoded.cast(pa.string())], ["doc", "ids", "decoded"])

    rows = docs.select(docs[key].alias("doc"), docs[text].cast("string").alias("text"))
    return map_batches(rows, work, f"doc {docs.schema[key].dataType.simpleString()}, ids string, decoded string").withColumnRenamed("doc", key)


def digest_documents(docs: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of its decoded text.

    As :func:`encode_documents`, but only the digests leave the tasks, for
    comparing two encodings of a corpus without moving either.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 20):
            ids, decoded, n = pieces.round_trip(part.column("text"))
            digests = [pa.array([hashlib.sha256(x).hexdigest() for x in column.cast(pa.large_binary()).to_pylist()], pa.string()) for column in (ids, decoded)]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(n), *digests], ["doc", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(docs[key].alias("doc"), docs[text].cast("string").alias("text"))
    return map_batches(rows, work, f"doc {docs.schema[key].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("doc", key)
