"""SentencePiece encoding with N-best segmentation, and decoding.

The piece lattice of a text falls apart at the spaces, since no piece of the vocabulary has one
behind another character.  Each stretch is searched once: a forward Viterbi pass gives the best
score up to every position, and these scores are the exact heuristic of a backward A* search that
yields segmentations from the best downwards.  Characters outside the vocabulary become bytes.

Texts are encoded in blocks.  The distinct stretches of a block are found by their hashes, and only
those that the task has not met before are searched, short ones all at once; ids, scores and losses of
whole texts are then put together with array operations.
"""

from __future__ import annotations

import heapq
import math
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfstream.llm.text import BLOCK_BYTES, gives_back, mix, prefix_sums, row_blocks, short_batches, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED = 500_000  # stretches whose segmentations a task keeps
TEXT_BYTES = 1 << 19  # of texts that are put together at once
SHORT = 48  # bytes of stretches that are searched together
_SPACE = ord(" ")


@dataclass
class Pieces:
    """A vocabulary: ids and scores by piece (with plain spaces; empty for mere beginnings of pieces), and the bytes that each id stands for."""

    ids: dict[str, tuple]
    bytes_ids: list[int]
    spelled: list[bytes]
    unknown: float

    @classmethod
    def load(cls, model: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model)
        ids, low, spelled, byte_ids = {}, 0.0, [], [0] * 256
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i):
                spelled.append(b"")
            else:
                text = piece.replace("▁", " ")
                ids[text] = (i, sp.get_score(i))
                low = min(low, sp.get_score(i)) if sp.get_score(i) > -1e8 else low
                spelled.append(text.encode())
        for piece in list(ids):
            for end in range(1, len(piece)):
                ids.setdefault(piece[:end], ())
        return cls(ids, byte_ids, spelled, low - 10)

    def lattice(self, text: str) -> tuple[list[float], list[list[tuple]]]:
        """Best score up to every position, and the pieces that end there as (score up to their end, start, id)."""
        size, get = len(text), self.ids.get
        best, edges = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)]
        for start in range(size):
            before, end = best[start], start + 1
            piece = get(text[start])
            if not piece:
                total = before + self.unknown
                edges[end].append((total, start, -1))
                if total > best[end]:
                    best[end] = total
            while piece is not None:  # else no piece begins like this
                if piece:
                    total = before + piece[1]
                    edges[end].append((total, start, piece[0]))
                    if total > best[end]:
                        best[end] = total
                if end == size:
                    break
                end += 1
                piece = get(text[start:end])
        return best, edges

    def spell(self, text: str, path: list[tuple[int, int]]) -> array:
        """The ids of a path of (id, start); characters without a piece become bytes."""
        found = array("i")
        for piece, start in path:
            if piece >= 0:
                found.append(piece)
            else:
                found.extend([self.bytes_ids[x] for x in text[start].encode("utf-8", "surrogatepass")])
        return found

    def segmentations(self, text: str, n: int) -> list[tuple[float, array]]:
        """The ``n`` best segmentations of a stretch with their scores, best first."""
        size = len(text)
        best, edges = self.lattice(text)
        out, count = [], 0
        heap: list[tuple] = [(0.0, 0, size, None)]  # loss against the best score, tie-break, position, pieces behind it
        while heap and len(out) < n:
            loss, _, at, path = heapq.heappop(heap)
            while at:  # the best way back costs nothing, so only the other ways are queued
                top, follow = best[at], None
                for total, start, piece in edges[at]:
                    if total == top and follow is None:
                        follow = (piece, start)
                    else:
                        count += 1
                        heapq.heappush(heap, (loss + top - total, count, start, ((piece, start), path)))
                path, at = (follow, path), follow[1]
            steps = []
            while path:
                step, path = path
                steps.append(step)
            out.append((best[size] - loss, self.spell(text, steps)))
        return out

    @cached_property
    def single(self) -> np.ndarray:
        """For every byte whether it is a character that no longer piece contains, so that texts fall apart around it."""
        inside = {c for piece in self.ids if len(piece) > 1 for c in piece}
        return np.array([b < 128 and b != _SPACE and chr(b) not in inside for b in range(256)])

    @cached_property
    def beginnings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of all beginnings of pieces in bytes, their ids (-1 for mere beginnings) and scores, and a bitmap of hashes."""
        known = [(text.encode("utf-8", "surrogatepass"), *piece) for text, piece in self.ids.items() if piece]
        size = np.array([len(text) for text, _, _ in known])
        begin = np.cumsum(size) - size
        sums, inverses = prefix_sums(np.frombuffer(b"".join(text for text, _, _ in known), np.uint8))
        start = np.repeat(begin, size)
        end = np.arange(1, len(start) + 1)
        whole = end == np.repeat(begin + size, size)
        ids, scores = (np.repeat([k[i] for k in known], size) for i in (1, 2))
        order = np.lexsort([~whole, hashes := mix((sums[end] - sums[start]) * inverses[start])])
        first = order[np.append(True, np.diff(hashes[order]) != 0)]
        maybe = np.zeros(1 << 22, bool)
        maybe[(hashes >> np.uint64(42)).astype(np.int64)] = True
        return hashes[first], np.where(whole[first], ids[first], -1), scores[first], maybe

    def search_short(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the best segmentations of many short stretches end to end, their numbers, scores, and what the second best lose.

        This is the forward pass for all stretches at once, with the best two ways to every position.  The
        backward search leaves the best path first where the second way costs least.
        """
        hashes, ids, scores, maybe = self.beginnings
        size = ends - starts
        begin = np.cumsum(size) - size
        owner = np.repeat(np.arange(len(size)), size)
        text = raw[np.arange(len(owner)) + (starts - begin)[owner]]
        stop = (begin + size)[owner]
        sums, inverses = prefix_sums(text)
        lead = (text & 0xC0) != 0x80
        at, length, edges, alone = np.flatnonzero(lead), 1, [], np.zeros(len(text), bool)
        width = 1 + (text >= 0xC0).astype(np.int64) + (text >= 0xE0) + (text >= 0xF0)
        while len(at):
            own = mix((sums[at + length] - sums[at]) * inverses[at])
            some = maybe[(own >> np.uint64(42)).astype(np.int64)]
            at, own = at[some], own[some]
            number = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            real = hashes[number] == own
            at, number = at[real], number[real]
            piece = ids[number] >= 0
            edges.append((at[piece], np.full(piece.sum(), length), scores[number[piece]], ids[number[piece]]))
            alone[at[piece & (width[at] == length)]] = True
            at = at[at + length < stop[at]]
            length += 1
        odd = np.flatnonzero(lead & ~alone)
        edges.append((odd, width[odd], np.full(len(odd), self.unknown), np.full(len(odd), -1)))
        at, length, score, piece = map(np.concatenate, zip(*edges, strict=True))

        group = (at - begin[owner[at]]) * (1 << 16) + length
        order = np.argsort(group, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(order))
        node, length, score, piece = (at + owner[at])[order], length[order], score[order], piece[order]  # one more position than bytes
        best, second = np.full(len(text) + len(size), -np.inf), np.full(len(text) + len(size), -np.inf)
        best[begin + np.arange(len(size))] = 0
        back, used = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):  # edges of one start and length never meet
            to, total = node[a:b] + length[a], best[node[a:b]] + score[a:b]
            before = best[to]
            second[to] = np.maximum(second[to], np.minimum(before, total))
            better = total > before
            won = to[better]
            best[won], used[won], back[won] = total[better], piece[a:b][better], length[a]

        end = begin + size + np.arange(len(size))
        final, loss, path = best[end], np.full(len(size), np.inf), np.zeros(len(best), bool)
        which, here = np.arange(len(size)), end
        while len(which):
            path[here] = True
            loss[which] = np.minimum(loss[which], best[here] - second[here])
            here = here - back[here]
            further = here > (begin + np.arange(len(size)))[which]
            which, here = which[further], here[further]
        taken = np.flatnonzero(path)
        of = np.searchsorted(end, taken)
        count = np.where(used[taken] < 0, back[taken], 1)
        row = np.repeat(np.arange(len(taken)), count)
        byte = (taken - back[taken] - of)[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
        out = np.where(used[taken][row] < 0, np.array(self.bytes_ids)[text[byte]], used[taken][row])
        return out.astype(np.int32), np.bincount(of, count, len(size)).astype(np.int64), final, loss

    def decode(self, ids) -> str:
        """The text that ids stand for, without the space that encoding puts in front."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


class Searched:
    """The stretches searched so far, by hash: ids of the best segmentation, its score, and what the second best loses (infinity if there is none)."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.entry = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.begin, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        self.score, self.loss = np.empty(0), np.empty(0)

    def find(self, hashes: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The entries of sorted distinct ``hashes``, each of the stretch between a start and an end in ``raw``."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero((np.append(self.hashes, np.uint64(0))[at] != hashes) | (at == len(self.hashes)))
        if len(new):
            short = ends[new] - starts[new] <= SHORT
            order = np.concatenate([new[short], new[~short]])
            ids, sizes, scores, losses = ([x] for x in self.pieces.search_short(raw, starts[new[short]], ends[new[short]]))
            for k in new[~short].tolist():
                (score, own), *second = self.pieces.segmentations(_spell(raw, starts[k], ends[k]), 2)
                ids.append(np.frombuffer(own, np.int32))
                sizes.append([len(own)])
                scores.append([score])
                losses.append([score - second[0][0] if second else math.inf])
            entry = np.empty(len(hashes), np.int64)
            entry[order] = len(self.score) + np.arange(len(order))
            self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(np.concatenate(sizes))])
            self.ids = np.concatenate([self.ids, *ids])
            self.score, self.loss = np.concatenate([self.score, *scores]), np.concatenate([self.loss, *losses])
            self.entry = np.insert(self.entry, at[new], entry[new])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            at = np.searchsorted(self.hashes, hashes)
        return self.entry[at]


def _spell(raw: np.ndarray, start: int, end: int) -> str:
    return raw[start:end].tobytes().decode("utf-8", "surrogatepass")


def _stretch_starts(raw: np.ndarray, offsets: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Where stretches begin: at texts, at spaces behind other characters, and around single characters."""
    space, alone = raw == _SPACE, single[raw]
    start = space | alone
    start[1:] &= ~space[:-1] | alone[1:]
    start[1:] |= alone[:-1]
    start[offsets[:-1]] = True
    return np.flatnonzero(start)


def _stretch_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of all stretches, with working memory for a block of them."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        sums, inverses = prefix_sums(raw[starts[i] : ends[j - 1]])
        a, b = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = mix((sums[b] - sums[a]) * inverses[a])
        i = j
    return out


def best_of_texts(searched: Searched, texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[tuple[float, np.ndarray]]]]:
    """Ids of the best segmentations of all texts end to end, their offsets and scores, and for each text the ``n - 1`` next best.

    Only the ``n - 1`` stretches of a text whose second best loses least can differ from their best.
    """
    raw, offsets = text_bytes(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("", pa.large_string())))
    if not len(raw):
        return np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0), []
    starts = _stretch_starts(raw, offsets, searched.pieces.single)
    ends = np.append(starts[1:], len(raw))

    hashes, example, which = np.unique(_stretch_hashes(raw, starts, ends), return_index=True, return_inverse=True)
    entry = searched.find(hashes, raw, starts[example], ends[example])[which]
    begin, size = searched.begin[entry], searched.begin[entry + 1] - searched.begin[entry]
    place = np.append(0, np.cumsum(size))
    ids = searched.ids[np.repeat(begin - place[:-1], size) + np.arange(place[-1])]
    of_text = np.searchsorted(starts, offsets)
    scores = np.add.reduceat(searched.score[entry], of_text[:-1])
    further = []
    if n > 1:
        loss = searched.loss[entry]
        for t, (a, b) in enumerate(zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True)):
            least = [int(np.argmin(loss[a:b]))] if n == 2 else np.argsort(loss[a:b], kind="stable")[: n - 1].tolist()
            merged: list[tuple[float, tuple]] = [(0.0, ())]
            for k in sorted(a + k for k in least if loss[a + k] < math.inf):
                options = searched.pieces.segmentations(_spell(raw, starts[k], ends[k]), n)
                merged = heapq.nsmallest(n, ((x + options[0][0] - y, (*c, (k, o))) for x, c in merged for y, o in options), key=lambda m: m[0])
            other = []
            for lost, changes in merged[1:]:
                parts, done = [], place[a]
                for k, o in changes:
                    parts += [ids[done : place[k]], np.frombuffer(o, np.int32)]
                    done = place[k + 1]
                other.append((scores[t] - lost, np.concatenate([*parts, ids[done : place[b]]])))
            further.append(other)
    return ids, place[of_text], scores, further


def _starts(lists: list) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32))


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(_starts(ids), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encode_documents(documents: DataFrame, model: str | None = None, keep_text: bool = False, n: int = 2) -> DataFrame:
    """``doc_id``, ``pieces`` (ids), ``score`` and ``others`` of every document; with ``keep_text`` also ``text`` and what the ids decode to.

    ``pieces`` is the best segmentation of the text, and ``others`` are the ``n - 1`` next best
    with their scores, best first; fewer if the text has no more.  A null text
    is encoded as an empty one, which has one piece, the leading space.
    """
    pieces = Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    _ = pieces.beginnings, pieces.single  # derived once here instead of in every worker
    short_batches(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(pieces)

    @gives_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = Searched(sent.value)
        for whole in batches:
            for b in row_blocks(whole, "text", TEXT_BYTES):
                ids, at, scores, further = best_of_texts(searched, b.column("text"), n)
                further = further or [[]] * b.num_rows
                others = [o for c in further for o in c]
                next_best = pa.StructArray.from_arrays([_lists([x for _, x in others]), pa.array([score for score, _ in others], pa.float64())], ["pieces", "score"])
                columns = [b.column("doc_id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)), pa.array(scores), pa.ListArray.from_arrays(_starts(further), next_best)]
                if keep_text:
                    columns += [b.column("text"), pa.array([sent.value.decode(ids[i:j].tolist()) for i, j in zip(at[:-1], at[1:], strict=True)], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, pieces array<int>, score double, others array<struct<pieces:array<int>,score:double>>" + ", text string, decoded string" * keep_text
    names = [c.split()[0] for c in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(run, schema)
