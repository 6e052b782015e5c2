"""SentencePiece segmentation lattices and n-best path search.

A forward Viterbi pass computes the best score of every prefix. A backward A* search uses these as
an exact heuristic, so it finds paths in score order without exploring dead ends (Nagata, 1994).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from flockmap.functions.arrays import (
    indices_by_key,
    indices_within_groups,
    to_list_array,
)

# SentencePiece's space marker, its surface form for the unknown piece, and its score penalty for
# an unknown character, relative to the rarest piece.
_SPACE = "\u2581".encode()
_UNKNOWN = " \u2047 ".encode()
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """The pieces of a SentencePiece model, with their log probabilities as ``scores``.

    BPE models store merge ranks instead, which cannot be summed along a path, so the ranks are
    converted to probabilities using Zipf's law.
    """

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        self.surfaces = []
        self.ordinary = []
        self._byte_ids = np.full(256, -1)
        for piece in range(model.get_piece_size()):
            surface = model.id_to_piece(piece).encode().replace(_SPACE, b" ")
            if model.is_byte(piece):
                surface = bytes([int(surface[1:-1], 16)])
                self._byte_ids[surface[0]] = piece
            elif model.is_unknown(piece) or model.is_control(piece):
                surface = _UNKNOWN if model.is_unknown(piece) else b""
            elif not model.is_unused(piece):
                self.ordinary.append(piece)
            self.surfaces.append(surface)

        scores = np.array(model.get_score(self.ordinary))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(self.surfaces), scores.min() - _UNKNOWN_PENALTY)
        self.scores[self.ordinary] = scores

        nodes = {b"": 0}
        for surface in (self.surfaces[piece] for piece in self.ordinary):
            for length in range(1, len(surface) + 1):
                nodes.setdefault(surface[:length], len(nodes))
        # Store the trie as a hash table that maps (parent index, last byte) to a node index.
        self._trie = pd.Index(
            [nodes[path[:-1]] << 8 | path[-1] if path else -1 for path in nodes]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[self.surfaces[piece]] for piece in self.ordinary]] = (
            self.ordinary
        )
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [path[-2] << 8 | path[-1] for path in nodes if len(path) > 1]
        ] = False
        self._prefix = self.normalize(b"a").removesuffix(b"a")
        self._spellings = pa.array(self.surfaces, pa.binary())

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's normalization and replace space markers with plain spaces."""
        return (self._model.normalize(text) or b"").replace(_SPACE, b" ")

    def words(self, texts: list[bytes]) -> pa.ListArray:
        """Normalize each text and split it at character boundaries that no piece can span.

        For most models, this splits before spaces and around digits, punctuation and ideographs.
        """
        normalized = [self.normalize(text) for text in texts]
        data = b"".join(normalized)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.zeros(len(data) + 1, bool)
        codes = np.frombuffer(data, np.uint8).astype(np.uint16)
        is_boundary[1:-1] = self._never_joined[codes[:-1] << 8 | codes[1:]] & (
            codes[1:] & 0xC0 != 0x80
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.BinaryArray.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return to_list_array(
            words, np.diff(np.searchsorted(word_offsets, text_offsets))
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to text, mapping out-of-vocabulary ids to the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        surfaces = to_list_array(
            self._spellings.take(valid_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = pc.binary_join(surfaces, b"").to_pylist()
        return [text.removeprefix(self._prefix) for text in texts]

    def edges(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the start, end and id of every piece matched in ``data``.

        ``max_lengths`` limits the match length at each start position. Out-of-vocabulary characters
        use byte fallback, or the unknown piece if the model has no byte pieces.
        """
        matches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._trie.get_indexer(nodes << 8 | data[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            pieces = self._piece_at[nodes]
            match_starts = starts[pieces >= 0]
            matches.append([match_starts, match_starts + length, pieces[pieces >= 0]])
            can_extend = max_lengths[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unmatched = np.zeros(len(data), np.int64)
        unmatched[char_starts] = np.diff(char_starts, append=len(data))
        for length, (match_starts, _, _) in enumerate(matches[:4], start=1):
            unmatched[match_starts[unmatched[match_starts] == length]] = 0
        char_starts = np.flatnonzero(unmatched)
        if self._byte_ids.min() >= 0:
            positions = np.repeat(
                char_starts, unmatched[char_starts]
            ) + indices_within_groups(unmatched[char_starts])
            matches.append([positions, positions + 1, self._byte_ids[data[positions]]])
        else:
            unknown_ids = np.full(len(char_starts), self._model.unk_id())
            matches.append(
                [char_starts, char_starts + unmatched[char_starts], unknown_ids]
            )
        return np.concatenate(matches, axis=1)


class Lattice:
    """The concatenated lattices of a batch of words, scored in one vectorized forward pass.

    Nodes are byte positions. An edge's ``loss`` is the score of the best path to its end node minus
    the score of the best path that reaches that node through the edge.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.BinaryArray):
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        offset_in_word = indices_within_groups(lengths)
        edges = vocabulary.edges(data, np.repeat(lengths, lengths) - offset_in_word)
        self.starts, self.ends, self.pieces = edges[
            :, np.argsort(edges[1], kind="stable")
        ]
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])

        self.forward = np.full(len(data) + 1, -np.inf)
        self.forward[0] = 0
        # Every word starts from node 0, so its scores do not depend on the words around it.
        source_nodes = np.where(offset_in_word[self.starts] == 0, 0, self.starts)
        path_scores = vocabulary.scores[self.pieces]
        for edge_ids in indices_by_key(offset_in_word[self.ends - 1]).values():
            path_scores[edge_ids] += self.forward[source_nodes[edge_ids]]
            np.maximum.at(self.forward, self.ends[edge_ids], path_scores[edge_ids])
        self.loss = self.forward[self.ends] - path_scores

    def best_paths(self) -> pa.StructArray:
        """Return each word's best path: ``ids``, ``score`` and ``margin`` over the second best."""
        best_edge = np.zeros(len(self.forward), np.int64)
        np.maximum.at(
            best_edge, self.ends[self.loss == 0], np.flatnonzero(self.loss == 0)
        )
        on_path = np.zeros(len(self.forward), bool)
        nodes = self.bounds[1:]
        word_starts = self.bounds[:-1]
        while len(nodes):
            on_path[nodes] = True
            nodes = self.starts[best_edge[nodes]]
            nodes, word_starts = (
                nodes[nodes > word_starts],
                word_starts[nodes > word_starts],
            )

        in_edges = np.flatnonzero(on_path[self.ends])
        word_index = np.searchsorted(self.bounds, self.ends[in_edges]) - 1
        is_best = best_edge[self.ends[in_edges]] == in_edges
        margin = np.full(len(self.bounds) - 1, np.inf)
        np.minimum.at(margin, word_index[~is_best], self.loss[in_edges[~is_best]])
        lengths = np.bincount(word_index[is_best], minlength=len(margin))
        ids = to_list_array(self.pieces[in_edges[is_best]].astype(np.int32), lengths)
        columns = [ids, self.forward[self.bounds[1:]], margin]
        return pa.StructArray.from_arrays(columns, ["ids", "score", "margin"])

    def paths(
        self, first_word: int, n_words: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the total loss and per-word ids of each path through consecutive words, best first.

        A* ranks a partial path by its score plus the forward score at its node, which equals the
        best score minus the accumulated loss. Ties are explored depth first, starting with the
        Viterbi edge.
        """
        bounds = self.bounds[first_word : first_word + n_words + 1].tolist()
        first_edge, starts, ends, pieces, losses = self._as_lists
        heap = [(0.0, 0, bounds[-1], None)]
        tiebreaker = count(-1, -1)
        while heap:
            loss, _, node, path = heapq.heappop(heap)
            if node > bounds[0]:
                for edge in range(first_edge[node], first_edge[node + 1]):
                    candidate = (
                        loss + losses[edge],
                        next(tiebreaker),
                        starts[edge],
                        (edge, path),
                    )
                    heapq.heappush(heap, candidate)
                continue
            ids, word_index = [[] for _ in range(n_words)], 0
            while path:
                edge, path = path
                ids[word_index].append(pieces[edge])
                word_index += ends[edge] == bounds[word_index + 1]
            yield loss, ids

    @cached_property
    def _as_lists(self) -> list[list]:
        first_edge = np.searchsorted(self.ends, np.arange(len(self.forward) + 1))
        return [
            x.tolist()
            for x in (first_edge, self.starts, self.ends, self.pieces, self.loss)
        ]
