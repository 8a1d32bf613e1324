"""SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tonemill.llm.arrays import counts_to_offsets, offsets_to_row_indices
from tonemill.llm.texts import TextBatch

_SPACE_MARK = "▁"
# Log-probability penalty (natural log) for an out-of-vocabulary character, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
# Byte length of a UTF-8 character, indexed by its lead byte; 1 for continuation bytes.
_UTF8_LENGTH_BY_LEAD_BYTE = (
    np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right") + 1
)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support. Other models raise or return nothing, depending on library version."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


@dataclass(frozen=True)
class PieceModel:
    """Array-backed SentencePiece model. Pieces are stored as UTF-8 bytes, with the space marker replaced by a space."""

    content: bytes
    log_probs: np.ndarray
    surfaces: pa.Array
    #: Per-byte fallback id for out-of-vocabulary characters: the byte piece if available, otherwise the unknown piece.
    fallback_ids: np.ndarray
    fallback_lengths: np.ndarray
    #: Trie transitions: entry ``i``, keyed by ``node * 256 + byte``, leads to node ``i + 1`` and completes
    #: piece ``step_pieces[i]`` (-1 if none).
    steps: pd.Index
    step_pieces: np.ndarray
    #: Indexed by ``first * 256 + second``: whether the two bytes are adjacent within any piece or character.
    joined_bytes: np.ndarray
    adds_space: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a model file. Unigram models provide probabilities; for BPE they are derived from ranks by Zipf's law."""
        content = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        surfaces, normal_ids = [], []
        fallback_ids = np.full(256, processor.unk_id(), np.int32)
        fallback_lengths = _UTF8_LENGTH_BY_LEAD_BYTE.copy()
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                byte = int(piece[1:-1], 16)
                surfaces.append(bytes([byte]))
                fallback_ids[byte], fallback_lengths[byte] = piece_id, 1
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                normal_ids.append(piece_id)

        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if not _is_unigram(processor):
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        log_probs = np.full(len(surfaces), scores.min() - _FALLBACK_PENALTY)
        log_probs[normal_ids] = scores

        transitions, piece_by_node = {}, {}
        joined_bytes = np.zeros((256, 256), bool)
        joined_bytes[:, 0x80:0xC0] = True
        for piece_id in normal_ids:
            node = 0
            for byte in surfaces[piece_id]:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
            for pair in pairwise(surfaces[piece_id]):
                joined_bytes[pair] = True
        return cls(
            content=content,
            log_probs=log_probs,
            surfaces=pa.array(surfaces, pa.large_binary()),
            fallback_ids=fallback_ids,
            fallback_lengths=fallback_lengths,
            steps=pd.Index(list(transitions)),
            step_pieces=np.array(
                [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
            ),
            joined_bytes=joined_bytes.ravel(),
            adds_space=processor.normalize("a").startswith(_SPACE_MARK),
        )

    def normalized(
        self, strings: pa.Array, processor: SentencePieceProcessor
    ) -> TextBatch:
        """Apply the model's normalization to each text."""
        normalized_texts = (
            processor.normalize(text or "") for text in strings.to_pylist()
        )
        return TextBatch.of(
            pa.array(
                [text.replace(_SPACE_MARK, " ") for text in normalized_texts],
                pa.string(),
            )
        )

    def decode(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space added by the model."""
        pieces = TextBatch.of(self.surfaces.take(ids))
        texts = TextBatch(pieces.data, pieces.offsets[offsets])
        starts = texts.offsets[:-1][texts.sizes > 0]
        is_dummy_prefix = np.zeros(len(texts.data), bool)
        is_dummy_prefix[starts] = self.adds_space & (texts.data[starts] == ord(" "))
        return texts.without(is_dummy_prefix).to_arrow().view(pa.binary())


class Lattice:
    """Segmentation lattice for a batch of texts. A path's weight is the product of its piece probabilities ** alpha.

    Each text is split into *units*, usually words, at byte pairs that never occur within a piece. Identical
    units share their nodes and edges. Node 0 is the end of every unit; the other nodes are byte positions,
    ordered by distance from the end, so every edge leads to a lower-numbered node.

    The outgoing edges of node ``n`` range from ``first_edges[n]`` to ``first_edges[n + 1]``, longest first. Edge
    ``e`` goes from ``sources[e]`` to ``targets[e]`` and emits ``pieces[e]``, which is ``lengths[e]`` bytes long. A path
    through its source takes it with probability ``exp(log_chances[e])``, or any other edge with ``exp(log_others[e])``.
    """

    def __init__(self, model: PieceModel, texts: TextBatch, alpha: float):
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~model.joined_bytes.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        self._unit_offsets = np.flatnonzero(is_boundary)
        encoded_units = (
            TextBatch(texts.data, self._unit_offsets).to_arrow().dictionary_encode()
        )
        units = TextBatch.of(encoded_units.dictionary)

        remaining = np.repeat(units.offsets[1:], units.sizes) - np.arange(
            len(units.data)
        )
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(positions) + 1, np.int64)
        node_at[positions] = np.arange(1, len(positions) + 1)
        self._entries = node_at[units.offsets[:-1]][encoded_units.indices.to_numpy()]

        remaining = remaining[positions]
        degrees, self.pieces, self.lengths = _match_pieces(
            model, units.data, positions, remaining
        )
        self.first_edges = counts_to_offsets(np.concatenate([[0], degrees]))
        self.sources = offsets_to_row_indices(self.first_edges)
        self.targets = node_at[np.repeat(positions, degrees) + self.lengths]
        self.targets[self.lengths == np.repeat(remaining, degrees)] = 0
        self.log_chances = self._log_chances(
            alpha * model.log_probs[self.pieces], np.bincount(remaining)[1:]
        )
        with np.errstate(divide="ignore"):
            self.log_others = np.log(-np.expm1(self.log_chances))
        self._cumulative = self._cumulative_chances()

    def _log_chances(
        self, log_weights: np.ndarray, nodes_by_distance: np.ndarray
    ) -> np.ndarray:
        """Compute edge log-probabilities with the backward algorithm, batching nodes by distance from the end."""
        log_totals = np.zeros(len(self.first_edges) - 1)
        edge_scores = np.empty(len(log_weights))
        for low, high in pairwise((counts_to_offsets(nodes_by_distance) + 1).tolist()):
            edges = slice(self.first_edges[low], self.first_edges[high])
            scores = log_weights[edges] + log_totals[self.targets[edges]]
            log_totals[low:high] = np.logaddexp.reduceat(
                scores, self.first_edges[low:high] - edges.start
            )
            edge_scores[edges] = scores
        return edge_scores - log_totals[self.sources]

    def _cumulative_chances(self) -> np.ndarray:
        cumulative = np.exp(self.log_chances)
        degrees = np.diff(self.first_edges)
        nodes, rank = np.flatnonzero(degrees > 1), 1
        while len(nodes):
            edges = self.first_edges[nodes] + rank
            cumulative[edges] += cumulative[edges - 1]
            rank += 1
            nodes = nodes[degrees[nodes] > rank]
        cumulative[self.first_edges[2:] - 1] = np.inf
        return cumulative.astype(np.float32)

    def descend(self, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through all units and return the starting byte position and index of each edge.

        ``draws`` holds one uniform random number per byte of the batch.
        """
        sampled_edges = np.full(len(draws), -1, np.int32)
        positions = self._unit_offsets[:-1]
        nodes = self._entries
        while len(nodes):
            edges = self.first_edges[nodes]
            node_draws = draws[positions]
            pending = np.flatnonzero(node_draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    node_draws[pending] >= self._cumulative[edges[pending]]
                ]
            sampled_edges[positions] = edges
            nodes = self.targets[edges]
            active = np.flatnonzero(nodes != 0)
            positions = positions[active] + self.lengths[edges[active]]
            nodes = nodes[active]
        positions = np.flatnonzero(sampled_edges >= 0)
        return positions, sampled_edges[positions].astype(np.int64)


def _match_pieces(
    model: PieceModel, data: np.ndarray, positions: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the count, ids and lengths (longest first) of pieces matching at each position within ``remaining`` bytes."""
    matches, first_bytes = [], data[positions]
    has_char_piece = np.zeros(len(positions), bool)
    active = np.arange(len(positions))
    nodes = np.zeros(len(positions), np.int64)
    length = 0
    while len(active):
        transitions = model.steps.get_indexer(
            nodes * 256 + data[positions[active] + length]
        )
        in_trie = np.flatnonzero(transitions >= 0)
        active = active[in_trie]
        transitions = transitions[in_trie]
        length = length + 1
        terminal = np.flatnonzero(model.step_pieces[transitions] >= 0)
        matched = active[terminal]
        matches.append((matched, model.step_pieces[transitions[terminal]], length))
        has_char_piece[
            matched[_UTF8_LENGTH_BY_LEAD_BYTE[first_bytes[matched]] == length]
        ] = True
        has_more = remaining[active] > length
        active = active[has_more]
        nodes = transitions[has_more] + 1
    missing = np.flatnonzero(~has_char_piece)
    matches.insert(
        0,
        (
            missing,
            model.fallback_ids[first_bytes[missing]],
            model.fallback_lengths[first_bytes[missing]],
        ),
    )

    degrees = np.bincount(
        np.concatenate([matched for matched, _, _ in matches]), minlength=len(positions)
    )
    write_offsets = counts_to_offsets(degrees)
    ids = np.empty(write_offsets[-1], np.int32)
    lengths = np.empty(write_offsets[-1], np.int16)
    for matched, pieces, length in reversed(matches):
        edges = write_offsets[matched]
        ids[edges], lengths[edges], write_offsets[matched] = pieces, length, edges + 1
    return degrees, ids, lengths
