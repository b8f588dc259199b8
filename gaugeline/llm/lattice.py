"""N-best subword segmentation using a forward Viterbi pass and a backward A* search."""

import math
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush

# A piece's score and token IDs. A character encoded with byte fallback has one ID per byte.
Piece = tuple[float, tuple[int, ...]]

# Subtracted from the lowest piece score to score unknown characters, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
_PREFIX_MARKER = ()


class Lattice:
    """Segmentation lattice over ``pieces``. Unknown characters use ``byte_ids`` if given, otherwise ``unknown_id``."""

    def __init__(
        self, pieces: Mapping[str, Piece], byte_ids: Sequence[int], unknown_id: int
    ):
        # Index proper prefixes too, so a scan can stop as soon as no longer piece can match.
        self._entries = {
            text[:end]: _PREFIX_MARKER for text in pieces for end in range(1, len(text))
        } | dict(pieces)
        self._unknown_score = (
            min(score for score, _ in pieces.values()) - UNKNOWN_PENALTY
        )
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id

    def best(self, word: str) -> tuple[float, float, list[int]]:
        """Return the best segmentation's score, its margin over the second best (inf if none), and its token IDs."""
        best_scores, incoming_edges = self._forward([word])
        token_ids: list[int] = []
        margin = math.inf
        end = len(word)
        # Checking edges into the best path is enough: any other path incurs its full loss by its final merge with it.
        while end:
            best_edge = None
            for edge in incoming_edges[end]:
                loss = best_scores[end] - edge[0]
                if best_edge is None and loss == 0:
                    best_edge = edge
                elif loss < margin:
                    margin = loss
            _, end, piece_ids = best_edge
            token_ids += reversed(piece_ids)
        return best_scores[-1], margin, token_ids[::-1]

    def scores_by_id(self) -> dict[int, float]:
        """Map each token ID to its score contribution. A byte-fallback character is scored once, on its leading byte."""
        scores = {entry[1][0]: entry[0] for entry in self._entries.values() if entry}
        scores |= dict.fromkeys(
            [self._unknown_id, *self._byte_ids], self._unknown_score
        )
        return scores | dict.fromkeys(self._byte_ids[0x80:0xC0], 0.0)

    def spellings(
        self, words: Sequence[str]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield every segmentation of the word sequence, best first, as (loss relative to the best, token IDs per word).

        The search extends paths backwards from the end. Forward scores give an exact heuristic for the remaining
        prefix, so paths complete in score order. Priorities are stored as losses, which are exactly zero along
        a best path, and ties favour the longest suffix, so equal scores cause no extra node expansions.
        """
        best_scores, incoming_edges = self._forward(words)
        char_to_word = [
            word_index for word_index, word in enumerate(words) for _ in word
        ]
        push_count = 0
        heap = [(0.0, len(char_to_word), push_count, None)]
        while heap:
            loss, position, _, suffix = heappop(heap)
            for path_score, start, piece_ids in incoming_edges[position]:
                push_count += 1
                heappush(
                    heap,
                    (
                        loss + (best_scores[position] - path_score),
                        start,
                        push_count,
                        (start, piece_ids, suffix),
                    ),
                )
            if position == 0:
                ids_per_word: list[list[int]] = [[] for _ in words]
                while suffix:
                    start, piece_ids, suffix = suffix
                    ids_per_word[char_to_word[start]] += piece_ids
                yield loss, ids_per_word

    def _forward(self, words: Sequence[str]) -> tuple[list[float], list[list[tuple]]]:
        """Compute each position's best score and its incoming edges, as (path score, start, token IDs) tuples."""
        get_entry = self._entries.get
        text = "".join(words)
        best_scores = [0.0] + [-math.inf] * len(text)
        incoming_edges: list[list[tuple]] = [[] for _ in best_scores]
        word_end = 0
        for word in words:
            word_end += len(word)
            for start in range(word_end - len(word), word_end):
                prefix_score, end = best_scores[start], start + 1
                entry = get_entry(text[start]) or self._unknown(text[start])
                while entry is not None:
                    if entry:
                        path_score = prefix_score + entry[0]
                        incoming_edges[end].append((path_score, start, entry[1]))
                        if path_score > best_scores[end]:
                            best_scores[end] = path_score
                    end += 1
                    entry = get_entry(text[start:end]) if end <= word_end else None
        return best_scores, incoming_edges

    def _unknown(self, character: str) -> Piece:
        token_ids = (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )
        return self._unknown_score, tuple(token_ids)
