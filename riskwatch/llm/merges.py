"""Byte-pair encoding (BPE) of words using greedy longest matching with vectorised validation.

A token sequence is the BPE encoding of a word if and only if each token, and each adjacent pair of
tokens, is the encoding of its own text (Berglund and van der Merwe, 2023). The encoder therefore
proposes the longest matching tokens, validates all adjacent pairs in one NumPy batch, and falls
back to standard BPE merging only for words that contain an invalid pair.
"""

import heapq
from collections.abc import Sequence
from itertools import chain, compress, pairwise

import numpy as np

_NO_MERGE_RANK = np.iinfo(np.int64).max


class MergeTable:
    """BPE merge rules from a tokenizer's ``model``. Its vocabulary must cover all input characters."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = {
            (left, right): (rank, merged_id)
            for rank, (left, right, merged_id) in enumerate(merges)
        }

        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self._size = max(vocab.values()) + 1
        self._born, self._left_part, self._right_part = np.full((3, self._size), -1)
        self._born[merged_ids] = ranks
        self._left_part[merged_ids], self._right_part[merged_ids] = left_ids, right_ids
        max_part_ranks = np.maximum(self._born[left_ids], self._born[right_ids])
        if (self._born[merged_ids] != ranks).any() or (max_part_ranks >= ranks).any():
            raise ValueError(
                "Each merge must make a new token from tokens that were made before"
            )
        keys = left_ids * self._size + right_ids
        self._pair_keys = np.append(np.sort(keys), _NO_MERGE_RANK)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE_RANK)

        # Collect the tokens that can be proposed in word-internal and word-final position. A token
        # encodes its own text if both parts do and no earlier merge crosses their boundary.
        inner_texts = {token: text for text, token in vocab.items() if len(text) == 1}
        final_texts = {vocab[text + suffix]: text for text in inner_texts.values()}
        for left, right, token in compress(
            merges, self.compatible(left_ids, right_ids, ranks)
        ):
            for texts in (inner_texts, final_texts):
                if left in inner_texts and right in texts:
                    texts[token] = inner_texts[left] + texts[right]
        self._inner = {text: token for token, text in inner_texts.items()}
        self._final = {text: token for token, text in final_texts.items()}
        self._longest = max(map(len, chain(self._inner, self._final)))

    def follows_from_vocabulary(self) -> bool:
        """Return whether ids increase with merge rank and every token encodes its own text.

        If so, always merging the adjacent pair that forms the lowest token id gives the same result.
        """
        ranks = self._born[self._born >= 0]
        return len(self._inner) == self._size and bool((np.diff(ranks) > 0).all())

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each word."""
        encodings = [self.propose(word) for word in words]
        tokens = np.fromiter(chain.from_iterable(encodings), np.int64)
        word_indices = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, encodings), np.int64)
        )
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_valid = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), _NO_MERGE_RANK),
        )
        for word_idx in set(word_indices[pair_starts[~is_valid]].tolist()):
            encodings[word_idx] = self.merge(words[word_idx])
        return encodings

    def propose(self, word: str) -> list[int]:
        """Tokenise a word by greedy longest match, from left to right."""
        tokens, start = [], 0
        while len(word) - start > self._longest or word[start:] not in self._final:
            end = min(start + self._longest, len(word) - 1)
            while end > start + 1 and word[start:end] not in self._inner:
                end -= 1
            tokens.append(self._inner[word[start:end]])
            start = end
        return [*tokens, self._final[word[start:]]]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose boundary no merge ranked below ``rank_limit`` crosses.

        The merges that built the two tokens are undone in reverse order. At each step, the tokens
        on either side of the boundary must not have a merge that precedes the one just undone.
        Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            keys = left * self._size + right
            idx = self._pair_keys.searchsorted(keys)
            crosses_boundary = (self._pair_keys[idx] == keys) & (
                self._pair_ranks[idx] < rank_limit
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right_part[left], left)
            right = np.where(undo_left, right, self._left_part[right])
        return is_compatible

    def merge(self, word: str) -> list[int]:
        """Apply the merges in rank order, using a heap to stay O(n log n) on very long words."""
        tokens = [*map(self._inner.__getitem__, word[:-1]), self._final[word[-1]], None]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        initial_merges = map(self._merges.get, pairwise(tokens))
        heap = [(merge, pos) for pos, merge in enumerate(initial_merges) if merge]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if self._merges.get((tokens[pos], tokens[right_pos])) != merge:
                continue
            tokens[pos], tokens[right_pos] = merge[1], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if next_merge := self._merges.get((tokens[left], tokens[right])):
                    heapq.heappush(heap, (next_merge, left))
        return [token for token in tokens if token is not None]
