"""State machines for byte-level BPE: encode bytes to tokens and decode token bytes to text."""

from __future__ import annotations

import marshal
import math
from collections.abc import Mapping
from functools import cached_property

import numpy as np

from kerbwatt.llm.automaton import LazyAutomaton

# A candidate tokenization of the bytes since the last emitted token: the tokens up to some
# boundary, and the remaining bytes, which are a prefix of a longer token.
_Hypothesis = tuple[tuple[int, ...], bytes]


def _serialize_state(hypotheses: list[_Hypothesis]) -> bytes:
    """Serialize hypotheses to a quarter of their in-memory size.

    Marshal format 2 produces identical bytes for equal values.
    """
    return marshal.dumps(hypotheses, 2)


class MergeTransducer:
    """Encodes a piece of text as BPE tokens in a single left-to-right pass.

    A token sequence is the BPE encoding of its bytes if and only if no merge would join two
    adjacent tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This gives
    a non-deterministic transducer over token boundaries, which is determinised by subset
    construction: a state holds all active hypotheses, and a token is emitted as soon as they agree
    on it. The required lookahead is bounded by the vocabulary. Transitions are built lazily, on
    first use.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ids = {token: rank for token, rank in ranks.items() if len(token) == 1}
        if len(self._ids) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            self._add_merge(token, ranks[token])
        self._prefixes = {
            token[:size] for token in ranks for size in range(1, len(token))
        }

    def _add_merge(self, token: bytes, rank: int) -> None:
        """Find and register the pair of lower-rank tokens that merge into ``token``."""
        for split in range(1, len(token)):
            pair = self._ids.get(token[:split]), self._ids.get(token[split:])
            if None not in pair and self._may_follow(*pair):
                self._ids[token], self._halves[rank], self._merged[pair] = (
                    rank,
                    pair,
                    rank,
                )
                return
        raise ValueError(f"token {token!r} is not a merge of two tokens of lower rank")

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens remain separate under BPE.

        Undo their merges in reverse order, checking for a merge across the token boundary.
        """
        splits = self._halves
        merges = self._merged
        rank_limit = math.inf
        while merges.get((left, right), math.inf) >= rank_limit:
            if left in splits and (left > right or right not in splits):
                rank_limit, left = left, splits[left][1]
            elif right in splits:
                # Equal-rank merges apply leftmost first, so the cross-boundary merge wins a tie.
                rank_limit, right = right + 1, splits[right][0]
            else:
                return True
        return False

    def _step(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...], int]:
        """Return the next state, the tokens if the piece ends here, and how many are final."""
        hypotheses, encoding, next_byte = [], None, bytes((byte,))
        for tokens, prefix in marshal.loads(state):
            prefix += next_byte
            if prefix in self._prefixes:
                hypotheses.append((tokens, prefix))
            if encoding is None and (token := self._ids.get(prefix)) is not None:
                if not tokens or self._may_follow(tokens[-1], token):
                    encoding = (*tokens, token)
        n_final = len(encoding)
        for tokens, _ in hypotheses:
            while tokens[:n_final] != encoding[:n_final]:
                n_final -= 1
        hypotheses.append((encoding, b""))
        if n_final:
            hypotheses = [(tokens[n_final:], prefix) for tokens, prefix in hypotheses]
        return _serialize_state(hypotheses), encoding, n_final

    @cached_property
    def _automaton(self) -> LazyAutomaton:
        return LazyAutomaton(_serialize_state([((), b"")]), self._step)

    def run(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated pieces and return the token ids with their per-piece offsets."""
        return self._automaton.run(data, offsets)


# Well-formed UTF-8, from table 3-7 of the Unicode Standard: for each range of leading bytes, the
# number of continuation bytes and the range of the second byte. Later bytes are 0x80 to 0xBF.
_UTF8_SEQUENCES = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)
_CHAR_BOUNDARY_STATE = (0, 0, 0)
_STATE_AFTER_FIRST_BYTE = {
    byte: (remaining, low, high)
    for first, last, remaining, low, high in _UTF8_SEQUENCES
    for byte in range(first, last + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers a partial character until its last byte arrives.

    The state is the number of bytes remaining and the valid range of the next byte. Ill-formed
    bytes become U+FFFD, and the output does not depend on chunk boundaries.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        data = self._held + chunk
        (remaining, low, high), n_pending = _CHAR_BOUNDARY_STATE, 0
        # UTF-8 is self-synchronising, so the state depends only on the last three bytes.
        for byte in data[-3:]:
            if remaining and low <= byte <= high:
                remaining = remaining - 1
                low = 0x80
                high = 0xBF
                n_pending = n_pending + 1
            else:
                remaining, low, high = _STATE_AFTER_FIRST_BYTE.get(
                    byte, _CHAR_BOUNDARY_STATE
                )
                n_pending = 1
        split = len(data) - n_pending if remaining else len(data)
        self._held = data[split:]
        return data[:split].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD for a partial character or else an empty string."""
        pending, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
