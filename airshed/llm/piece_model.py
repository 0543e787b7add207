"""A SentencePiece BPE model that encodes with a prefix table instead of iterative merges.

BPE repeatedly merges the two adjacent symbols that form the highest-scoring piece, leftmost first, until no merge
applies. A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding their
concatenation yields the same two pieces. A text's encoding therefore ends in the unique piece that is a suffix of the
text and is compatible with the last piece of the remaining prefix (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023).
"""

import math
import sys
from collections.abc import Callable, Hashable
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from airshed.errors import InvalidRequestError

# Model files use this character to represent a space. It is treated as a regular space here.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_NO_PIECE = -1
_MAX_CACHE_SIZE = 2**18
_PieceType = ModelProto.SentencePiece


class BoundedCache(dict):
    """Cache of ``compute`` results for keys that satisfy the ``worth_keeping`` predicate. Cleared when full."""

    def __init__(
        self,
        compute: Callable,
        worth_keeping: Callable[[Hashable], bool] = lambda _: True,
    ):
        super().__init__()
        self._compute = compute
        self._worth_keeping = worth_keeping

    def __missing__(self, key: Hashable) -> object:
        result = self._compute(key)
        if self._worth_keeping(key):
            if len(self) == _MAX_CACHE_SIZE:
                self.clear()
            self[key] = result
        return result


class PieceModel:
    """Vocabulary and encoder for a ``.model`` file with byte fallback and no text normalisation."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        self.adds_space = model.normalizer_spec.add_dummy_prefix
        surfaces = [
            _piece_to_bytes(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        types = np.array([piece.type for piece in model.pieces])
        self.surfaces = pa.array(surfaces)
        self.is_control = types == _PieceType.CONTROL
        self.is_text = types == _PieceType.NORMAL
        self._byte_ids = {
            surfaces[i][0]: i for i in np.flatnonzero(types == _PieceType.BYTE).tolist()
        }
        piece_to_id = {
            sys.intern(surfaces[i].decode()): i
            for i in np.flatnonzero(self.is_text).tolist()
        }
        _require_supported(model, piece_to_id)

        self._costs = {
            piece: -model.pieces[i].score for piece, i in piece_to_id.items()
        }
        self._lengths = {i: len(piece) for piece, i in piece_to_id.items()}
        self._histories = {
            i: history
            for piece, i in piece_to_id.items()
            if (history := self._merge_history(piece))
        }
        self._matcher = ahocorasick.Automaton()
        # Whether two bytes can be adjacent within a piece or character. Text can be split safely between any other pair.
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for piece, i in piece_to_id.items():
            if i in self._histories:
                self._matcher.add_word(piece, (i, len(piece)))
                for first, second in pairwise(surfaces[i]):
                    self.joinable[first, second] = True
        self._matcher.make_automaton()
        self._compatible = BoundedCache(self._test_pair)

    def encode(self, text: str) -> list[int]:
        """Encode already normalised text as token ids in linear time."""
        last_piece_ids = self._prefix_table(text)
        ids, end = [], len(text)
        while end:
            if (piece_id := last_piece_ids[end]) == _NO_PIECE:
                end -= 1
                ids += [self._byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                end -= self._lengths[piece_id]
                ids.append(piece_id)
        return ids[::-1]

    def _prefix_table(self, text: str) -> list[int]:
        """Return the last piece id of each prefix's encoding, or ``_NO_PIECE`` after an out-of-vocabulary character."""
        last_piece_ids = [_NO_PIECE] * (len(text) + 1)
        compatible = self._compatible
        for position, (piece_id, length) in self._matcher.iter(text):
            if last_piece_ids[position + 1] == _NO_PIECE:
                previous_id = last_piece_ids[position + 1 - length]
                if previous_id == _NO_PIECE or compatible[previous_id, piece_id]:
                    last_piece_ids[position + 1] = piece_id
        return last_piece_ids

    def _test_pair(self, pair: tuple[int, int]) -> bool:
        """Check compatibility by replaying both pieces' merges: no merge across their boundary may take precedence."""
        left_steps = iter(self._histories[pair[0]])
        right_steps = iter(self._histories[pair[1]])
        _, tail, left_cost = next(left_steps)
        head, _, right_cost = next(right_steps)
        while True:
            boundary_cost = self._costs.get(tail + head, math.inf)
            if boundary_cost < left_cost and boundary_cost <= right_cost:
                return False
            if left_cost == right_cost == math.inf:
                return True
            if left_cost <= right_cost:
                _, tail, left_cost = next(left_steps)
            else:
                head, _, right_cost = next(right_steps)

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge cost) for each step, or ``None`` if the piece is unreachable."""
        symbols, history = list(piece), []
        while len(symbols) > 1:
            cost, index = min(
                (self._costs.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(symbols))
            )
            if cost == math.inf:
                return None
            history.append((symbols[0], symbols[-1], cost))
            symbols[index : index + 2] = [
                sys.intern(symbols[index] + symbols[index + 1])
            ]
        return [*history, (piece, piece, math.inf)]


def _piece_to_bytes(piece: ModelProto.SentencePiece, unk_text: str) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {_PieceType.CONTROL: "", _PieceType.UNKNOWN: unk_text}
        .get(piece.type, piece.piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _require_supported(model: ModelProto, piece_to_id: dict[str, int]) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED) for p in model.pieces
        ),
        "merges characters that are not pieces": not set("".join(piece_to_id))
        <= piece_to_id.keys(),
    }
    if violations := [reason for reason, failed in checks.items() if failed]:
        raise InvalidRequestError(
            f"this SentencePiece model is not supported: it {', '.join(violations)}"
        )
