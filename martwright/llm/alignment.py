"""Smith-Waterman local alignment of two word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and the alignment's start index in the passage into the low bits.
_SCORE_SHIFT = 32


def local_align(
    item: np.ndarray, passage: np.ndarray, score_mask: np.ndarray | bool = True
) -> tuple[int, int, int]:
    """Return the best local alignment as `(score, start, end)`, breaking ties by earliest, shortest passage span.

    Item words where `score_mask` is false score 0 on a match.
    Only one row of the DP matrix is stored. Gaps within a row use a cumulative maximum to avoid a per-cell loop.
    """
    columns = np.arange(len(passage) + 1)
    gap_penalties = GAP * columns << _SCORE_SHIFT
    row, best = columns, columns.copy()
    for word, match_score in zip(
        item,
        np.broadcast_to(score_mask * MATCH << _SCORE_SHIFT, len(item)),
        strict=True,
    ):
        diagonal = row[:-1] + np.where(
            passage == word, match_score, MISMATCH << _SCORE_SHIFT
        )
        row = np.maximum(columns, row + (GAP << _SCORE_SHIFT))
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best >> _SCORE_SHIFT).argmax())
    return *divmod(int(best[end]), 1 << _SCORE_SHIFT), end
