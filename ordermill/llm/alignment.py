"""Smith-Waterman alignment of two word sequences."""

from __future__ import annotations

import numpy as np

# Score for a matching word, and penalties for a substitution and for an insertion or deletion.
MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 1


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in `passage`.

    Only one matrix row is kept in memory. Each cell encodes `score * scale + start_position`, so
    comparing cells compares scores and no traceback is needed.
    """
    scale = len(passage) + 1
    zero_score_row = np.arange(scale)
    gap_costs = zero_score_row * GAP_PENALTY * scale
    row, best_cell, end = zero_score_row, 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH_SCORE * scale, -MISMATCH_PENALTY * scale
        )
        row = np.maximum(row - GAP_PENALTY * scale, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        # With a linear gap penalty, skipping passage words reduces to a running maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        position = int(row.argmax())
        if row[position] // scale > best_cell // scale:
            best_cell, end = int(row[position]), position
    return best_cell // scale, best_cell % scale, end
