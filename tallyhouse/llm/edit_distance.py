"""Exact edit distance between a pattern and its best-matching substring in a text."""


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    One column of the dynamic programming matrix is stored as two bit vectors that mark its positive and negative
    vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    if pattern in text:
        return 0
    match_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = column_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        matches = match_masks.get(character, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return min_distance
