"""Map Unicode letters to their script (writing system)."""

import unicodedata

import numpy as np

from gatesight.llm.blocks import CODE_POINT_COUNT

# The main Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 1 in the order above; all unlisted scripts share the next id.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
SCRIPT_COUNT = OTHER_SCRIPT + 1


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id.

    The id is 0 unless the code point is a letter, or a combining mark in a listed script's ranges.
    """
    is_letter = np.strings.isalpha(np.arange(CODE_POINT_COUNT, dtype="<u4").view("<U1"))
    table = np.where(is_letter, OTHER_SCRIPT, 0).astype(np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            code_points = range(first, last + 1)
            table[
                [cp for cp in code_points if unicodedata.category(chr(cp))[0] in "LM"]
            ] = script_id
    return table
