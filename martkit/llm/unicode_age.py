"""Unicode 16 character classification, so that token ids match tiktoken's.

Split patterns depend on which characters are letters or digits, and those sets grow with every
Unicode version. tiktoken uses the Unicode 16 tables, while the ``regex`` package uses newer ones.
"""

from __future__ import annotations

import re

# Code points assigned after Unicode 16: letters first, then digits.
POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
NONCHARACTER = chr(0xFFFF)

_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_CODE_POINTS
)
# A single wide range rejects most characters before the full character class is checked.
_POST_UNICODE_16_PATTERN = re.compile(f"[{_RANGES[0]}-{max(_RANGES)}](?<=[{_RANGES}])")


def restrict_to_unicode_16(text: str) -> str:
    """Replace letters and digits added after Unicode 16 with a noncharacter, preserving length."""
    return text if text.isascii() else _POST_UNICODE_16_PATTERN.sub(NONCHARACTER, text)
