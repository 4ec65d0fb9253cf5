"""Column expressions shared by the operators and plans."""

from jobmart.functions.keys import date_id, natural_key_id
from jobmart.functions.parsing import (
    flag_state,
    is_valid_flag,
    parse_bool_word,
    parse_date10,
    processed_instant,
)
from jobmart.functions.skills import normalize_skill, normalized_skill_set, split_skills
from jobmart.functions.text import (
    collapse_ws,
    empty_to_null,
    is_blank,
    mentions_word,
    non_blank,
    normalize_text,
    strip_ws,
    word_count,
)

__all__ = [
    "collapse_ws",
    "date_id",
    "empty_to_null",
    "flag_state",
    "is_blank",
    "is_valid_flag",
    "mentions_word",
    "natural_key_id",
    "non_blank",
    "normalize_skill",
    "normalize_text",
    "normalized_skill_set",
    "parse_bool_word",
    "parse_date10",
    "processed_instant",
    "split_skills",
    "strip_ws",
    "word_count",
]
