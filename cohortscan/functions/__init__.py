"""Column expressions: tag sets, combination keys and scores."""

from cohortscan.functions.keys import (array_key, combo_key, is_canonical_key,
                                       key_tags)
from cohortscan.functions.scores import qualifies, score
from cohortscan.functions.tags import (analysed_tags, carries, carries_all,
                                       hits, tag_set)

__all__ = [
    "analysed_tags", "array_key", "carries", "carries_all", "combo_key",
    "hits", "is_canonical_key", "key_tags", "qualifies", "score", "tag_set",
]
