"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage.
"""

from flockwise.llm.chat import Turn, format_conversations
from flockwise.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from flockwise.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from flockwise.llm.order_minhash import fingerprint_texts, likeness
from flockwise.llm.pieces import PieceModel, decode_ids, encode_texts
from flockwise.llm.quality_signals import measure_texts
from flockwise.llm.quality_votes import (
    Rule,
    VoteModel,
    drop_low_quality,
    fit_vote_model,
    judge_quality,
)
from flockwise.llm.raking import Mixture, Tempered, fit_mixture, sample_mixture
from flockwise.llm.severity import SeverityModel, fit_severity, score_severity
from flockwise.llm.surrogates import replace_personal_data
from flockwise.llm.url_templates import TreeSettings, UrlRule, filter_urls

__all__ = [
    "LanguageFilters",
    "Mixture",
    "PieceModel",
    "Rule",
    "SeverityModel",
    "Tempered",
    "TreeSettings",
    "Turn",
    "UrlRule",
    "VoteModel",
    "decode_ids",
    "drop_low_quality",
    "drop_near_duplicates",
    "encode_texts",
    "filter_urls",
    "fingerprint_texts",
    "fit_language_filters",
    "fit_mixture",
    "fit_severity",
    "fit_vote_model",
    "format_conversations",
    "identify_languages",
    "judge_quality",
    "likeness",
    "measure_texts",
    "near_duplicate_classes",
    "replace_personal_data",
    "sample_mixture",
    "score_severity",
    "similar_pairs",
]
