"""Heuristic language detection based on function word counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from celltide.llm.ragged import Words, build_byte_table

UNKNOWN_LANGUAGE = "und"

# Some of the most frequent words of each language.
FUNCTION_WORDS = {
    "de": "der die und das den von zu mit ist nicht sich auf ein eine für",
    "en": "the of and to is that it for was with this are be from by",
    "es": "el los las del y por con una para se al lo su como más",
    "fr": "le les des et du un une est qui dans pour pas au sur avec",
    "it": "il di che per non della sono gli nel alla anche più dei è",
    "nl": "het een van dat op te zijn voor niet met aan ook naar bij",
    "pt": "não uma com dos em da ao mais foi são pelo pela também seu",
}
LANGUAGES = (UNKNOWN_LANGUAGE, *FUNCTION_WORDS)


def detect_languages(words: Words) -> np.ndarray:
    """Return the language with the most function word matches for each text.

    Ties go to the language listed first. Texts with no matches get ``UNKNOWN_LANGUAGE``.
    """
    vocab = Words.of(pa.array(FUNCTION_WORDS.values()), build_byte_table(b" "))
    order = np.argsort(vocab.hashes())
    vocab_hashes = vocab.hashes()[order]
    language_ids = vocab.owners[order] + 1
    hashes = words.hashes()
    positions = np.minimum(np.searchsorted(vocab_hashes, hashes), len(vocab_hashes) - 1)
    is_match = vocab_hashes[positions] == hashes
    flat_indices = (
        words.owners[is_match] * len(LANGUAGES) + language_ids[positions[is_match]]
    )
    match_counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(LANGUAGES)
    )
    return np.array(LANGUAGES)[match_counts.reshape(-1, len(LANGUAGES)).argmax(axis=1)]
