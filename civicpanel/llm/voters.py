"""Lexicon and regex labelling functions (voters) that provide weak toxicity labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicpanel.llm.terms import STEM_SUFFIX, TermBatch


@dataclass(frozen=True)
class Voter:
    """A labelling function that fires if a text matches the RE2 ``pattern`` or contains at least ``hits`` of the ``terms``.

    ``prior`` is an initial estimate of the probability that a text is toxic given that the voter fires.
    """

    name: str
    prior: float
    terms: Sequence[str] = ()
    hits: int = 1
    pattern: str | None = None


# Common English abusive terms by category, plus polite terms.
_INSULTS = "buffoon clown cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron morons".split()
_CONTEMPT = "brainless despicable disgusting dumb idiotic pathetic repulsive stupid ugly vile worthless".split()
_DEHUMANISING = "filth garbage parasites scum scumbag subhuman trash vermin".split()
_PROFANITY = "asshole bastard bitch bullshit dickhead fuck- shit shitty".split()
_COURTESY = (
    "appreciate grateful kindly please regards sincerely thank thanks welcome".split()
)
_ABUSE = _INSULTS + _CONTEMPT + _DEHUMANISING

_DIRECT_ATTACK_PATTERN = (
    rf"(?i)\byou(?:'re| are)? (?:\w+ ){{0,2}}(?:{'|'.join(_ABUSE)})\b"
)
_THREAT_PATTERN = r"(?i)\b(?:kill yourself|drop dead|go to hell|shut up|i(?:'ll| will) (?:hurt|kill) you)\b"
_OBFUSCATED_WORD_PATTERN = r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|[1!]d[i1]ot|id[1!][o0]t|m0r[o0]n|stup[1!]d)"
_SHOUTING_PATTERN = r"(?:[A-Z]{2,}!* ){3}[A-Z]{2,}!"

VOTERS = (
    Voter("insults", 0.85, _INSULTS),
    Voter("contempt", 0.75, _CONTEMPT),
    Voter("dehumanising", 0.7, _DEHUMANISING),
    Voter("profanity", 0.75, _PROFANITY),
    Voter("several_terms", 0.9, _ABUSE + _PROFANITY, hits=2),
    Voter("courtesy", 0.03, _COURTESY, hits=2),
    Voter("direct_attack", 0.95, pattern=_DIRECT_ATTACK_PATTERN),
    Voter("threat", 0.9, pattern=_THREAT_PATTERN),
    Voter("masked_word", 0.8, pattern=_OBFUSCATED_WORD_PATTERN),
    Voter("shouting", 0.15, pattern=_SHOUTING_PATTERN),
)


def build_term_voters(terms: Sequence[str]) -> list[Voter]:
    """Build voters for terms learnt from labelled texts in any language."""
    return [
        Voter(
            "learnt_words",
            0.8,
            tuple(term for term in terms if not term.endswith(STEM_SUFFIX)),
        ),
        Voter(
            "learnt_stems",
            0.8,
            tuple(term for term in terms if term.endswith(STEM_SUFFIX)),
        ),
        Voter("several_learnt_terms", 0.9, tuple(terms), hits=3),
    ]


def build_lexicon(voters: Sequence[Voter]) -> list[str]:
    """Return the sorted, distinct terms used by the voters."""
    return sorted({term for voter in voters for term in voter.terms})


def build_vote_matrix(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Build a matrix with one row per text and one column per voter: 1 if the voter fires, 0 if it abstains."""
    lexicon = pa.array(build_lexicon(voters), pa.string())
    row_indices, term_indices = TermBatch(texts).find(lexicon)
    votes = np.zeros((len(texts), len(voters)), np.int64)
    for voter_index, voter in enumerate(voters):
        is_voter_term = pc.is_in(lexicon, pa.array(voter.terms, pa.string())).to_numpy(
            zero_copy_only=False
        )
        votes[:, voter_index] = (
            np.bincount(row_indices[is_voter_term[term_indices]], minlength=len(texts))
            >= voter.hits
        )
        if voter.pattern:
            votes[:, voter_index] |= pc.match_substring_regex(
                texts, voter.pattern
            ).to_numpy(zero_copy_only=False)
    return votes
