"""Constants and expressions for vote codes and voting outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FOR = "[Z]"
AGAINST = "[P]"
ABSTAIN = "[?]"
NOT_VOTING = "[N]"
ABSENT = "[0]"
INVALID = "[X]"

CAST = (FOR, AGAINST, ABSTAIN)
PRESENT = (*CAST, NOT_VOTING, INVALID)

# Published label for each vote code.
LABELS = {
    FOR: "za",
    AGAINST: "proti",
    ABSTAIN: "zdrzal",
    NOT_VOTING: "nehlasoval",
    ABSENT: "nepritomny",
    INVALID: "neplatny",
}

# Vote codes included in each tally.
TALLIED_CODES = {
    "n_present": PRESENT,
    "n_voting": CAST,
    "n_for": (FOR,),
    "n_against": (AGAINST,),
    "n_abstain": (ABSTAIN,),
    "n_not_voting": (NOT_VOTING,),
    "n_absent": (ABSENT,),
    "n_invalid": (INVALID,),
}

PASSED = "ano"
FAILED = "nie"

# Slovak keywords in the result text: "did not pass", "passed", and "was not (quorate)".
_NOT_PASSED_WORD = "neprešiel"
_PASSED_WORD = "prešiel"
_NO_QUORUM_WORD = "nebol"


def _contains_ignore_case(text: Column, keyword: str) -> Column:
    """Check whether ``text`` contains ``keyword``, ignoring case. ``keyword`` must be lowercase."""
    return F.translate(text, keyword.upper(), keyword).contains(keyword)


def vote_label(code: Column) -> Column:
    """Map a vote code to its label, returning null for unknown codes."""
    labels = F.create_map(*(F.lit(text) for entry in LABELS.items() for text in entry))
    return F.try_element_at(labels, code)


def lacked_quorum(result_text: Column) -> Column:
    """Check whether the result text reports that there was no quorum."""
    return F.coalesce(_contains_ignore_case(result_text, _NO_QUORUM_WORD), F.lit(False))


def outcome(result_text: Column) -> Column:
    """Return ``ano`` if the proposal passed, ``nie`` if it failed or lacked a quorum, else null."""
    return (
        F.when(_contains_ignore_case(result_text, _NOT_PASSED_WORD), FAILED)
        .when(_contains_ignore_case(result_text, _PASSED_WORD), PASSED)
        .when(lacked_quorum(result_text), FAILED)
    )


def count_code(codes: Column, code: str) -> Column:
    """Count occurrences of ``code`` in an array, returning 0 for a null array."""
    return F.coalesce(
        F.array_size(codes) - F.array_size(F.array_remove(codes, code)), F.lit(0)
    )


def tally_aggregates(*names: str) -> list[Column]:
    """Build aggregate expressions that compute the named tallies from ``vote_code``."""
    return [
        F.count_if(F.col("vote_code").isin(*TALLIED_CODES[name])).alias(name)
        for name in names
    ]


def count_outcome(target_outcome: str) -> Column:
    """Build an aggregate expression that counts rows with the given ``outcome``."""
    return F.count_if(F.col("outcome") == target_outcome)
