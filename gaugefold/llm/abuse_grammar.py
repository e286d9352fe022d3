"""A grammar for scoring abusive clauses, composed from five weighted finite-state transducers.

The first two optionally tag a word as an attack. The third accepts paths with exactly one tag and
weights it by whether it targets a person. The last two down-weight attacks that are negated or in
reported speech. A clause's score is therefore the sum of its context-adjusted attack weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from gaugefold.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
ABUSE, THREAT = ATTACKS = "abuse", "threat"
_SYMBOLS = (WORD, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, *ATTACKS)

# English words and punctuation for each symbol. Additional insults are learned from labels.
CUE_WORDS = {
    INSULT: (
        "asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron "
        "morons scum scumbag stupid vermin worthless"
    ),
    HARM: "beat burn destroy hang hurt kill murder punch shoot stab strangle torture",
    INTENT: "going gonna i'll shall wanna want we'll will",
    TARGET: "her him them u ya you you're your yourself yourselves",
    NEGATION: "ain't aren't don't isn't never nobody not wasn't won't wouldn't",
    REPORT: "according alleged called claimed quoted reported said says shouted told wrote",
    QUOTE: '" “ ” „ « »',
}


@dataclass(frozen=True)
class GrammarWeights:
    """Attack weights and context multipliers. A cue stays in scope for ``reach`` words."""

    insult: float = 1.0
    aimed_insult: float = 3.0
    threat: float = 0.1
    aimed_threat: float = 4.0
    negated: float = 0.1
    reported: float = 0.2
    reach: int = 4


def _remaining_cue_reach(remaining: int, symbol: str, cue: str, reach: int) -> int:
    """Return the number of words for which a cue stays in scope after ``symbol``."""
    return reach if symbol == cue else max(remaining - 1, 0)


def insults() -> Transducer:
    """Build a transducer that optionally tags each insult as abuse."""

    def transition(state: None, symbol: str) -> Iterator[Arc]:
        yield symbol, 1.0, state
        if symbol == INSULT:
            yield ABUSE, 1.0, state

    return Transducer.from_rule(_SYMBOLS, None, transition)


def threats(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally tags a harm verb as a threat soon after an intent cue."""

    def transition(remaining: int, symbol: str) -> Iterator[Arc]:
        next_state = _remaining_cue_reach(remaining, symbol, INTENT, weights.reach)
        yield symbol, 1.0, next_state
        if symbol == HARM and remaining:
            yield THREAT, 1.0, next_state

    return Transducer.from_rule(_SYMBOLS, 0, transition)


def targets(weights: GrammarWeights) -> Transducer:
    """Build a transducer that accepts exactly one attack, weighted higher if a target is nearby."""
    final_weights = {
        None: 0.0,
        ABUSE: weights.insult,
        THREAT: weights.threat,
        TARGET: 1.0,
    }
    targeted_weights = {ABUSE: weights.aimed_insult, THREAT: weights.aimed_threat}

    # State: the attack awaiting a target (TARGET once matched) and the words remaining in scope.
    def transition(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
        attack, remaining = state
        if symbol in ATTACKS:
            if attack is None and remaining:
                yield symbol, targeted_weights[symbol], (TARGET, 0)
            elif attack is None:
                yield symbol, 1.0, (symbol, weights.reach)
        elif attack is None:
            yield symbol, 1.0, (
                None,
                _remaining_cue_reach(remaining, symbol, TARGET, weights.reach),
            )
        elif symbol == TARGET and remaining:
            yield symbol, targeted_weights[attack], (TARGET, 0)
        else:
            yield symbol, 1.0, (attack, max(remaining - 1, 0))

    return Transducer.from_rule(
        _SYMBOLS, (None, 0), transition, lambda state: final_weights[state[0]]
    )


def negations(weights: GrammarWeights) -> Transducer:
    """Build a transducer that down-weights attacks shortly after a negation."""

    def transition(remaining: int, symbol: str) -> Iterator[Arc]:
        weight = weights.negated if symbol in ATTACKS and remaining else 1.0
        yield symbol, weight, _remaining_cue_reach(
            remaining, symbol, NEGATION, weights.reach
        )

    return Transducer.from_rule(_SYMBOLS, 0, transition)


def reported_speech(weights: GrammarWeights) -> Transducer:
    """Build a transducer that down-weights attacks inside quotes or after a reporting verb."""

    def transition(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        quoted, attributed = state
        weight = (
            weights.reported if symbol in ATTACKS and (quoted or attributed) else 1.0
        )
        yield symbol, weight, (
            quoted != (symbol == QUOTE),
            attributed or symbol == REPORT,
        )

    return Transducer.from_rule(_SYMBOLS, (False, False), transition)


def clause_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    """Compose the five transducers into one that scores a clause in a single pass."""
    transducers = (
        build(weights) for build in (threats, targets, negations, reported_speech)
    )
    return reduce(Transducer.compose, transducers, insults())
