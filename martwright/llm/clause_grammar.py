"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers process a clause as a sequence of word classes. Each arc emits a symbol for the next transducer
and carries a weight. Composition multiplies the weights and yields one transducer that scores a clause in one pass.
As a result, "you idiot" scores higher than "idiot" alone, "you are not an idiot" scores zero, "he called me an idiot"
scores low, and "kill" counts only when it has a target.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce
from typing import Self


class Symbol(IntEnum):
    """Word and punctuation classes. Members from `ABUSE` onward are output symbols that identify the match type."""

    (
        WORD,
        INSULT,
        VIOLENCE,
        INTENT,
        TARGET,
        QUANTIFIER,
        INTENSIFIER,
        NEGATION,
        REPORT,
        QUOTE,
        PAUSE,
    ) = range(11)
    ABUSE, AIMED_ABUSE, MENACE, HEARSAY = range(11, 15)


MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.AIMED_ABUSE, Symbol.MENACE, Symbol.HEARSAY)


# English words by class. Tokens split on apostrophes, so "t" ("don't") marks negation and "ll" ("I'll") marks intent.
WORD_CLASSES = {
    Symbol.INSULT: """asshole assholes bastard bastards bitch cretin dumbass idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid worthless""",
    Symbol.VIOLENCE: "choke hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "going gonna ll shall should wanna want will",
    Symbol.TARGET: "her him them u ya you your yours yourself yourselves",
    Symbol.QUANTIFIER: "all both each every last lot of one rest single the whole",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Symbol.NEGATION: "cannot hardly neither never no nobody nor not t",
    Symbol.REPORT: "called calling calls claimed claims quoted reported said saying says shouted told wrote yelled",
    Symbol.PAUSE: "although but however yet",
}

# Scope of a negation, intent or target, measured in ordinary words.
CONTEXT_WINDOW = 3

REPORTED_SPEECH_WEIGHT = 0.1
INTENSIFIED_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
THREAT_WEIGHT, INTENDED_THREAT_WEIGHT = 2.0, 4.0

type Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: `arcs[state][symbol]` is the next state, the output and the weight."""

    arcs: list[list[Arc]]

    @classmethod
    def explore(
        cls, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> Self:
        """Build the transition table for all states reachable from `start`, which becomes state 0."""
        states, arcs = [start], []
        for state in states:
            outgoing = [transition(state, symbol) for symbol in Symbol]
            states += dict.fromkeys(
                next_state for next_state, _, _ in outgoing if next_state not in states
            )
            arcs.append(
                [
                    (states.index(next_state), output, weight)
                    for next_state, output, weight in outgoing
                ]
            )
        return cls(arcs)

    def compose(self, second: Self) -> Self:
        """Return a transducer that feeds this transducer's output into `second`."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return self.explore((0, 0), transition)

    def score(self, clause: Iterable[tuple[int, float]]) -> list[float]:
        """Return the total for each of `MATCH_SYMBOLS` in a clause of (word class, lexicon weight) pairs."""
        state, totals = 0, [0.0] * len(Symbol)
        for symbol, lexicon_weight in clause:
            state, output, weight = self.arcs[state][symbol]
            totals[output] += weight * lexicon_weight
        return totals[Symbol.ABUSE :]


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Rewrite insults and violent words within the scope of a negation as ordinary words."""
    if (
        symbol == Symbol.NEGATION
        or reach
        and symbol in (Symbol.INSULT, Symbol.VIOLENCE)
    ):
        return CONTEXT_WINDOW, Symbol.WORD, 1.0
    return (
        (
            0
            if symbol == Symbol.PAUSE
            else max(reach - (symbol in (Symbol.WORD, Symbol.QUANTIFIER)), 0)
        ),
        symbol,
        1.0,
    )


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    """Rewrite matches inside quotation marks or after a reporting verb as down-weighted `HEARSAY`."""
    match voice, symbol:
        case ("quoted", Symbol.QUOTE) | ("reported", Symbol.PAUSE):
            voice = "own"
        case _, Symbol.QUOTE:
            voice = "quoted"
        case "own", Symbol.REPORT:
            voice = "reported"
    return (
        (voice, Symbol.HEARSAY, REPORTED_SPEECH_WEIGHT)
        if voice != "own" and symbol in MATCH_SYMBOLS
        else (voice, symbol, 1.0)
    )


def _insult_transition(heightened: bool, symbol: Symbol) -> Arc:
    """Match insults, with a higher weight immediately after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, INTENSIFIED_WEIGHT if heightened else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[int, float], symbol: Symbol) -> Arc:
    """Match a violent word followed by optional quantifiers and a target. A preceding intent word raises the weight."""
    intent_scope, pending_weight = state
    if symbol == Symbol.VIOLENCE:
        return (
            (0, INTENDED_THREAT_WEIGHT if intent_scope else THREAT_WEIGHT),
            symbol,
            1.0,
        )
    if symbol == Symbol.TARGET and pending_weight:
        return (0, 0.0), Symbol.MENACE, pending_weight
    if symbol == Symbol.QUANTIFIER:
        return (max(intent_scope - 1, 0), pending_weight), Symbol.WORD, 1.0
    return (
        (
            CONTEXT_WINDOW + 1 if symbol == Symbol.INTENT else max(intent_scope - 1, 0),
            0.0,
        ),
        symbol,
        1.0,
    )


def _target_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Increase the weight of abuse when a target appears shortly before or immediately after it."""
    target_scope, awaiting_target = state
    if symbol == Symbol.ABUSE:
        return (
            ((target_scope, False), Symbol.AIMED_ABUSE, TARGETED_WEIGHT)
            if target_scope
            else ((0, True), symbol, 1.0)
        )
    if symbol == Symbol.TARGET and awaiting_target:
        return (CONTEXT_WINDOW + 1, False), Symbol.AIMED_ABUSE, TARGETED_WEIGHT - 1
    if symbol in (Symbol.TARGET, Symbol.MENACE):
        return (CONTEXT_WINDOW + 1, False), symbol, 1.0
    return (
        (
            max(target_scope - (symbol == Symbol.WORD), 0),
            awaiting_target and symbol == Symbol.PAUSE,
        ),
        symbol,
        1.0,
    )


def build_cascade() -> list[Transducer]:
    """Build the transducers in the order they are applied to a clause."""
    start_states = {
        _negation_transition: 0,
        _insult_transition: False,
        _threat_transition: (0, 0.0),
        _target_transition: (0, False),
        _reported_speech_transition: "own",
    }
    return [
        Transducer.explore(start, transition)
        for transition, start in start_states.items()
    ]


@cache
def grammar() -> Transducer:
    """Return the cascade composed into a single transducer."""
    return reduce(Transducer.compose, build_cascade())
