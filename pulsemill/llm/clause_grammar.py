"""A weighted finite-state grammar for scoring abusive clauses.

Words are mapped to symbols. Five small transducers each rewrite their input symbols and apply a
multiplicative weight. They are composed into one transducer, so a clause is scored in one pass of
table lookups. A word contributes to the score if its output symbol is in ``SCORED_SYMBOLS``.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Symbol(IntEnum):
    """Word classes in the grammar. The last four are only emitted by transducers."""

    OTHER = 0
    BREAK = 1
    SLUR = 2
    HARM = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    SPEAKER = 8
    INSULT = 9
    THREAT = 10
    ATTACK = 11
    DENIAL = 12


SCORED_SYMBOLS = (Symbol.INSULT, Symbol.ATTACK, Symbol.DENIAL)
# English lexicon for each class, without apostrophes. Slurs in any language are also learned.
WORDS_BY_SYMBOL = {
    Symbol.BREAK: "but however although though yet",
    Symbol.SLUR: "idiot idiots moron morons imbecile cretin jerk loser losers stupid dumb scum",
    Symbol.HARM: "kill murder shoot stab strangle hurt punch burn destroy torture",
    Symbol.INTENT: "will ill shall go gonna going wanna want should must lets",
    Symbol.TARGET: "you your youre yourself yourselves u him her them",
    Symbol.NEGATION: "not no never nobody neither nor isnt arent wasnt werent dont doesnt wont",
    Symbol.REPORT: "said says wrote writes called claimed quoted reported shouted posted according",
    Symbol.SPEAKER: "i ive we weve",
}
# Number of following words that fall within a trigger word's scope.
_SCOPE_WORDS = 4
_AIMED = 3.0
_THREATENED = 4.0
_DENIED = 0.02
_REPORTED = 0.05

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer. ``step`` returns the next state, output and weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which reads this transducer's output. Weights are multiplied."""

        def step(states: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.step(states[0], symbol)
            second_state, output, second_weight = other.step(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)


def _update_scope(remaining: int, is_trigger: bool) -> int:
    return _SCOPE_WORDS if is_trigger else max(remaining - 1, 0)


def _insult_transition(after_slur: bool, symbol: Symbol) -> Arc:
    """Rewrite slurs as insults, upweighting consecutive ones such as "stupid idiot"."""
    if symbol == Symbol.SLUR:
        return True, Symbol.INSULT, 1.5 if after_slur else 1.0
    return False, symbol, 1.0


def _threat_transition(intent: int, symbol: Symbol) -> Arc:
    """Rewrite harm verbs as threats if intended or imperative: "will hurt", not "knees hurt"."""
    output = Symbol.THREAT if symbol == Symbol.HARM and intent else symbol
    return _update_scope(intent, symbol == Symbol.INTENT), output, 1.0


def _negation_transition(negation: int, symbol: Symbol) -> Arc:
    """Cancel negated threats and heavily downweight negated insults: "not a stupid idiot"."""
    if negation and symbol == Symbol.THREAT:
        return 0, Symbol.OTHER, 1.0
    if negation and symbol == Symbol.INSULT:
        return 1, Symbol.DENIAL, _DENIED
    # A target starts a new statement, ending the negation scope: "no you idiot".
    remaining = 0 if symbol == Symbol.TARGET else negation
    return _update_scope(remaining, symbol == Symbol.NEGATION), symbol, 1.0


def _target_transition(state: tuple[Symbol, int], symbol: Symbol) -> Arc:
    """Upweight insults near a target, and score threats only when a target follows."""
    last_trigger, remaining = state
    attack_weights = {
        (Symbol.TARGET, Symbol.INSULT): _AIMED,
        (Symbol.INSULT, Symbol.TARGET): _AIMED - 1,
        (Symbol.THREAT, Symbol.TARGET): _THREATENED,
    }
    if (last_trigger, symbol) in attack_weights:
        return (
            (Symbol.TARGET, _SCOPE_WORDS),
            Symbol.ATTACK,
            attack_weights[last_trigger, symbol],
        )
    if symbol in (Symbol.TARGET, Symbol.INSULT, Symbol.THREAT):
        return (symbol, _SCOPE_WORDS), symbol, 1.0
    return (
        (last_trigger, remaining - 1) if remaining > 1 else (Symbol.OTHER, 0),
        symbol,
        1.0,
    )


def _reported_speech_transition(voice: Symbol, symbol: Symbol) -> Arc:
    """Downweight the rest of a clause after a reporting verb, unless first-person ("I said")."""
    if voice == Symbol.REPORT:
        return voice, symbol, _REPORTED
    if symbol == Symbol.SPEAKER or (
        symbol == Symbol.REPORT and voice != Symbol.SPEAKER
    ):
        return symbol, symbol, 1.0
    return Symbol.OTHER, symbol, 1.0


CASCADE = (
    Transducer(False, _insult_transition),
    # Treat a verb at the start of a clause as an imperative.
    Transducer(1, _threat_transition),
    Transducer(0, _negation_transition),
    Transducer((Symbol.OTHER, 0), _target_transition),
    Transducer(Symbol.OTHER, _reported_speech_transition),
)


@dataclass(frozen=True)
class Grammar:
    """Transition and weight tables indexed by state and symbol. Each clause starts in state 0."""

    next_state: list[list[int]]
    factors: np.ndarray

    @classmethod
    def compose(cls) -> "Grammar":
        """Compose ``CASCADE``, keeping only the reachable states."""
        transducer = reduce(Transducer.then, CASCADE)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        next_state = []
        weights = []
        for state in states:
            arcs = [
                transducer.step(state, symbol)
                for symbol in Symbol
                if symbol < Symbol.INSULT
            ]
            arcs[Symbol.BREAK] = transducer.start, Symbol.BREAK, 1.0
            for dest_state, _, _ in arcs:
                if dest_state not in state_ids:
                    state_ids[dest_state] = len(states)
                    states.append(dest_state)
            next_state.append([state_ids[dest_state] for dest_state, _, _ in arcs])
            weights.append(
                [weight * (output in SCORED_SYMBOLS) for _, output, weight in arcs]
            )
        return cls(next_state, np.array(weights))

    def weigh(self, symbols: np.ndarray, clause_ids: np.ndarray) -> np.ndarray:
        """Return each word's weight, given the words' symbols and non-decreasing clause ids."""
        starts = np.flatnonzero(np.diff(clause_ids)) + 1
        inputs = np.insert(symbols, starts, Symbol.BREAK)
        transitions = self.next_state
        states = accumulate(
            inputs.tolist(), lambda state, symbol: transitions[state][symbol], initial=0
        )
        weights = self.factors[np.fromiter(states, np.int64, len(inputs)), inputs]
        return np.delete(weights, starts + np.arange(len(starts)))
