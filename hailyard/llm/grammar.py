"""A weighted finite-state grammar for scoring abusive clauses.

Four transducers tag the tokens of a clause for threats, negation, reported speech and targets; a fifth scores its
insults and threats using those tags. They are composed into a single transducer, where a clause's score is the product
of the arc weights along its path. The same insult therefore scores highest when it targets someone, and low when it
is negated or appears in reported speech.
"""

import math
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import reduce


class Symbol(IntFlag):
    """Token class of a word or punctuation mark. The last four are tags added by the transducers."""

    OTHER = 0
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATOR = auto()
    REPORTER = auto()
    QUOTE = auto()
    PAUSE = auto()
    END = auto()
    THREAT = auto()
    NEGATED = auto()
    REPORTED = auto()
    AIMED = auto()


# Fixed word lists for each token class, in English, German, French and Spanish. The model supplies the insult lexicon.
WORDS_BY_SYMBOL = {
    Symbol.HARM: "kill murder hurt beat stab shoot strangle destroy töten umbringen schlagen erschießen "
    "tuer frapper détruire matar golpear destruir",
    Symbol.INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yourself du dich dir euch tu te toi vous eres ti usted ustedes",
    Symbol.NEGATOR: "not no never nobody isn't aren't wasn't don't won't wouldn't nicht kein keine nie "
    "pas jamais nunca nadie",
    Symbol.REPORTER: "said says wrote writes called claimed shouted according sagte schrieb nannte "
    "dit écrit selon dijo escribió llamó según",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber mais pero",
    Symbol.END: ". ! ? ;",
}
SYMBOL_BY_WORD = {
    word: symbol.value
    for symbol, words in WORDS_BY_SYMBOL.items()
    for word in words.split()
}

_NEGATION_SCOPE = 3
_THREAT_SCOPE = 4

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Weights:
    """Weights for targeted and untargeted insults and threats, and discounts for negation and reported speech."""

    aimed_insult: float = 0.9
    aimed_threat: float = 0.95
    bare_insult: float = 0.55
    bare_threat: float = 0.02
    negated: float = 0.1
    reported: float = 0.25


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: `step` maps a state and symbol to the next state, output and weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, feeding it this transducer's output and multiplying their weights."""

        def step(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
            self_state, intermediate, self_weight = self.step(states[0], symbol)
            other_state, output, other_weight = other.step(states[1], intermediate)
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer((self.start, other.start), step)


class ClauseGrammar:
    """The five composed transducers, compiled into a transition table over the reachable states."""

    def __init__(self, weights: Weights = Weights()):
        transducers = (
            _build_threat_transducer(),
            _build_negation_transducer(),
            _build_reported_speech_transducer(),
            _build_target_transducer(),
            _build_abuse_transducer(weights),
        )
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._arcs: list[dict[int, tuple[int, float]]] = []
        for state in states:
            arcs = {}
            for symbol in (Symbol.OTHER, Symbol.INSULT, *WORDS_BY_SYMBOL):
                next_state, _, weight = composed.step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[symbol.value] = state_ids[next_state], weight
            self._arcs.append(arcs)

    def weigh(self, clause: Iterable[int]) -> float:
        """Return the path weight, from 0 to 1, for the symbols of one clause, including its `END` symbol."""
        state, path_weight = 0, 1.0
        for symbol in clause:
            state, weight = self._arcs[state][symbol]
            path_weight *= weight
        return path_weight


def _build_threat_transducer() -> Transducer:
    """Tag a harm verb as a threat if it closely follows an intent word. The state is the remaining scope in tokens."""

    def step(remaining_scope: int, symbol: Symbol) -> Arc:
        output = (
            symbol | Symbol.THREAT
            if remaining_scope and symbol & Symbol.HARM
            else symbol
        )
        return (
            _update_scope(remaining_scope, symbol, Symbol.INTENT, _THREAT_SCOPE),
            output,
            1.0,
        )

    return Transducer(0, step)


def _build_negation_transducer() -> Transducer:
    """Tag the tokens within the scope of a negator. The state is the remaining scope in tokens."""

    def step(remaining_scope: int, symbol: Symbol) -> Arc:
        output = symbol | Symbol.NEGATED if remaining_scope else symbol
        return (
            _update_scope(remaining_scope, symbol, Symbol.NEGATOR, _NEGATION_SCOPE),
            output,
            1.0,
        )

    return Transducer(0, step)


def _build_reported_speech_transducer() -> Transducer:
    """Tag tokens that are inside quotes or follow a reporting verb. The state has one flag for each condition."""

    def step(state: tuple[bool, bool], symbol: Symbol) -> Arc:
        quoted, attributed = state
        next_state = quoted != bool(symbol & Symbol.QUOTE), attributed or bool(
            symbol & Symbol.REPORTER
        )
        return (
            next_state,
            symbol | Symbol.REPORTED if quoted or attributed else symbol,
            1.0,
        )

    return Transducer((False, False), step)


def _build_target_transducer() -> Transducer:
    """Tag the end of a clause that addresses someone. The state tracks whether a target word has been seen."""

    def step(has_target: bool, symbol: Symbol) -> Arc:
        output = symbol | Symbol.AIMED if has_target and symbol & Symbol.END else symbol
        return has_target or bool(symbol & Symbol.TARGET), output, 1.0

    return Transducer(False, step)


def _build_abuse_transducer(weights: Weights) -> Transducer:
    """Score a clause at `END` by its most severe insult or threat. The state is the maximum strength of each so far."""
    discounts = {Symbol.NEGATED: weights.negated, Symbol.REPORTED: weights.reported}

    def step(state: tuple[float, float], symbol: Symbol) -> Arc:
        insult, threat = state
        if symbol & Symbol.AIMED:
            return (
                (0.0, 0.0),
                symbol,
                max(insult * weights.aimed_insult, threat * weights.aimed_threat),
            )
        if symbol & Symbol.END:
            return (
                (0.0, 0.0),
                symbol,
                max(insult * weights.bare_insult, threat * weights.bare_threat),
            )
        strength = math.prod(
            factor for tag, factor in discounts.items() if symbol & tag
        )
        insult = max(insult, strength) if symbol & Symbol.INSULT else insult
        threat = max(threat, strength) if symbol & Symbol.THREAT else threat
        return (insult, threat), symbol, 1.0

    return Transducer((0.0, 0.0), step)


def _update_scope(
    remaining_scope: int, symbol: Symbol, trigger: Symbol, scope_size: int
) -> int:
    if symbol & trigger:
        return scope_size
    return 0 if symbol & (Symbol.PAUSE | Symbol.END) else max(remaining_scope - 1, 0)
