"""A weighted finite-state grammar of insults and threats.

Words are first mapped to symbols. Five small transducers are then composed into one machine:

================  ============================================================================
insult            an abusive word is an insult, and a stronger one after an intensifier
threat            a harmful verb aimed at people is a threat, stronger with intent or as an order
target            an insult shortly after a person weighs more
negation          an attack shortly after a negation weighs almost nothing
reported speech   so does one that is quoted, or that its clause says someone else made
================  ============================================================================

Weights multiply along the way, so "you are an idiot" outweighs "what an idiot", which outweighs
"he called me an idiot". The weight of the abusive word itself is left to the caller.
"""

import re
import string
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

# The closed word classes of the grammar, in English with a few German, French and Spanish forms.
WORD_CLASSES = {
    "intensifier": "absolute bloody complete damn filthy fucking really such total totally utter very",
    "harm": "burn choke hang hurt kill murder punch shoot stab strangle torture matar tuer",
    "defeat": "beat destroy",
    "violently": "dead death senseless unconscious up",
    "intent": "i'll we'll gonna going shall wanna want will voy vais",
    "urging": "go please should",
    "article": "a an another some",
    "conjunction": "and so und et",
    "speaker": "i we ich je yo",
    "person": "you you're u he he's him she she's her they they're them dich euch toi vous usted",
    "possessive": "your ur",
    "kin": "brother children daughter family father husband kids mother parents sister wife",
    "quantifier": "all both each entire every last of one whole",
    "oneself": "yourself yourselves urself",
    "negation": "not no never nobody nor ain't aren't can't don't doesn't isn't wasn't weren't won't wouldn't"
    " nicht kein keine nie pas jamais nunca",
    "opinion": "believe call consider say think",
    "limiter": "just merely only nur seulement",
    "report": "said says wrote writes called calls claimed claims told quoted shouted yelled sagte nannte dit dijo",
    "contrast": "but however yet aber mais pero",
    "pause": ", : ( )",
    "quote": '" “ ” „ « »',
    "stop": ". ! ? ;",
}
THREAT_VERBS = [*WORD_CLASSES["harm"].split(), *WORD_CLASSES["defeat"].split()]
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
}

_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:'(?:t|s|re|ll)\b)?|[,:()"“”„«».!?;]""")

# What disguised letters stand for: digits that resemble them, full-width forms, and invisible characters.
_DEOBFUSCATION_MAP = {
    **dict(zip("01345", "oieas")),
    **{
        chr(0xFF41 + place): letter
        for place, letter in enumerate(string.ascii_lowercase)
    },
    **dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", ""),
}
# A digit is a disguise only between two letters.
_OBFUSCATION_PATTERN = re.compile(
    rf"[{''.join(_DEOBFUSCATION_MAP)}](?:(?<!\d)|(?<=[a-z].)(?=[a-z]))"
)

Transition = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. An arc leads from a state and symbol to a state, symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, str], Transition]

    def then(self, other: "Transducer") -> "Transducer":
        """The composition that feeds this transducer's output to ``other`` and multiplies their weights."""

        def step(states: tuple[Hashable, Hashable], symbol: str) -> Transition:
            own_state, middle, own_weight = self.step(states[0], symbol)
            other_state, output, other_weight = other.step(states[1], middle)
            return (own_state, other_state), output, own_weight * other_weight

        return Transducer((self.start, other.start), step)


def _insult_transition(intensified: bool, symbol: str) -> Transition:
    if symbol == "abuse":
        return False, "insult", 1.25 if intensified else 1.0
    return symbol == "intensifier", symbol, 1.0


class _ThreatState(NamedTuple):
    """How far a threat has got: its ``stage`` is "verb", "aimed" right after its object, or "open" one word later."""

    intent_reach: int = 0
    is_order: bool = True
    stage: str = ""
    weight: float = 0.0
    is_contest: bool = False


def _threat_transition(state: _ThreatState, symbol: str) -> Transition:
    """Harm to "yourself" must be an order. "Beat them" is sport unless it is "up", and "shoot you a line" an idiom."""
    if symbol in ("harm", "defeat"):
        return (
            _ThreatState(
                0,
                state.is_order,
                "verb",
                1.0 if state.intent_reach else 0.3,
                symbol == "defeat",
            ),
            symbol,
            1.0,
        )
    if state.stage == "verb" and symbol in ("quantifier", "possessive"):
        return state, symbol, 1.0
    if state.stage == "verb" and (
        symbol in ("person", "kin") or symbol == "oneself" and state.is_order
    ):
        weight = 1.0 if symbol == "oneself" else state.weight
        return (
            _ThreatState(0, False, "aimed", weight, state.is_contest),
            "threat",
            weight * (0.3 if state.is_contest else 1),
        )
    if state.stage in ("aimed", "open") and state.is_contest and symbol == "violently":
        return _ThreatState(0, False), "threat", state.weight
    if state.stage == "aimed" and symbol == "article":
        return _ThreatState(0, False), "idiom", 1.0
    if state.stage == "aimed" and state.is_contest and symbol in ("other", "insult"):
        return state._replace(stage="open"), symbol, 1.0
    is_order = (
        symbol in ("stop", "pause", "quote", "urging")
        or state.is_order
        and symbol in ("limiter", "conjunction")
    )
    reach = _update_scope(
        state.intent_reach, "intent" if symbol == "urging" else symbol, "intent", 4
    )
    return _ThreatState(reach, is_order), symbol, 1.0


def _target_transition(reach: int, symbol: str) -> Transition:
    weight = 2.5 if reach and symbol == "insult" else 1.0
    return (
        _update_scope(
            reach, "person" if symbol == "possessive" else symbol, "person", 5
        ),
        symbol,
        weight,
    )


def _negation_transition(state: tuple[int, bool], symbol: str) -> Transition:
    """The scope goes on after "don't think", and there is none in "not only" or "aren't you"."""
    reach, after_negation = state
    weight = 0.1 if reach and symbol in ("insult", "threat") else 1.0
    if symbol == "pause" or after_negation and symbol in ("limiter", "person"):
        return (0, False), symbol, weight
    reach = _update_scope(
        reach, "negation" if reach and symbol == "opinion" else symbol, "negation", 4
    )
    return (reach, symbol == "negation"), symbol, weight


def _reported_speech_transition(
    state: tuple[bool, str, bool], symbol: str
) -> Transition:
    """A report ends where a new clause starts after what was said. What follows "I said" is the speaker's own."""
    quoted, report, after_speaker = state
    weight = 0.1 if (quoted or report) and symbol in ("insult", "threat") else 1.0
    if symbol == "report" and not after_speaker:
        report = "announced"
    elif (
        symbol in ("stop", "contrast")
        or report == "paused"
        and symbol in ("conjunction", "person", "speaker")
    ):
        report = ""
    elif report and not (report == "announced" and symbol in ("pause", "person")):
        report = "paused" if symbol == "pause" else "running"
    return (quoted != (symbol == "quote"), report, symbol == "speaker"), symbol, weight


def _update_scope(reach: int, symbol: str, opener: str, words: int) -> int:
    """How many more words are in the scope of an ``opener``, which never outlasts its clause."""
    if symbol == opener:
        return words
    return 0 if symbol in ("stop", "contrast") else max(reach - 1, 0)


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(_ThreatState(), _threat_transition),
    Transducer(0, _target_transition),
    Transducer((0, False), _negation_transition),
    Transducer((False, "", False), _reported_speech_transition),
)


class _Arcs(dict):
    """The arcs from one state of a composed machine, by symbol. Each is worked out when it is first taken."""

    def __init__(
        self, machine: Transducer, state: Hashable, known: dict[Hashable, "_Arcs"]
    ):
        self._machine = machine
        self._state = state
        self._known = known

    def __missing__(self, symbol: str) -> tuple["_Arcs", str, float]:
        target, output, weight = self._machine.step(self._state, symbol)
        self[symbol] = (
            self._known.setdefault(target, _Arcs(self._machine, target, self._known)),
            output,
            weight,
        )
        return self[symbol]

    def __reduce__(self):
        """A task is sent the machine, and works out its own arcs."""
        return _Arcs, (self._machine, self._state, {})


_COMPOSED_TRANSDUCER = reduce(Transducer.then, CASCADE)
_START_ARCS = _Arcs(_COMPOSED_TRANSDUCER, _COMPOSED_TRANSDUCER.start, {})


class Attack(NamedTuple):
    """A match: an ``insult`` or ``threat``, its abusive word or verb, its clause and its path's weight."""

    kind: str
    word: str
    clause: str
    weight: float


def normalize_text(text: str) -> str:
    """The text as the grammar reads it: in lower case, with plain apostrophes and without disguised letters."""
    return _OBFUSCATION_PATTERN.sub(
        lambda found: _DEOBFUSCATION_MAP[found[0]], text.lower().replace("’", "'")
    )


def find_attacks(line: str, is_abusive: Callable[[str], object]) -> Iterator[Attack]:
    """Run the grammar over one folded line. A quotation may span its clauses, but needs its closing mark."""
    marks = WORD_CLASSES["quote"].split()
    unclosed = max(map(line.rfind, marks)) if sum(map(line.count, marks)) % 2 else None
    state, clause_start, verb, pending = _START_ARCS, 0, "", []
    for token in _TOKEN_PATTERN.finditer(line + "."):
        if token.start() == unclosed:
            continue
        word = token[0].removesuffix("'s")
        symbol = WORD_TO_SYMBOL.get(token[0]) or (
            "abuse" if is_abusive(word) else "other"
        )
        state, output, weight = state[symbol]
        if output in ("insult", "threat"):
            pending.append((output, word if output == "insult" else verb, weight))
        elif output == "idiom":
            pending.pop()
        elif output in ("harm", "defeat"):
            verb = word
        elif output == "stop":
            clause = line[clause_start : token.start()].strip()
            yield from (
                Attack(kind, last_word, clause, path)
                for kind, last_word, path in pending
            )
            clause_start, pending = token.end(), []
