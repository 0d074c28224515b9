"""Secret scans: known patterns, and literals assigned to names that say they are secret.

Texts that mention a sensitive name are lexed as source or configuration: names, literals,
assignment signs and joins. Literals follow from one name to the next (``key = "..."``, then
``password = key``) and across joined strings. What ends up in a sensitive name is scored by
that name and by how random the literal looks. Configuration often has no quotes: a single
word up to the end of its line, or to a comment, is a literal too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
SPANS = """array<struct<kind:string,start:int,end:int,value_start:int,value_end:int,name:string,score:double>>"""

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

#: Sensitive parts of names, and how surely each tells a secret. A hyphen stands for an optional ``-``, ``_``, ``.`` or ``$``.
NAME_WEIGHTS = {
    "pass-word": 1.0, "pass-wd": 1.0, "pass-phrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
    "api-key": 1.0, "private-key": 1.0, "access-key": 0.9, "credential": 0.9, "auth-key": 0.9, "signing-key": 0.9,
}
#: ``pass`` tells one only as a word of its own that ends the name.
SENSITIVE = re.compile("|".join(x.replace("-", "[-_.$]?") for x in NAME_WEIGHTS) + r"""|(?<![a-z])pass(?=["']?\s*[:=,])""",
                       re.IGNORECASE | re.ASCII)
#: Names and values side by side: ``define('DB_PWD', '...')``, ``{"name": "db_pwd", "value": "..."}``.
BESIDE = re.compile(r"""
      \(\s*+(["'])(?P<called>[\w.$-]++)\1\s*+,\s*+(["'])(?P<given>[^"'\\\n]++)\3
    | \b(?:name|key)["']?\s*+[:=]\s*+["']?(?P<named>[\w.$-]++)["']?\s*+,?\s*+["']?value["']?\s*+[:=]\s*+["']?(?P<set>[^\s"',}]++)
    """, re.VERBOSE)
LEXEME = re.compile(r"""
      (?P<literal>"(?:[^"\\\n]|\\.)*" | '(?:[^'\\\n]|\\.)*' | `[^`\n]*`)
    | (?P<name>[A-Za-z_$][A-Za-z0-9_$.-]*)
    | (?P<assign>:=|=>|=(?!=)|:(?!:))
    | (?P<join>\+|\.\.)
    | (?P<close>[\])])
    | (?P<end>[\n;,{}])
    | (?P<call>[\[(])
    | (?P<other>[^\s])
    """, re.VERBOSE)
#: A type between a name and its value, as in ``key: Optional[str] = "..."`` or ``var key string = "..."``.
TYPED = re.compile(r"""
    (?P<type>(?:[ \t]*+(?:
        [&*?|!] | :: | '[a-z_]++(?!') | (?P<word>[A-Za-z_$][A-Za-z0-9_$.-]*+)
      | \[(?:[^\[\]\n]|\[[^\[\]\n]{0,200}+\]){0,200}+\] | <(?:[^<>\n]|<[^<>\n]{0,200}+>){0,200}+>
    )){1,20}+)
    (?:[ \t]++=(?![=>]) | =(?=[ \t]*+["'`]))
    """, re.VERBOSE)
DECLARES = ("var", "const", "let", "dim", "static")
BUILT_IN = ("str", "string", "char", "byte", "bytes", "text", "varchar", "any", "object")
UNQUOTED = re.compile(r"""[ \t]*([^\s"'`]\S*+)(?=[ \t]*(?:[\r\n]|\Z)|[ \t]+(?:\#|;|//))""")
#: Right sides without quotes that stand for something else: variables, calls and look-ups, quoted parts.
REFERENCE = re.compile(r"""
      \$\{.*\} | \$\(.*\) | \$[A-Z_][A-Z0-9_]* | \{\{.*\}\}
    | [A-Za-z_$][\w$.:]*[(\[{](?:.*[)\]}](?:\.[\w.]+)?)?
    | .*(["'`]).*\1.*
    """, re.VERBOSE)


@dataclass(frozen=True)
class Literal:
    start: int
    end: int
    text: str


def _plain(name: str) -> str:
    return re.sub(r"[-_.$]", "", name).lower()


def _weight(name: str) -> float:
    weights = {x.replace("-", ""): w for x, w in NAME_WEIGHTS.items()}
    return max((weights.get(_plain(m[0]), 0.9) for m in SENSITIVE.finditer(name + "=")), default=0.0)


def _randomness(text: str) -> float:
    """0 to 1: bits a character, against the 4 of random hexadecimal digits."""
    if len(text) < 8 or any(c.isspace() for c in text):
        return 0.0
    n = len(text)
    return min(1.0, -sum(k / n * math.log2(k / n) for k in Counter(text).values()) / 4)


def _unquoted(text: str, at: int, name: str, constants: dict[str, Assignment]) -> Literal | None:
    """The word without quotes that is all there is to the right of ``name`` and its sign, if it is a value."""
    found = UNQUOTED.match(text, at)
    if not found:
        return None
    word = found[1].rstrip(";,")
    inner, _, rest = word.rpartition("=")
    passed_on = re.split(r"[.>]", word)[-1]
    if (not word or word in "([{" or REFERENCE.fullmatch(word) or any(x in constants for x in re.split(r"\+|\.\.", word)) or word in constants
            or rest and _weight(inner)  # an assignment of its own
            or word != found[1] and re.fullmatch(r"[A-Za-z_$.]+", word)  # a statement's end: the name of a variable
            or _weight(passed_on) and _plain(name).endswith(_plain(passed_on))):  # self.private_key = private_key
        return None
    return Literal(found.start(1), found.start(1) + len(word), word)


def _typed(text: str, at: int, name: str, before: str | None) -> tuple[int, list[str]] | None:
    """Where the value starts, and the names it may belong to, if a type follows ``name``.

    ``before`` is the sign or name that the type needs. The last word can be the name too, as in
    ``const string key = "..."`` and ``if changed: key = "..."``.
    """
    found = TYPED.match(text, at)
    if not found:
        return None
    word = found["word"]
    built_in = word is not None and word.lower() in BUILT_IN
    if before != ":" and (before or "").lower() not in DECLARES and not (built_in and found["type"].strip() == word):
        return None
    return found.end(), [x for x in (name, word) if x and x.lower() not in BUILT_IN]


@dataclass(eq=False)
class Assignment:
    """What stands right of a sign: literals, and earlier assignments through the names used there."""

    targets: list[str]
    parts: list[Literal | Assignment]


def assignments(text: str) -> list[Assignment]:
    """Every assignment that holds a literal, directly or through other names."""
    constants: dict[str, Assignment] = {}
    made: list[Assignment] = []
    targets, value, last, group = [], None, None, 0  # value: what stands right of the sign so far

    def finish() -> None:
        if value:
            made.append(Assignment(targets, value))
            constants.update(dict.fromkeys(targets, made[-1]))

    at = 0
    while m := LEXEME.search(text, at):
        kind, word, at = m.lastgroup, m[0], m.end()
        if kind == "assign":
            if last is not None:
                if value is not None:
                    finish()
                targets, value, group = [last], [], 0
                if word == ":" and (typed := _typed(text, at, last, word)):
                    at, targets = typed
                elif _weight(last) and (plain := _unquoted(text, at, last, constants)):
                    made.append(Assignment([last], [plain]))
                    targets, value, at = [], None, plain.end
            last = None
        elif kind == "name" and (typed := _typed(text, at, word, last)):
            finish()
            at, targets = typed
            value, last, group = [], None, 0
        elif kind in ("literal", "name"):
            last = word[1:-1] if kind == "literal" else word
            if value is not None and kind == "literal":
                value.append(Literal(m.start() + 1, m.end() - 1, last))
            elif value is not None and word in constants:
                value.append(constants[word])
        elif kind == "end" and not (group and word == "\n"):
            finish()
            targets, value, last, group = [], None, None, 0
        elif kind == "call" and word == "(" and value is not None and last is None:
            group += 1  # brackets around a value, which may go on in the next line
        elif kind == "close" and group:
            group -= 1
        elif kind == "call":
            targets, value, last, group = [], None, None, 0  # what a call or look-up returns isn't known
        elif kind == "other":
            last = None
    finish()
    return made


def named_literals(text: str) -> list[tuple[str, Literal]]:
    """Each literal that reaches a sensitive name, directly or through other names, with the most
    sensitive such name.

    The walk goes back from the most sensitive names first and visits every assignment once, so
    it takes no longer than the text is long, however often names are joined.
    """
    pairs = [(m["called"] or m["named"], Literal(*m.span("given" if m["called"] else "set"), m["given"] or m["set"]))
             for m in BESIDE.finditer(text)]
    pairs = [(name, literal) for name, literal in pairs if _weight(name)]
    starts = [(_weight(name), name, i, made) for i, made in enumerate(assignments(text)) for name in made.targets]
    seen: set[int] = set()
    for weight, name, _, made in sorted((x for x in starts if x[0]), key=lambda x: x[:3], reverse=True):
        open_ = [made]
        while open_:
            part = open_.pop()
            if isinstance(part, Literal):
                pairs.append((name, part))
            elif id(part) not in seen:
                seen.add(id(part))
                open_ += part.parts
    return pairs


def find_spans(text: str | None, least_score: float = 0.6) -> list[tuple]:
    """Secrets of one text as (kind, start, end, value start, value end, name, score)."""
    if not text:
        return []
    lower, found = text.lower(), []
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), m.start(2), m.end(2), m[1], 1.0)
                  for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), *m.span(), None, 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), *m.span(), None, 1.0) for m in HEX.finditer(text)]
    if SENSITIVE.search(text):
        known = [(x[3], x[4]) for x in found]
        literals = {}
        for name, value in named_literals(text):
            score = _weight(name) * _randomness(value.text)
            if score >= least_score and not any(a <= value.start and value.end <= b for a, b in known):
                literals[value] = max(literals.get(value, (0.0, "")), (score, name))
        found += [("literal", v.start, v.end, v.start, v.end, name, score) for v, (score, name) in literals.items()]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column) -> Column:
    """Every secret of each whole text, in code points; NULL and empty texts have none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "value_start", "value_end", "name", "score")
        return pd.Series([[dict(zip(names, x)) for x in find_spans(t)] for t in texts], dtype=object)

    return spans(text)


def without_secrets(text: Column, mark: str = "[secret]") -> Column:
    """Texts with the value of every secret replaced by ``mark``; other texts as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, end in sorted((x[3], x[4]) for x in find_spans(text)):
                if end > at:
                    parts += [text[at:start], mark] if start >= at else []
                    at = end
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return masked(text)
