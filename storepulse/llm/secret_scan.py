"""Find secrets in texts by their form and by the names they are assigned to.

Some secrets show by themselves: long hexadecimal runs, access keys of a fixed form,
or a value right behind a word such as "password". Others are plain strings, and
only the name tells. So source and configuration syntax is read into pairs of a
name and a literal, also where strings are joined or the literal has a name of its
own first (``KEY = "..."`` and later ``login(password=KEY)``). A literal's score is how
sensitive the name is that it ends up in, times how hard the literal is to guess.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans in the order in which they are listed where two start together.
KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

#: How sensitive a name is by the words in it; "key" counts only after one of KEY_WORDS.
NAME_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "token": 0.9,
    "pass": 0.8,
    "authorization": 0.8,
    "auth": 0.7,
}
KEY_WORDS = {"access", "account", "api", "auth", "encryption", "master", "private", "secret", "shared", "signing", "storage"}
#: A name that ends in one of these describes a secret and does not hold it.
ABOUT_WORDS = {"count", "field", "file", "hint", "id", "label", "length", "limit", "name", "path", "type", "url"}
#: Texts that stand in for a secret.
_PLACEHOLDER = re.compile(r"\s|^[<$%{]|\$\{|\{\{|^(.)\1*$|^https?:|change.?me|example|placeholder|your|x{4}|\*{3}", re.IGNORECASE)

_NAME = r"[A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+"
#: A name, perhaps a quoted key or an index, with a sign of assignment behind it and perhaps a type between.
_TARGET = re.compile(
    rf"""(?<![\w$.-])({_NAME})["'`]?\]?(?::[ \t]*[A-Za-z_][\w.<>\[\]|]{{0,60}}(?=[ \t]*=))?[ \t]*(?::=|=>|->|[:=])(?![=:])[ \t]*"""
)
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "auth")
_STRING = re.compile(r"""[bBrRuUfF@]{0,2}(["'`])((?:\\.|(?!\1)[^\\\n])*+)\1""")
_BARE = re.compile(r"""([^\s"'`,;(){}\[\]<>&|=:]++=*+)(?!\()""")
_JOINED = re.compile(r"[ \t]*[+.\\]\s*")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Literal(NamedTuple):
    start: int
    end: int
    text: str


def name_score(name: str) -> float:
    """How likely it is, by its words, that a name holds a secret (0 to 1)."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words or words[-1] in ABOUT_WORDS:
        return 0.0
    keys = [1.0 for before, word in zip(words, words[1:]) if word == "key" and before in KEY_WORDS]
    return max([NAME_WORDS.get(w, 0.0) for w in words] + keys)


def literal_score(text: str) -> float:
    """How hard a text is to guess (0 to 1), by its length, variety and kinds of characters."""
    if len(text) < 8 or _PLACEHOLDER.search(text):
        return 0.0
    shares = [n / len(text) for n in Counter(text).values()]
    bits = -len(text) * sum(p * math.log2(p) for p in shares)
    kinds = [any(map(kind, text)) for kind in (str.islower, str.isupper, str.isdigit)]
    return min(1.0, bits / 48) * (1.0 if sum(kinds) + (not text.isalnum()) > 1 else 0.5)


def _expression(text: str, at: int) -> tuple[list[Literal], list[str]]:
    """The literals and names that are joined to one value from ``at`` on."""
    literals, names = [], []
    while True:
        if found := _STRING.match(text, at):
            literals.append(Literal(found.start(2), found.end(2), found[2]))
        elif found := _BARE.match(text, at):
            if re.fullmatch(_NAME, found[0]):
                names.append(found[0])
            else:
                literals.append(Literal(found.start(), found.end(), found[0]))
        else:
            return literals, names
        joined = _JOINED.match(text, found.end())
        if not joined:
            return literals, names
        at = joined.end()


def named_literals(text: str) -> Iterator[tuple[str, list[Literal]]]:
    """Sensitive names and the literals that they get, directly or by way of other names."""
    pairs, values, label = [], defaultdict(list), None
    for target in _TARGET.finditer(text):
        literals, names = _expression(text, target.end())
        name = target[1]
        if name == "value" and label:
            name, label = label, None
        elif name in ("name", "key"):
            label = "".join(part.text for part in literals) or " ".join(names)
        pairs.append((name, literals, names))
        values[name.rsplit(".", 1)[-1]].append((literals, names))
    # The most sensitive names come first, so each constant is followed once.
    scores, seen = {name: name_score(name) for name in {pair[0] for pair in pairs}}, set()
    for name, literals, names in sorted((p for p in pairs if scores[p[0]]), key=lambda pair: -scores[pair[0]]):
        if literals:
            yield name, literals
        left = list(names)
        while left:
            constant = left.pop().rsplit(".", 1)[-1]
            if constant in seen:
                continue
            seen.add(constant)
            for parts, more in values[constant]:
                left.extend(more)
                if parts:
                    yield name, parts


def scan(text: str | None, least_score: float = 0.5) -> list[dict]:
    """All spans of a text that look like secrets, in order; ends are exclusive."""
    if not text:
        return []
    folded, found = text.lower(), []
    if any(word in folded for word in _ASSIGN_WORDS):
        found += [("assign", *m.span(), m[1], 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span(), None, 1.0) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None, 1.0) for m in _HEX.finditer(text)]
    if any(word in folded for word in _HINTS) and ("=" in text or ":" in text):
        taken = bytearray(len(text))
        for _, start, end, _, _ in found:
            taken[start:end] = b"\1" * (end - start)
        named = {}
        for name, parts in named_literals(text):
            score = name_score(name) * literal_score("".join(part.text for part in parts))
            if score >= least_score:
                for part in parts:
                    if part.text and not any(taken[part.start : part.end]):
                        named.setdefault((part.start, part.end), (name, score))
        found += [("literal", *span, name, score) for span, (name, score) in named.items()]
    found.sort(key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), span)) for span in found]


def secret_spans(text: str | Column) -> Column:
    """The secrets in each text: ``kind``, ``start``, ``end``, ``name`` and ``score`` of each.

    Kinds ``assign``, ``access`` and ``hex`` go by form alone. ``literal`` is added for
    a literal that scores high by its name and is not part of one of those. Places
    count characters from 0. Null and empty texts have none. Whole texts are read, in
    time that grows with their length.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,name:string,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(scan)

    return spans(text)
