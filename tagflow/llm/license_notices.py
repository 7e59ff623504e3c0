"""Find short license notices: "released under the ... License", SPDX lines and links to license texts.

A few words tell neighbouring licenses apart, so a notice is never matched in part: its name has to stand there word for
word, and a version counts only if the license has it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

#: What may stand between two words: punctuation, comment marks, line ends, typographic quotes and dashes.
GAP = rb"(?:[^a-z0-9\x80-\xff]|\xc2\xa0|\xe2\x80[\x90-\x9f])++"
_LICENSE = rb"licen[sc]e(?:s|d)?(?![a-z0-9])"
_NUMBER = rb"\d{1,2}(?:\.\d{1,2})*+(?!\.?\d)"


def _words(text: str) -> bytes:
    """A pattern of words with gaps between them; patterns of single words are kept."""
    return GAP.join(text.encode().split())


_FILLERS = rb"(?:(?:the|a|an|terms|conditions|of|and|either|permissive|" + _words("open source") + rb")" + GAP + rb"){0,8}+"
_VERSION_BEFORE = rb"(?:v(?:ersion)?" + GAP.replace(b"++", b"*+") + rb"(?P<before>" + _NUMBER + rb")" + GAP + rb"of" + GAP + rb"(?:the" + GAP + rb")?)?"
_VERSION = (rb"(?:(?:" + GAP + _words("as published by the free software foundation") + rb")?" + GAP + rb"(?:either" + GAP + rb")?v(?:er(?:sion)?)?"
            + GAP.replace(b"++", b"*+") + rb"|[\s_-]{0,3}v?)(?P<after>" + _NUMBER + rb")(?:-only|-or-later)?")
#: No other license may begin with what was found, like that of "MIT-style" or "Attribution-NonCommercial".
_END = rb"(?![a-z0-9\x80-\xff]|\.\d|[-_](?!licen)[a-z0-9]|" + GAP + rb"(?:non-?commercial|share-?alike|no-?deriv))"
_VERB = re.compile(rb"(?<![a-z])(?:(?:re|dual[ -]?|sub)?licen[sc]ed|released|distributed|available|published|provided|offered|issued)" + GAP + rb"\Z")
_SPDX = re.compile(rb"spdx-license-identifier:[ \t]*(\(*[a-z0-9][a-z0-9.+-]*\)*(?:[ \t]+(?:and|or|with)[ \t]+\(*[a-z0-9][a-z0-9.+-]*\)*)*)")
_LINK = re.compile(
    rb"(?:creativecommons\.org/(?:licenses/(?P<cc>by(?:-[a-z]{2}){0,2})/(?P<cc_version>\d\.\d)|publicdomain/zero/(?P<zero>\d\.\d))"
    rb"|apache\.org/licenses/license-(?P<apache>\d\.\d)|mozilla\.org/(?:en-us/)?mpl/(?P<mpl>\d\.\d)"
    rb"|gnu\.org/licenses/(?:old-licenses/)?(?P<gnu>[al]?gpl|fdl)-(?P<gnu_version>\d\.\d)"
    rb"|opensource\.org/licenses?/(?P<osi>[a-z0-9]+(?:[.-](?!php|html)[a-z0-9]+)*))")


@cache
def _names() -> tuple[dict[bytes, tuple[str, frozenset[str], bool]], re.Pattern, re.Pattern]:
    """License, versions and whether it stands alone, by name; and patterns of a first and of a further name."""
    names = {}
    for line in files("tagflow.llm").joinpath("licenses/names.tsv").read_text().splitlines():
        if line and not line.startswith("#"):
            name, versions, known = line.split("\t")
            for words in known.split("|"):
                names[words.lstrip("!").encode()] = (name, frozenset(versions.split()), words[0] != "!")
    any_name = b"|".join(_words(n.decode()) for n in sorted(names, key=len, reverse=True))
    body = (_FILLERS + _VERSION_BEFORE + rb"(?P<plain>(?P<name>" + any_name + rb")(?:" + GAP + rb"(?:public" + GAP + rb")?" + _LICENSE + rb")?)(?:"
            + _VERSION + rb")?(?:" + GAP + rb"(?:international|unported|generic|universal))?(?:" + GAP + rb"(?:public" + GAP + rb")?" + _LICENSE + rb")?" + _END)
    return (names, re.compile(rb"(?:under|subject" + GAP + rb"to)" + GAP + body),
            re.compile(rb"(?:" + GAP + rb"(?:and|or)" + GAP + rb"(?:or" + GAP + rb")?|\s*/\s*)" + body))


def _named(found: re.Match) -> tuple[str, int, bool]:
    """The license of a match, where it ends, and whether the match is certain to mean a license."""
    name, versions, alone = _names()[0][re.sub(GAP, b" ", found["name"])]
    version = (found["before"] or found["after"] or b"").decode()
    version = version if version in versions else f"{version}.0"
    known = version in versions
    end = found.end() if known or not found["after"] else found.end("plain")
    return f"{name}-{version}" if known else name, end, alone or known or b"licen" in found[0][found.start("name") - found.start() :]


def find_notices(raw: bytes) -> Iterator[tuple[str, int, int]]:
    """License, first and end byte of each notice in the UTF-8 text ``raw``."""
    low = raw.lower()
    if b"under" in low or b"subject" in low:
        _, first, further = _names()
        done = 0
        while found := first.search(low, done):
            verb = _VERB.search(low, max(done, found.start() - 40), found.start())
            start, chain, certain = verb.start() if verb else found.start(), [], bool(verb and b"licen" in verb[0])
            while found:
                name, done, sure = _named(found)
                chain.append((name, start, done))
                certain |= sure
                found = further.match(low, done)
                start = found.start("name") if found else done
            if certain:
                yield from chain
    if b"spdx-license" in low:
        for found in _SPDX.finditer(low):
            yield raw[found.start(1) : found.end(1)].decode().rstrip("."), found.start(), found.end()
    if b".org/" in low:
        for found in _LINK.finditer(low):
            part = {k: v.decode() for k, v in found.groupdict().items() if v}
            if "osi" in part:
                name = raw[found.start("osi") : found.end("osi")].decode()
            elif "cc" in part:
                name = f"CC-{part['cc'].upper()}-{part['cc_version']}"
            elif "gnu" in part:
                name = f"{part['gnu'].upper().replace('FDL', 'GFDL')}-{part['gnu_version']}"
            else:
                (kind, version), = part.items()
                name = {"zero": "CC0-", "apache": "Apache-", "mpl": "MPL-"}[kind] + version
            yield name, found.start(), found.end()
