"""Boolean trigram queries derived from regular expressions."""

from __future__ import annotations

from re import _constants as ops
from re import _parser as parser

#: More alternatives than this are not spelled out; what follows then adds no trigrams.
MAX_ALTERNATIVES = 64


def _texts(items) -> list[tuple[str, ...]]:
    """The literal runs that each way through a parsed pattern must contain, in lower case."""
    ways: list[tuple[str, ...]] = [("",)]
    for op, value in items:
        if op is ops.LITERAL:
            found = [(chr(value).lower(),)]
        elif op is ops.IN and len(value) <= 8 and all(kind is ops.LITERAL for kind, _ in value):
            found = [(chr(char).lower(),) for _, char in value]
        elif op is ops.SUBPATTERN:
            found = _texts(value[3])
        elif op is ops.BRANCH:
            found = [way for branch in value[1] for way in _texts(branch)]
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            found = [("",), *_texts(value[2])]
        elif op is ops.MAX_REPEAT and value[0] >= 1:
            found = [(*way, "") for way in _texts(value[2])]
        elif op is ops.AT:
            continue
        else:
            found = [("", "")]
        if len(ways) * len(found) > MAX_ALTERNATIVES:
            found = [("", "")]
        # The last run of what came before goes on in the first run of what follows.
        ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in ways for b in found]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams; any match contains all of one set. None if a match may have no trigram.

    Covers literals, groups, alternatives and repetitions; anything else only ends a run.
    """
    sets = {frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2)) for way in _texts(parser.parse(pattern))}
    if frozenset() in sets:
        return None
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)
