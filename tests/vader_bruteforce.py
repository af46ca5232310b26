"""A plain-Python statement of the lexicon scorer's rules, used as a brute-force check.

It walks each document token by token, exactly as the rules read, with no
Spark involved; the tests compare the Spark operator with it row by row.
"""

from __future__ import annotations

import math
import string
from decimal import ROUND_HALF_UP, Decimal


def tokens(text: str) -> list[str]:
    out = []
    for piece in text.split():
        if len(piece) <= 1:
            continue
        stripped = piece.strip(string.punctuation)
        out.append(piece if len(stripped) < 2 else stripped)
    return out


def _round(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def polarity(text: str | None, lexicon: dict, boosters: dict, negators: set, idioms: dict) -> tuple:
    """(neg, neu, pos, compound) of one text."""
    text = text or ""
    toks = tokens(text)
    lows = [t.lower() for t in toks]
    n = len(toks)
    if n == 0:
        return 0.0, 0.0, 0.0, 0.0
    caps = sum(1 for t in toks if t.isupper())
    cap_diff = 0 < caps < n

    def negated(i: int) -> bool:
        return lows[i] in negators or "n't" in lows[i]

    def scalar(j: int, v: float) -> float:
        if lows[j] not in boosters:
            return 0.0
        s = boosters[lows[j]]
        if v < 0:
            s = -s
        if toks[j].isupper() and cap_diff:
            s += 0.733 if v > 0 else -0.733
        return s

    def gram(i: int, width: int):
        if i < 0 or i + width > n:
            return None
        return " ".join(lows[i : i + width])

    vals = []
    for i, low in enumerate(lows):
        kind_of = low == "kind" and i + 1 < n and lows[i + 1] == "of"
        if low in boosters or kind_of or low not in lexicon:
            vals.append(0.0)
            continue
        v = lexicon[low]
        if toks[i].isupper() and cap_diff:
            v = v + 0.733 if v > 0 else v - 0.733
        for k in (1, 2, 3):
            j = i - k
            if j < 0 or lows[j] in lexicon:
                continue
            v += scalar(j, v) * (1.0, 0.95, 0.9)[k - 1]
            if k == 1:
                if negated(j):
                    v *= -0.74
            else:
                if lows[j] == "never" and lows[j + 1] in ("so", "this"):
                    v *= 1.5 if k == 2 else 1.25
                elif negated(j):
                    v *= -0.74
            if k == 3:
                for g in (gram(i - 1, 2), gram(i - 2, 3), gram(i - 2, 2), gram(i - 3, 3), gram(i - 3, 2)):
                    if g is not None and g in idioms:
                        v = idioms[g]
                        break
                g = gram(i, 2)
                if g is not None and g in idioms:
                    v = idioms[g]
                g = gram(i, 3)
                if g is not None and g in idioms:
                    v = idioms[g]
        if i >= 2 and lows[i - 1] == "least" and lows[i - 1] not in lexicon:
            if lows[i - 2] not in ("at", "very"):
                v *= -0.74
        elif i == 1 and lows[0] == "least" and lows[0] not in lexicon:
            v *= -0.74
        vals.append(v)

    if "but" in lows:
        bi = lows.index("but")
        vals = [v * 0.5 if k < bi else v * 1.5 if k > bi else v for k, v in enumerate(vals)]

    vals = [round(v * 1e9) / 1e9 for v in vals]
    bangs = min(text.count("!"), 4) * 0.292
    q = text.count("?")
    qm = 0.96 if q > 3 else q * 0.18 if q > 1 else 0.0
    emph = bangs + qm
    s = sum(vals)
    if s > 0:
        s += emph
    elif s < 0:
        s -= emph
    compound = max(-1.0, min(1.0, s / math.sqrt(s * s + 15)))
    pos_sum = sum(v + 1 for v in vals if v > 0)
    neg_sum = abs(sum(v - 1 for v in vals if v < 0))
    neu = sum(1 for v in vals if v == 0)
    if pos_sum > neg_sum:
        pos_sum += emph
    elif pos_sum < neg_sum:
        neg_sum += emph
    total = pos_sum + neg_sum + neu
    return (
        _round(abs(neg_sum / total), 3),
        _round(abs(neu / total), 3),
        _round(abs(pos_sum / total), 3),
        _round(compound, 4),
    )
