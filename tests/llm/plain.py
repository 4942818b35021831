"""What the operators must return, in plain Python and without shortcuts."""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections import defaultdict


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def nearest(vectors: list[tuple], is_query, k: int) -> list[tuple]:
    usable = {i: [math.floor(64 * x) for x in v] for i, v in vectors
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(is_query, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall(folded(text))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])] |= set() if item is None else {str(item)}
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = word.findall(folded(text)), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (own := tuple(w[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[own]
        out.append((doc, len(w), len(hit), len(found), sha(sorted(found)), len(hit) > 0 and 20 * len(hit) >= len(w)))
    return out


def url(text: str | None) -> tuple[str, str]:
    rest = text.split("://", 1)[1] if text and "://" in text else ""
    host = re.split("[/?#]", rest)[0]
    return folded(host), re.split("[?#]", rest[len(host):])[0]


def judged(text: str | None, rules: list[tuple[str, str]]) -> tuple:
    host, path = url(text)
    fits = [(len(rule), rule, verdict) for rule, verdict in rules
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def secrets(text: str | None) -> tuple:
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    holds = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), list(patterns).index(k), m.end(), k) for k, p in patterns.items()
             for m in re.finditer(p, text or "", re.ASCII) if holds[k](m)]
    counts = [sum(f[3] == k for f in found) for k in patterns]
    return (*counts, sha([f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]))


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def personal(text: str | None) -> tuple:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    holds = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
             "card": lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 8 <= len(digits(m)) <= 15}
    found = [(i, m.start(), m.end(), k) for i, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if holds[k](m)]
    return (*[sum(f[3] == k for f in found) for k in patterns], sha([f"{k}:{a}:{b}" for _, a, b, k in sorted(found)]))


def groups(docs: list[tuple]) -> list[tuple]:
    """Needs distinct doc_ids."""
    sets, having = {}, defaultdict(list)
    for doc, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4) if w else 0)}
        for s in sets[doc]:
            having[s].append(doc)
    part = {doc: doc for doc in sets}

    def top(x):
        while part[x] != x:
            x = part[x]
        return x

    for a, own in sets.items():
        for b in {b for s in own for b in having[s] if b < a}:
            both = len(own & sets[b])
            if 100 * both >= 75 * (len(own) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                part[y] = x
    return [(doc, len(own), top(doc), doc == top(doc)) for doc, own in sets.items()]


def negatives(vectors: list[tuple], is_anchor) -> list[tuple]:
    """Needs distinct vec_ids."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in vectors
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, own in usable:
        if is_anchor(anchor):
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(own))
            for high, positive, _ in [s for s in scores if s[2] == label][:5]:
                fit = [s for s in scores if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high]
                out += [(anchor, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(fit[:5], 1)]
    return out


def repaired(turns: list[tuple]) -> tuple:
    """Report and repaired turns of one conversation of (turn, role, text), by trying paths cheapest first."""
    turns = sorted(turns, key=lambda t: [(x is not None, x or type(x)()) for x in t])
    faults, seen = [], set()
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(t[1] or " ")[:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    paths, done, names = [(0, "", 0, "", ())], set(), {"u": "user", "a": "assistant"}
    while True:
        cost, audit, at, last, kept = heapq.heappop(paths)
        if at == len(turns) and last in ("", "a"):
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return (gaps, *counts, illegal, cost, audit), list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        following = "a" if last == "u" else "u"
        steps = [(2, "I", at, following, ((names[following], ""),))]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((3, "D", at + 1, last, ()))
            if faults[at] not in ("blank", "duplicate"):
                extra = int(faults[at] == "truncated")
                steps.append((2 + extra, "R", at + 1, following, ((names[following], text),)))
                if initials[at] == following or (last == "" and initials[at] == "s"):
                    steps.append((extra, "K", at + 1, initials[at], ((role, text),)))
        for price, letter, to, state, new in steps:
            heapq.heappush(paths, (cost + price, audit + letter, to, state, kept + new))
