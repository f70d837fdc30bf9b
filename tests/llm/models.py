"""Plain single-machine versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def base_spans(text: str | None) -> str:
    """Certain personal data as kind:start:end."""
    found = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


def kept_lines(texts: dict, min_docs: int) -> dict:
    """Line count, dropped lines and remaining text of each document."""
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    docs = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            docs[key(line)].add(doc)
    result = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        stay = [line for line in lines if not key(line) or len(docs[key(line)]) < min_docs]
        result[doc] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return result


def shingle_set(text: str | None, width: int = 5) -> set:
    words = [w for w in re.split("[\\x20\\x09-\\x0D]+", lower(text or "")) if w]
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def smallest_reachable(nodes, links) -> dict:
    top = {node: node for node in nodes}

    def find(node):
        while top[node] != node:
            node = top[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {node: find(node) for node in nodes}


def similar(texts: dict, percent: int = 80) -> dict:
    """Number of shingles and smallest linked document of each document."""
    sets = {doc: shingle_set(text) for doc, text in texts.items()}
    places = defaultdict(set)
    for doc, found in sets.items():
        for shingle in found:
            places[shingle].add(doc)
    pairs = {pair for docs in places.values() for pair in itertools.combinations(sorted(docs), 2)}
    links = [(a, b) for a, b in pairs
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    top = smallest_reachable(texts, links)
    return {doc: (len(sets[doc]), top[doc]) for doc in texts}


def benchmark_hits(text: str | None, items: dict, size: int = 10) -> tuple:
    """Words, hit words and occurring items of a document."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    words, hit, found = words_of(text), set(), set()
    for item, passage in items.items():
        w = words_of(passage)
        width = min(size, len(w))
        windows = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if w else set()
        for i in range(len(words) - width + 1 if w else 0):
            if tuple(words[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(item)
    return len(words), len(hit), sorted(map(str, found))


def judge(url: str | None, rules: list) -> tuple:
    """Host, path, rule and verdict of a URL."""
    rest = (url or "").partition("://")[2]
    host = lower(re.match("[^/?#]*", rest)[0])
    path = re.match("[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), verdict == "block", h + p, verdict) for h, p, verdict in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return (host, path, best and best[2], best[3] if best else "allow")


def close_vectors(vectors: dict, cosine: float = 0.9) -> dict:
    """Links and smallest linked vector of each vector."""
    good = {}
    for key, vector in vectors.items():
        if vector and None not in vector:
            v = np.array(vector, float)
            if 0 < np.linalg.norm(v) < np.inf:
                good[key] = v / np.linalg.norm(v)
    ids = list(good)
    links = []
    for a, b in itertools.combinations(ids, 2):
        if len(good[a]) == len(good[b]) and good[a] @ good[b] >= cosine:
            links.append((a, b))
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    top = smallest_reachable(vectors, links)
    return {key: (count[key], top[key]) for key in vectors}


def signatures(text: str | None, anchors: list[str]) -> frozenset:
    """Pairs of content words after each anchor; see the operator for texts without any."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content = [(i, word) for i, word in enumerate(words) if word not in anchors]
    follows = [k for k, (i, _) in enumerate(content[:-1]) if i and words[i - 1] in anchors]
    found = {(content[k][1], content[k + 1][1]) for k in follows}
    return frozenset(found or set(zip(words, words[1:])) or {text or ""})


def divergences(rows: list[tuple], min_docs: int, top: int) -> set:
    """Audit of (text, lang, source) rows with plain loops over every term."""
    times, docs, groups = defaultdict(int), defaultdict(int), set()
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups.add((lang, source))
        for term in terms:
            times[lang, source, term] += 1
            times[lang, None, term] += 1
        for term in set(terms):
            docs[lang, term] += 1
    result = set()
    for lang, source in groups:
        kept = [term for (a, term), n in docs.items() if a == lang and n >= min_docs]

        def shares(name):
            total = sum(times[lang, name, term] for term in kept) + len(kept)
            return {term: 1 + 10 ** 9 * (times[lang, name, term] + 1) // total for term in kept}

        p, whole = shares(source), shares(None)
        pairs = {other: sum((p[t] - q) ** 2 // q for t, q in shares(other).items())
                 for a, other in groups if a == lang and other != source}
        terms = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if times[lang, source, t] and p[t] > whole[t]}
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(found.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
            result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return result


def drawn(texts: dict, target: list, percent: int, min_words: int, longest: int, buckets: int, seed: int) -> dict:
    """Feature count, weight, score and rank of each document."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = {doc: features(text) for doc, text in texts.items()}
    s, t = Counter(), Counter()
    for _, buckets_of in found.values():
        s.update(buckets_of)
    for text in target:
        t.update(features(text)[1])
    size, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size + buckets) / ((s[b] + 1) * (wanted + buckets))))
    scores = {}
    for doc, (_, own) in found.items():
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        scores[doc] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    long = sorted((doc for doc in texts if found[doc][0] >= min_words), key=lambda doc: (-scores[doc][1], doc))
    ranks = {doc: rank for rank, doc in enumerate(long[:percent * len(long) // 100], 1)}
    return {doc: (len(found[doc][1]), *scores[doc], ranks.get(doc)) for doc in texts}
