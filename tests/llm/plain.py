"""Slow, direct versions of what the corpus operators compute, to compare them with."""

import hashlib
import re
from collections import Counter, defaultdict

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def lower(text):
    return (text or "").translate(ASCII_LOWER)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def overlap(text, items):
    """(words, hit words, items found, contaminated) of one text."""
    words, hit, found = ALNUM.findall(lower(text)), set(), set()
    places = defaultdict(list)
    for i in range(len(words)):
        places[words[i]].append(i)
    for name, item in items:
        phrase = ALNUM.findall(lower(item))
        size = min(13, len(phrase))
        for k in range(len(phrase) - size + 1 if size else 0):
            for at in places.get(phrase[k], []):
                if words[at : at + size] == phrase[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def shingle_set(text):
    words = VISIBLE.findall(lower(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(rows, percent=85):
    """{id: smallest id reachable} by comparing all pairs that share a shingle."""
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    shared = Counter((a, b) for ids in holders.values() for n, a in enumerate(ids) for b in ids[n + 1 :])
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def without_repeats(texts, length=400):
    """(bytes, removed, spans, rest) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i : i + length]) for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[hash(t[i : i + length])] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def statistics(text):
    text = text or ""
    words, seen, repeated_lines = VISIBLE.findall(text), set(), 0
    for line in text.split("\n"):
        if VISIBLE.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def phrases(text):
    words = ALNUM.findall(lower(text))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def kept_lines(rows, min_words=50):
    """{(id, text): text without lines in a run of enough words that stands earlier}."""
    docs = sorted({(i is not None, i or 0, t) for i, t in rows if t is not None})
    lines = [(d, n, line) for d, (_, _, t) in enumerate(docs) for n, line in enumerate(t.split("\n"))]
    gone = set()
    for q in range(len(lines)):
        for p in range(q):
            run = words = 0
            while (q + run < len(lines) and lines[p + run][2] == lines[q + run][2]
                   and lines[p + run][0] == lines[p][0] and lines[q + run][0] == lines[q][0]):
                words += len(lines[q + run][2].split())
                run += 1
            if words >= min_words:
                gone.update(range(q, q + run))
    rest = defaultdict(list)
    for k, (d, _, line) in enumerate(lines):
        if k not in gone:
            rest[d].append(line)
    return {(i if known else None, t): "\n".join(rest[d]) for d, (known, i, t) in enumerate(docs)}
