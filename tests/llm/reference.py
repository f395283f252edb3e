"""Plain readings of what the corpus operators compute, for small inputs."""

import hashlib
import re
from collections import defaultdict


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_duplicates(rows, percent=85):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    found = components(sets, links)
    return {i: (len(s), found[i], found[i] == i) for i, s in sets.items()}


def without_repeats(rows, length=50):
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k : k + length], i)
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))
    return out


def contamination(rows, items, size=10):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[k : k + n])].add(item)
    out = {}
    for i, text in rows:
        w = words(text)
        hit, found = set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        out[i] = (len(w), len(hit), sorted(map(str, found)), bool(hit))
    return out


PATTERNS = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def secrets(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [
            (m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least
        ]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k > start and k - start + q >= max(least, 2 * q):
                found.setdefault((start, k - start + q), q)
            k += 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def collocations(rows, support, top):
    """``rows`` are ``(lang, text)``."""
    found, total = defaultdict(int), defaultdict(int)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for size in range(1, 6):
                for k in range(len(w) - size + 1):
                    found[lang or "und", tuple(w[k : k + size])] += 1
    frequent = {(lang, p): a for (lang, p), a in found.items() if len(p) > 1 and a >= support}
    inside = {
        (lang, p[k : k + size])
        for (lang, p), a in frequent.items()
        for size in range(2, len(p))
        for k in range(len(p) - size + 1)
        if a >= found[lang, p[k : k + size]]
    }
    out = []
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            n = total[lang]
            cuts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(p).encode(), left, right, n))
    result = []
    for lang in total:
        for rank, (_, score, a, p, left, right, n) in enumerate(sorted(x for x in out if x[0] == lang)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(result)


def site_verdict(url, rules):
    """Host, path and the longest fitting ``(host, path, verdict)`` of ``rules``."""
    host = path = ""
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
    host = lower(host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return host, path, max(fits, key=lambda r: len(r[0] + r[1]), default=None)
