"""The corpus operators' results by plain loops over small tables, to compare with."""

import collections
import hashlib
import itertools
import re
import zlib

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile("[^\x20\x09-\x0D]+")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def kept_lines(docs):
    lines = {i: (t or "").split("\n") for i, t in docs}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    where = collections.defaultdict(set)
    for i, ls in lines.items():
        for line in ls:
            where[key(line)].add(i)
    drop = lambda i, k: len(k) >= 20 and len(where[k]) >= 3 and i != max(where[k])
    kept = {i: [line for line in ls if not drop(i, key(line))] for i, ls in lines.items()}
    return {i: (len(lines[i]), len(lines[i]) - len(k), sha("\n".join(k).encode())) for i, k in kept.items()}


def overlaps(docs, items, size=10):
    words = lambda t: ALNUM.findall((t or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for a in range(len(w) - min(size, len(w)) + 1 if w else 0):
            windows[tuple(w[a:a + size])].add(item)
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[a:a + n])):
                    hit.update(range(a, a + n))
                    found |= ids
        out[i] = (len(w), len(hit), len(found))
    return out


def similar_groups(docs, percent=80):
    sets = {}
    for i, text in docs:
        w = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def without_repeats(docs, length=100):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            if data[a:a + length] in seen:
                gone[a:a + length] = b"\1" * length
            seen.add(data[a:a + length])
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(bytes(x for x, g in zip(data, gone) if not g)))
    return out


def repeated_words(text, size=5):
    w = SPACED.findall(text or "")
    windows = collections.Counter(tuple(w[a:a + size]) for a in range(len(w) - size + 1))
    return len({a + k for a in range(len(w) - size + 1) if windows[tuple(w[a:a + size])] > 1 for k in range(size)})


def url_verdict(url, rules):
    """(host, path, rule, verdict)"""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0].translate(LOWER) if rest else ""
    path = re.split("[?#]", rest[len(host):])[0] if rest else ""
    fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, "allow" if host else "block", None))
    return host, path, rule, verdict


def spelling(docs):
    """{word: (form, root, n, n_near, form_n)}"""
    uses = collections.Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            at = h % len(run)
            uses[run if h % 97 else run[:at] + run[at + 1:]] += 1
    uses = {w: n for w, n in uses.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    out = {}
    for w, n in uses.items():
        others = [(-m, o) for o, m in uses.items() if near(w, o)]
        best = min(others, default=(0, None))
        out[w] = (best[1] if -best[0] >= 2 * n else None, n, len(others), -best[0] if -best[0] >= 2 * n else None)
    root = lambda w: w if out[w][0] is None else root(out[w][0])
    return {w: (v[0], root(w), *v[1:]) for w, v in out.items()}


def aligned(docs, encode_a, encode_b, bytes_a, bytes_b):
    """{doc: (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)}"""
    found, counts = {}, collections.Counter()
    for i, text in docs:
        a, b = (encode_a(" " + text), encode_b(text)) if text else ([], [])
        if text and not b"".join(map(bytes_a, a)) == b"".join(map(bytes_b, b)) == (" " + text).encode():
            a, b = [], []
        ends = [list(itertools.accumulate(len(f(t)) for t in ids)) for ids, f in ((a, bytes_a), (b, bytes_b))]
        links, groups, waiting = [], [], ([], [])
        at = [dict(zip(e, ids)) for e, ids in zip(ends, (a, b))]
        for e in sorted(set(ends[0]) | set(ends[1])):
            for side in (0, 1):
                waiting[side].extend([str(at[side][e])] if e in at[side] else [])
            if e in at[0] and e in at[1]:
                links.append((at[0][e], at[1][e]))
                groups.append("|".join(map(",".join, waiting)))
                waiting = ([], [])
        counts.update(links)
        found[i] = (len(a), len(b), links, ";".join(groups))
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {i: (n_a, n_b, len(links), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links), groups)
            for i, (n_a, n_b, links, groups) in found.items()}
