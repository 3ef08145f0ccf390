"""Plain versions of what the operators return, for small inputs."""

import hashlib
import re


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def benchmark_hits(docs, items, window=10):
    """{doc_id: (number of words, number hit, item ids)}"""
    windows = []
    for item_id, text in items:
        ws = words(text)
        size = min(window, len(ws))
        if item_id is not None and size:
            windows += [(str(item_id), ws[k:k + size]) for k in range(len(ws) - size + 1)]
    out = {}
    for doc_id, text in docs:
        ws, hit, found = words(text), set(), set()
        for item_id, w in windows:
            for k in range(len(ws) - len(w) + 1):
                if ws[k:k + len(w)] == w:
                    hit.update(range(k, k + len(w)))
                    found.add(item_id)
        out[doc_id] = (len(ws), len(hit), sorted(found))
    return out


def simhash(text, size=3):
    import xxhash

    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    ws = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    if not ws:
        return 0
    shingles = [" ".join(ws[k:k + size]) for k in range(max(1, len(ws) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, links):
    """{node: smallest node reachable}, from the nodes and a test of whether two are linked."""
    left, out = set(marks), {}
    while left:
        start = min(left)
        reached, todo = {start}, [start]
        while todo:
            a = todo.pop()
            new = {b for b in left - reached if links(marks[a], marks[b])}
            reached |= new
            todo += new
        out.update(dict.fromkeys(reached, start))
        left -= reached
    return out


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
