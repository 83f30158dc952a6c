"""Plain Python versions of what the operators compute, for comparison on small inputs."""

import hashlib
import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def secrets(text):
    """n_assign, n_access, n_hex and the digest of the spans that fixed patterns find."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return *(sum(k == kind for _, k, _ in found) for kind in range(3)), sha(",".join(s for *_, s in sorted(found)))


def passages(docs, benchmark, window=13):
    """By doc_id: n_words, n_hit, items."""
    owners = {}
    for item, text in benchmark:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i : i + window]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, items = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in owners}:
            for i in range(len(words) - size + 1):
                if own := owners.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= own
        out[doc] = len(words), len(hit), sorted(items)
    return out


def shingles(text, size=2):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(docs, size=2, percent=80):
    """By doc_id: shingles and the smallest doc_id reachable over links."""
    sets = {doc: shingles(text, size) for doc, text in docs}
    low = {doc: doc for doc in sets}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    holders = {}
    for doc, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(doc)
    seen = {}
    for own in holders.values():
        if len(own) <= 200:  # pairs that share only frequent shingles can't reach the threshold in these inputs
            for a in own:
                for b in own:
                    if a < b:
                        seen[a, b] = seen.get((a, b), 0) + 1
    for a, b in seen:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((root(a), root(b)))
            low[y] = x
    return {doc: (len(own), root(doc)) for doc, own in sets.items()}


def judged(url, rules):
    """host, path, rule, verdict."""
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def alignment(docs, left, right):
    """By doc_id: tokens on both sides, groups, links, best links, sum of the links' counts and the groups' text.

    ``left`` and ``right`` give a text's tokens as (id, bytes).
    """
    found, counts = {}, {}
    for doc, text in docs:
        sides = [side(text) if text else [] for side in (left, right)]
        if any(b"".join(t for _, t in side) != b" " + (text or "").encode() for side in sides):
            found[doc] = None
            continue
        ranges = []
        for side in sides:
            end = 0
            ranges.append([(i, end, end := end + len(t)) for i, t in side])
        links = [(a, b) for a, start, end in ranges[0] for b, low, high in ranges[1] if start < high and low < end]
        both = sorted({end for *_, end in ranges[0]} & {end for *_, end in ranges[1]})
        groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in ranges) for low, high in zip([0, *both], both)]
        found[doc] = len(ranges[0]), len(ranges[1]), groups, links
        for link in links:
            counts[link] = counts.get(link, 0) + 1
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return {doc: (one[0], one[1], len(one[2]), len(one[3]), sum(counts[x] == highest[x[1]] for x in one[3]), sum(counts[x] for x in one[3]), sha(";".join(one[2])))
            if one else (0, 0, 0, 0, 0, 0, "") for doc, one in found.items()}
