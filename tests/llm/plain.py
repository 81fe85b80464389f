"""Plain Python versions of text operators, for comparison."""

import hashlib


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over ``nodes``, and the (siblings before, siblings after) of each on the way there."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, place):
            first = i // 3 * 3
            path.append((nodes[first:i], nodes[i + 1:first + 3]))
        place = [i // 3 for i in place]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def runs_of(words):
    """Every run, found at its smallest period by trying all of them."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())
