import random
from collections import Counter

from wasteflow.llm.substring_dedup import remove_repeated_strings


def expected(docs, length):
    """Every string of every document, counted directly."""
    raws = [(i, (t or "").encode()) for i, t in docs]
    seen = Counter(r[k:k + length] for _, r in raws for k in range(len(r) - length + 1))
    out = []
    for i, r in raws:
        gone = bytearray(len(r))
        for k in range(len(r) - length + 1):
            if seen[r[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, bytes(b for b, g in zip(r, gone) if not g), len(r), sum(gone), spans))
    return sorted(out)


def test_equals_direct_comparison_of_all_strings(table):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    pool = [" ".join(word() for _ in range(rng.randint(20, 160))) for _ in range(14)]
    docs = []
    for i in range(70):
        text = "\n".join(rng.choice(pool)[rng.randint(0, 40):] for _ in range(rng.randint(1, 3)))
        at = rng.randint(0, len(text))
        docs.append((i, text[:at] + word() + text[at:]))
    docs += [(80, None), (81, ""), (82, "x" * 199), (83, "x" * 200), (84, "y" * 201), (85, "ab" * 700), (86, "abc" * 90), (None, pool[0])]
    docs += [(90, pool[1]), (90, pool[1]), (91, "!! " * 900 + word())]
    got = remove_repeated_strings(table([(*d, "x") for d in docs], "doc_id long, text string, kept string"), 200)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = expected([(-1 if i is None else i, t) for i, t in docs], 200)
    assert sorted(((-1 if r[0] is None else r[0], *(bytes(r[1]), *r[2:])) for r in got.collect()), key=key) == want


def test_empty_table(table):
    assert remove_repeated_strings(table([], "doc_id long, text string")).collect() == []
