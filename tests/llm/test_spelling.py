import random
import re
from collections import Counter

from shoplens.llm import spelling


def near(a, b):
    """Whether one edit turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts, min_length=7, min_count=2, times=10):
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    out, forms = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if abs(len(v) - len(w)) < 2 and near(w, v))
        if others and -others[0][0] >= times * n:
            forms[w] = others[0][1]
        out[w] = [forms.get(w), None, n, len(others), counts.get(forms.get(w))]
    for w, row in out.items():
        row[1] = w
        while row[1] in forms:
            row[1] = forms[row[1]]
    return {w: tuple(row) for w, row in out.items()}


def found(frame):
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    counts = {}
    for length in (7, 8, 9, 12):
        for _ in range(60):
            counts["".join(draw.choice("ab" if length < 9 else "abé") for _ in range(length))] = draw.choice([1, 2, 2, 20, 20, 300, 5000, 60000])
    for k in range(5):
        counts["a" * (7 + k)] = 3 * 11 ** k  # a chain of forms
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    wanted = plain_variants(counts)
    assert any(row[3] > 3 for row in wanted.values()) and any(row[0] and row[0] != row[1] for row in wanted.values())
    assert found(spelling.variants(words)) == wanted
    monkeypatch.setattr(spelling, "BLOCK", 3)  # groups cut into many blocks
    monkeypatch.setattr(spelling, "_CELLS", 300)
    assert found(spelling.variants(words)) == wanted


def test_words_of_odd_texts(spark):
    bodies = ["Straße STRASSE Mountains, mountains; mountain\n", None, "", " ", "mountains" * 3, "Écoutons écoutons x9mountainsx", "mountains" * 20000]
    docs = spark.createDataFrame([(t, 1) for t in bodies], "text string, n int")
    counts = Counter()
    for t in bodies:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 7)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == counts
    assert found(spelling.variants(spelling.count_words(docs))) == plain_variants(counts)
    assert found(spelling.variants(spelling.count_words(docs.limit(0)))) == {}


def test_no_table_is_broadcast(spark):
    words = spark.createDataFrame([("mountain", 300), ("mountains", 20), ("mountans", 2), ("valleys", 5)], "word string, n long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        assert found(spelling.variants(words)) == plain_variants({r.word: r.n for r in words.collect()})
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
