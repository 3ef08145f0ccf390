import pytest

from shoplens.llm import licenses, queries
from tests.llm import brute

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def named(text):
    """(start, label) of each phrase that stands word for word in the text."""
    ws = brute.words(text)
    return sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(ws)) if tuple(ws[k:k + len(phrase)]) == phrase)


def places(spark, bodies, templates=None):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(bodies)], "doc_id long, text string, places string")
    found = licenses.find_licenses(docs, templates)
    return [r.places for r in sorted(found.collect(), key=lambda r: r.doc_id)]


def test_notices_with_changed_words(spark):
    notice = licenses.NOTICES[0][1]
    ws = notice.split()
    bodies = [
        f"before {notice} after", " ".join(ws[:9] + ["really", "quite"] + ws[9:]), " ".join(ws[:12] + ws[14:]), " ".join(ws[:20] + ["other"] + ws[21:]),
        f"{notice} {notice.upper()}", " ".join(ws[:8]), " ".join(reversed(ws)),
    ]
    found = [[(p.label, p.start, round(p.share, 2)) for p in row] for row in places(spark, bodies)]
    n = len(brute.words(notice))
    assert found[0] == [("mit", 1, 1.0)]
    assert found[1] == [("mit", 0, 1.0)]
    assert found[2] == [("mit", 0, round((n - 2) / n, 2))]
    assert found[3] == [("mit", 0, round((n - 1) / n, 2))]
    assert found[4] == [("mit", 0, 1.0), ("mit", n, 1.0)]
    assert found[5] == found[6] == []


def test_odd_texts_and_templates(spark):
    bodies = [None, "", "MIT License mit license", "mit", "license mit", "the MIT\tLicense", "mit license " * 30000, "mit license " * 30000]
    found = places(spark, bodies)
    assert [[p.start for p in row] for row in found[:6]] == [[], [], [0, 2], [], [], [1]]
    assert [p.start for p in found[6]] == [p.start for p in found[7]] == list(range(0, 60000, 2))
    own = spark.createDataFrame([(None, "x"), ("", "y"), ("one two", "z"), ("one two", "z"), ("one two", None)], "template string, label string")
    assert sorted((p.label or "", p.start) for p in places(spark, ["One, two!"], own)[0]) == [("", 0), ("z", 0)]
    assert places(spark, ["one two"], own.limit(0)) == [[]]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(docs).count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_query_finds_every_phrase(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    wanted = []
    for r in docs:
        at = named(r.text)
        wanted.append((r.doc_id, len(brute.words(r.text)), len(at), *((at[0][0], at[-1][0]) if at else (None, None)), ",".join(sorted({b for _, b in at}))))
    got = queries.license_notices(spark, folder).collect()
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
    assert any("cc-by-nc" in r.labels for r in got)
