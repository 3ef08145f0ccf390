"""Find credentials in texts and mask them, with a random forest to throw out false positives.

Candidates are strings in the format of a known kind of key, whatever is assigned to a credential's name
(``password = "..."``), and other long runs of key characters that hold a digit.  Many are harmless: card and order
numbers, checksums, names with a year, placeholders.  A forest trained on labelled findings tells them apart by the candidate's
length, how its characters change from one kind to the next, how much of it dictionary words
cover, where the text comes from, and the words around it.

Everything runs as DataFrame expressions and the DataFrame-based forest, without Python on the executors.

Until findings have been reviewed by people, ``label_by_format`` labels those whose format or
surroundings leave no doubt.  Null and empty texts have no findings.  A candidate that repeats in a text is one
finding per place, and masked everywhere if it is a secret in any.  A null source counts as a blank path.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sharing import shared_when_small
from shoplens.session import ensure_checkpoint_dir

#: A run of 12 or more key characters with at least one digit.
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])([A-Za-z0-9+/_-]{12,})"
#: Keys that their format gives away, also inside a path or a longer name.
KNOWN = r"(?<![A-Za-z0-9])((?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])|xox[abp]-[A-Za-z0-9-]+)"
_NAME = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_ -]?key|access[_ -]?key|credential|auth(?:orization)?|bearer|private)(?i:[_ -]?key)?s?[0-9]{0,2}"
#: A credential's name and all that stands before its value; a type may stand between them.
_GIVES = _NAME + r"[\"'\]]{0,2}\s*+(?::\s*+[\w.\[\]]++\s++(?==\s))?+(?:=>|:=|=++|:)\s*+[\"']?+(?i:(?:bearer|basic)\s++)?+"
#: A value in quotes goes up to the closing one; any other up to white space or the next parameter, less the punctuation at its end.
ASSIGNED = _GIVES + (
    r"((?<=\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+(?=\")|(?<=')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?=')"
    r"|(?![\w-]*" + _NAME + r"\s*+(?:=|:\s))(?:(?![.,;:)\]}\"']{0,8}+(?:\s|\z)|&\w+=)\S)++)"
)
#: Values that only stand for one: a type or nothing, a variable, up to three characters.
_STANDS_FOR = r"(?i)^(none|null|nil|true|false|undefined|string|str|required|optional)$|^\$\{.*\}$|^\{\{.*\}\}$|^<[^>]*>$|^.{1,3}$"
#: Without quotes also calls, lists and, after a space, plain words.
_CODE = r"^[\[({]|^[A-Za-z_][\w.]*[(\[]"
_PLAIN = r"^[a-z]+([._][a-z]+)*$"
#: Characters read on each side for the neighbouring words.
AROUND = 40
MASK = "[secret]"

#: Findings that the forest is trained on, at most; chosen by a hash of the candidate and its place.
LABELLED_ROWS = 20_000
#: Words in the dictionary.
DICTIONARY_WORDS = 400

FEATURES = [
    "length", "digits", "uppers", "changes", "variety", "dictionary", "example_path", "assigned", "quoted", "credential_word", "record_word",
]
_CREDENTIAL = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_ -]?key|access[_ -]?key|credential|auth|bearer|private)"
_RECORD = r"(?i)(card|order|invoice|isbn|phone|commit|checksum|md5|sha\d*|version|uuid|account)"
_EXAMPLE = r"(?i)(test|example|sample|fixture|mock|docs?/)"


def _places(text: Column, pattern: str, needs: str) -> Column:
    """(``start``, ``candidate``) of each match of the pattern's only group, which ends the match.

    Texts without ``needs``, a simpler pattern that is part of every match, are spared the search.
    """
    # Each piece runs from the end of the last match to the end of this one, so the lengths add up to the places.
    whole = F.lit(rf"(?s).*?(?:{pattern}|\z)")
    pieces = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(0)).alias("piece"), F.regexp_extract_all(text, whole, F.lit(1)).alias("candidate"))
    none = F.from_json(F.lit('{"end": 0, "found": []}'), "end int, found array<struct<start: int, candidate: string>>")

    def add(past: Column, at: Column) -> Column:
        end, candidate = past["end"] + F.length(at["piece"]), at["candidate"]
        place = F.struct((end - F.length(candidate)).alias("start"), candidate.alias("candidate"))
        return F.struct(end.alias("end"), F.when(candidate != "", F.array_append(past["found"], place)).otherwise(past["found"]).alias("found"))

    return F.when(text.rlike(needs), F.aggregate(pieces, none, add, lambda past: past["found"])).otherwise(none["found"])


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per place of a candidate in a document, with the text on both sides."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    searches = ((RUN, "[0-9]"), (KNOWN, "AKIA|ASIA|gh[pousr]_|xox[abp]-"), (ASSIGNED, "[=:]"))
    places = F.array_distinct(F.concat(*(_places(F.col("text"), pattern, needs) for pattern, needs in searches)))
    each = rows.select("doc_id", "path", "text", F.explode(places).alias("place"))
    return each.select("doc_id", "path", "text", "place.candidate", (F.col("place.start") + 1).alias("start")).select(
        "doc_id", "path", "candidate", (F.col("start") - 1).cast("long").alias("start"),
        F.expr(f"substring(text, greatest(start - {AROUND}, 1), start - greatest(start - {AROUND}, 1))").alias("before"),
        F.expr(f"substring(text, start + length(candidate), {AROUND})").alias("after"),
    )


def dictionary(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of four letters or more in all texts."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where("length(word) between 4 and 12")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [r.word for r in top.collect()]


def with_features(findings: DataFrame, words: list[str]) -> DataFrame:
    """The forest's view of each finding."""
    candidate, size = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / size

    left = F.regexp_replace(F.lower(candidate), "|".join(map(re.escape, sorted(words, key=len, reverse=True))), "") if words else candidate
    flags = {
        "example_path": F.col("path").rlike(_EXAMPLE), "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "quoted": F.col("before").rlike(r"[\"']$"), "credential_word": F.col("before").rlike(_CREDENTIAL),
        "record_word": F.concat_ws(" ", "before", "after").rlike(_RECORD),
    }
    numbers = {
        "length": size, "digits": share("[0-9]"), "uppers": share("[A-Z]"),
        "changes": share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(candidate, ""))) / size, "dictionary": 1 - F.length(left) / size,
    }
    return findings.select("*", *(v.cast("double").alias(k) for k, v in {**numbers, **flags}.items()))


def _format_label() -> Column:
    known = F.col("candidate").rlike(r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abp]-")
    quoted = F.col("before").rlike(r"[\"']$")
    given = F.col("before").rlike(_GIVES + "$") & (
        (F.length("candidate") >= 16) | quoted & (F.length("candidate") >= 8) & ~F.col("candidate").rlike(_PLAIN))
    empty = F.col("candidate").rlike(_STANDS_FOR) | ~quoted & (
        F.col("candidate").rlike(_CODE) | F.col("before").rlike(r"\s$") & F.col("candidate").rlike(_PLAIN) & (F.length("candidate") < 16))
    harmless = F.col("candidate").rlike(r"^[0-9_/+-]+$|^[A-Za-z]{6,}[0-9]{1,4}$|^([A-Za-z]+|[0-9]{1,6})([-_/+]([A-Za-z]+|[0-9]{1,6}))+$")
    return F.when(known | given & ~empty, 1.0).when(harmless | empty, 0.0)


def label_by_format(findings: DataFrame) -> DataFrame:
    """Findings beyond doubt, with ``label``: 1 for keys of a known form or given to a credential's name, 0 for mere numbers, words and placeholders."""
    return findings.withColumn("label", _format_label()).where("label is not null")


def train(labelled: DataFrame, words: list[str], trees: int = 30) -> RandomForestClassificationModel | None:
    """Fit the forest; ``None`` if the labels are all alike, as there is nothing to tell apart then."""
    sample = with_features(labelled.orderBy(F.xxhash64("candidate", "doc_id", "start"), "candidate", "doc_id", "start").limit(LABELLED_ROWS), words)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select("features", "label").checkpoint()
    if rows.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=11).fit(rows)


def judge(findings: DataFrame, model: RandomForestClassificationModel | None, words: list[str]) -> DataFrame:
    """Each finding with the probability that it is a secret; without a model, what its format says."""
    if model is None:
        return findings.withColumn("probability", F.coalesce(_format_label(), F.lit(0.0)))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings, words))
    scored = model.transform(ready).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(*findings.columns, "probability")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(``doc_id``, ``start``, ``candidate``, ``probability``, ``is_secret``) per place of a candidate in the documents."""
    ensure_checkpoint_dir(docs.sparkSession)
    findings = find_candidates(docs, doc_id, text, path).checkpoint()
    words = dictionary(docs, text)
    judged = judge(findings, train(label_by_format(findings), words), words)
    return judged.select("doc_id", "start", "candidate", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``MASK``; all documents and other columns stay."""
    found = scan(docs, doc_id, text, path).where("is_secret")
    # A text's own secrets only; longer ones first, as a shorter one may be part of them.  One below the length
    # of a run may also be part of ordinary words, which stay.
    literal = F.concat(F.lit(r"\Q"), F.replace("candidate", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.when(F.length("candidate") >= 12, literal).otherwise(F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal, F.lit(r"(?![\p{L}\p{N}])")))
    lists = found.groupBy(F.col("doc_id").alias("_id")).agg(F.array_join(F.array_sort(F.collect_set(
        F.struct((-F.length("candidate")).alias("size"), pattern.alias("pattern"))))["pattern"], "|").alias("_secrets")).checkpoint()
    masked = F.regexp_replace(docs[text], lists["_secrets"], F.lit(MASK))
    joined = docs.join(shared_when_small(lists), docs[doc_id].eqNullSafe(lists["_id"]), "left")
    return joined.select(*(
        F.when(lists["_secrets"].isNotNull(), masked).otherwise(docs[c]).alias(c) if c == text else docs[c] for c in docs.columns))
